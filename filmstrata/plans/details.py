"""Flatten nested detail responses into film records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import extract_object_names
from filmstrata.operators.latest import latest_per_key
from filmstrata.schemas import FILM_FIELDS, LIST_FIELDS, detail_body_schema
from filmstrata.sources.responses import RESPONSE_ORDER, usable_responses


def record_fields(fields: Sequence[str]) -> list[Column]:
    """Extract film fields from a parsed `body`, reducing each list of objects to their names."""
    body = F.col("body")
    return [
        (extract_object_names(body[name]) if name in LIST_FIELDS else body[name]).alias(
            name
        )
        for name in fields
    ]


def latest_details(
    responses: DataFrame, fields: Sequence[str] = FILM_FIELDS
) -> DataFrame:
    """Return the given fields of the latest usable response per requested `movie_id`, ignoring later failures."""
    usable = usable_responses(responses, detail_body_schema(*fields))
    records = usable.select("movie_id", *RESPONSE_ORDER, *record_fields(fields))
    return latest_per_key(records, ["movie_id"], RESPONSE_ORDER).drop(*RESPONSE_ORDER)
