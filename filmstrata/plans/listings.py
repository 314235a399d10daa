"""Flatten paginated listing responses into the films listed by each crawl."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.latest import latest_per_key
from filmstrata.operators.ranking import with_exclusive_prefix_sums
from filmstrata.schemas import FIRST_YEAR, LAST_YEAR, listing_body_schema
from filmstrata.sources.responses import RESPONSE_ORDER, parse_bodies


def resolve_pagination(
    responses: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    fields: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one row per crawl and requested page, with its latest usable response and pagination status.

    A crawl reads pages sequentially from 1 and stops at a page with no usable response, or after a
    page whose number is at least its own `total_pages`. A page is therefore `reached` if and only if
    `leads_on` is true for all preceding pages, which a prefix sum determines without iteration. It is
    `walked` if it is also `usable`. `entries_before` counts the entries on preceding pages, and
    `results` contains the requested `fields` of the page's own entries.
    """
    in_range = responses.filter(F.col("release_year").between(first_year, last_year))
    parsed = parse_bodies(in_range, listing_body_schema(*fields))
    candidates = parsed.select(
        "crawl_id", "page", "release_year", "usable", *RESPONSE_ORDER, "body.*"
    )
    pages = latest_per_key(
        candidates, ["crawl_id", "page"], ["usable", *RESPONSE_ORDER]
    )
    has_next_page = (F.col("page") >= 1) & (F.col("page") < F.zeroifnull("total_pages"))
    with_offsets = with_exclusive_prefix_sums(
        pages.withColumn("leads_on", has_next_page),
        group="crawl_id",
        position="page",
        steps_before=has_next_page.cast("int"),
        entries_before=F.when(has_next_page, F.array_size("results")),
    )
    is_reachable = F.col("steps_before") + 1 == F.col("page")
    return with_offsets.withColumns(
        {"reached": is_reachable, "walked": is_reachable & F.col("usable")}
    ).drop("steps_before")


def flatten_listings(
    responses: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    fields: Sequence[str] = ("id",),
) -> DataFrame:
    """Explode reachable, usable pages into one row per entry, numbered from 1 per crawl. Duplicate films are kept."""
    return (
        resolve_pagination(responses, first_year, last_year, fields)
        .filter("walked")
        .select("*", F.posexplode("results").alias("index", "entry"))
        .select(
            "crawl_id",
            (F.col("entries_before") + F.col("index") + 1)
            .cast("int")
            .alias("entry_no"),
            "release_year",
            "page",
            "entry.*",
        )
    )
