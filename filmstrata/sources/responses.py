"""Parse the JSON bodies of landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType

from filmstrata.functions.generators import evaluate_once
from filmstrata.schemas import build_nullable_schema

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_THROTTLED = 429

# Sort key for responses for the same resource; the highest value is the latest.
RESPONSE_ORDER = ("fetched_at", "request_id")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}


def parse_bodies(responses: DataFrame, body_schema: DataType) -> DataFrame:
    """Replace the JSON string in `body` with its parsed value and add `usable`. Supports streaming DataFrames.

    A response is usable if its status is 200 and its body is exactly one complete JSON object. Other
    responses are kept with a null body. A value of an unexpected type becomes null without affecting the rest.

    `from_json` ignores trailing content after the first JSON value, so the body is wrapped in an
    envelope whose final sentinel key is only parsed if the body terminates correctly.
    """
    envelope = F.concat(F.lit('{"_values":['), "body", F.lit('],"_closed":true}'))
    envelope_schema = build_nullable_schema(
        {
            "_values": ArrayType(body_schema),
            "_closed": BooleanType(),
            "_rejected": StringType(),
        }
    )
    parsed = F.from_json(
        F.when(F.col("http_status") == HTTP_OK, envelope), envelope_schema, _STRICT_JSON
    )

    is_well_formed = (
        F.col("_rejected").isNull() | F.try_parse_json("_rejected").isNotNull()
    )
    body = F.when(
        F.col("_closed") & (F.size("_values") == 1) & is_well_formed,
        F.get("_values", 0),
    )
    other_columns = [name for name in responses.columns if name != "body"]
    return (
        responses.select(*other_columns, evaluate_once(parsed).alias("_envelope"))
        .select(*other_columns, "_envelope.*")
        .select(*other_columns, body.alias("body"), body.isNotNull().alias("usable"))
    )


def usable_responses(responses: DataFrame, body_schema: DataType) -> DataFrame:
    """Return only the usable responses, with `body` parsed."""
    return (
        parse_bodies(responses.filter(F.col("http_status") == HTTP_OK), body_schema)
        .filter("usable")
        .drop("usable")
    )
