"""Schemas for the catalogue's tables and JSON bodies, and constants shared by all layers."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Inclusive range of release years covered by the catalogue.
FIRST_YEAR = 1970
LAST_YEAR = 2024

_TEXT = StringType()
_FLAG = BooleanType()
_INSTANT = TimestampType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT = FloatType()
_DOUBLE = DoubleType()


def build_nullable_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema with the given columns, all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 16 fields of a film record in file order, with their bronze data types.
FILM_TYPES = {
    "adult": _TEXT,
    "budget": _LONG,
    "genres": _TEXT,
    "id": _LONG,
    "overview": _TEXT,
    "popularity": _FLOAT,
    "production_countries": _TEXT,
    "release_date": _TEXT,
    "revenue": _LONG,
    "runtime": _LONG,
    "spoken_languages": _TEXT,
    "status": _TEXT,
    "title": _TEXT,
    "video": _TEXT,
    "vote_average": _FLOAT,
    "vote_count": _LONG,
}
FILM_FIELDS = tuple(FILM_TYPES)
FLAG_FIELDS = ("adult", "video")
LIST_FIELDS = ("genres", "production_countries", "spoken_languages")
SCORE_FIELDS = ("popularity", "vote_average")

BRONZE_COLUMNS = (*FILM_FIELDS, "sample_date")
BRONZE_SCHEMA = build_nullable_schema(FILM_TYPES | {"sample_date": _TEXT})
ARRIVALS_SCHEMA = build_nullable_schema(
    {"arrived_at": _INSTANT} | FILM_TYPES | {"sample_date": _TEXT}
)

# Bronze columns that are renamed in silver.
SILVER_RENAMES = {"vote_average": "average_vote", "vote_count": "total_votes"}
SILVER_COLUMNS = (
    *(SILVER_RENAMES.get(name, name) for name in BRONZE_COLUMNS),
    "month_name",
    "year",
    "profit_percentage",
)

# Numeric film measures in silver.
MEASURES = ("runtime", "budget", "revenue", "total_votes", "average_vote", "popularity")

YEAR_FILES_SCHEMA = build_nullable_schema(
    {"file_path": _TEXT, "landed_at": _INSTANT, "csv_text": _TEXT}
)

# The extract keeps the scores at the precision of the API; bronze narrows them to 32 bits.
_EXTRACT_TYPES = FILM_TYPES | dict.fromkeys(SCORE_FIELDS, _DOUBLE)
EXTRACT_SCHEMA = build_nullable_schema(_EXTRACT_TYPES)

_RESPONSE_TYPES = {
    "fetched_at": _INSTANT,
    "landed_at": _INSTANT,
    "http_status": _INT,
    "body": _TEXT,
}
LISTING_PAGES_SCHEMA = build_nullable_schema(
    {"request_id": _LONG, "crawl_id": _LONG, "release_year": _INT, "page": _INT}
    | _RESPONSE_TYPES
)
DETAIL_RESPONSES_SCHEMA = build_nullable_schema(
    {"request_id": _LONG, "movie_id": _LONG} | _RESPONSE_TYPES
)

INPUT_SCHEMAS = {
    "movies_bronze": BRONZE_SCHEMA,
    "bronze_arrivals": ARRIVALS_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "detail_responses": DETAIL_RESPONSES_SCHEMA,
    "year_files": YEAR_FILES_SCHEMA,
}

LISTING_ENTRY_SCHEMA = build_nullable_schema({"id": _LONG, "popularity": _DOUBLE})
DETAIL_BODY_SCHEMA = build_nullable_schema(
    _EXTRACT_TYPES
    | dict.fromkeys(FLAG_FIELDS, _FLAG)
    | dict.fromkeys(LIST_FIELDS, ArrayType(build_nullable_schema({"name": _TEXT})))
)


def listing_body_schema(*entry_fields: str) -> StructType:
    """Return the listing body schema with its entries pruned to the given fields."""
    entry_schema = StructType([LISTING_ENTRY_SCHEMA[name] for name in entry_fields])
    return build_nullable_schema(
        {"total_pages": _INT, "results": ArrayType(entry_schema)}
    )


def detail_body_schema(*fields: str) -> StructType:
    """Return the detail body schema pruned to the given fields, so the JSON parser skips the rest."""
    return StructType([DETAIL_BODY_SCHEMA[name] for name in fields])
