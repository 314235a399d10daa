"""Parsing of landed year files: third-party CSV files that each have their own header and may be malformed.

Spark's CSV source maps columns by position and cannot reject a whole file, so each file is
represented as a row (`file_path`, `landed_at`, `csv_text`) and parsed with column expressions.
All steps run in the JVM without a shuffle, and also work on streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType

from filmstrata.functions.casts import to_score, to_whole_number
from filmstrata.functions.generators import evaluate_once
from filmstrata.schemas import FILM_FIELDS, FILM_TYPES
from filmstrata.sources.tables import STREAM_OPTIONS

# A year file is named movies_data_<year>.csv and is only loaded if it has an `adult` column.
NAME_PREFIX = "movies_data_"
NAME_SUFFIX = ".csv"
REQUIRED_COLUMN = "adult"

LOADED = "loaded"

# A record starts on a non-blank line and ends at the first line break outside quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_RECORD_PATTERN = r'(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z))(?:[^"\r\n]++|"[^"]*+"?)++'

# Matches a cell and its trailing comma; the capture group excludes any enclosing quotes.
_CELL_PATTERN = r'"?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PARSERS_BY_TYPE = {LongType(): to_whole_number, FloatType(): to_score}
_NUMERIC_FIELD_PARSERS = {
    name: _PARSERS_BY_TYPE[dtype]
    for name, dtype in FILM_TYPES.items()
    if dtype in _PARSERS_BY_TYPE
}


def year_file_name(year: int) -> str:
    """Return the file name for a year."""
    return f"{NAME_PREFIX}{year}{NAME_SUFFIX}"


def has_year_file_name(path: Column) -> Column:
    """Check whether a path's basename has the year file prefix and suffix (case-sensitive)."""
    name = F.substring_index(path, "/", -1)
    return name.startswith(NAME_PREFIX) & name.endswith(NAME_SUFFIX)


def stream_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the year files under a landing folder, one row per file. Files with other names are never opened.

    Each file is read as a single value, so it must fit in a task's memory. Use `landing` for files of any size.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(folder, pathGlobFilter=f"{NAME_PREFIX}*{NAME_SUFFIX}", **STREAM_OPTIONS)
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )


def _split_records() -> Column:
    return F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)


def _split_cells(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def _unescape_cell(cell: Column) -> Column:
    return F.when(cell != "", F.replace(cell, F.lit('""'), F.lit('"')))


def parse_header(text: Column) -> Column:
    """Parse the first CSV record into an array of column names."""
    return _split_cells(
        F.ltrim(F.regexp_extract(text, _RECORD_PATTERN, 0), F.lit(BYTE_ORDER_MARK))
    )


def count_quotes(text: Column) -> Column:
    """Count the double quotes in a string column."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def outcome(
    name_matches: Column, is_blank: Column, quote_count: Column, is_unreadable: Column
) -> Column:
    """Return a file's load outcome: 'loaded' or the first applicable skip reason. Requires a `header` column."""
    return (
        F.when(~name_matches, "ignored")
        .when(is_unreadable, "unreadable")
        .when(is_blank, "empty")
        .when(F.array_position("header", REQUIRED_COLUMN) == 0, "no_adult_column")
        .when(quote_count.bitwiseAND(1) == 1, "open_quote")
        .otherwise(LOADED)
    )


def with_outcome(files: DataFrame) -> DataFrame:
    """Add each file's parsed `header` and load `outcome`."""
    text = F.col("csv_text")
    outcome_col = outcome(
        has_year_file_name(F.col("file_path")),
        ~text.rlike(r"\S"),
        count_quotes(text),
        F.lit(False),
    )
    return files.withColumn("header", evaluate_once(parse_header(text))).withColumn(
        "outcome", outcome_col
    )


def field_positions() -> Column:
    """Return the 1-based position of each film field in `header`, with null for missing fields."""
    return F.array(
        *(
            F.nullifzero(F.array_position("header", name)).cast("int")
            for name in FILM_FIELDS
        )
    )


def with_film_fields(
    records: DataFrame,
    cell_count_mismatch: Column,
    parse_text: Callable[[Column], Column] = lambda cell: cell,
) -> DataFrame:
    """Add the 16 typed film fields and a `malformed` flag, reading `cells` at the positions in `places`."""
    raw_cols = {
        f"_{name}": F.try_element_at("cells", F.col("places")[i])
        for i, name in enumerate(FILM_FIELDS)
    }
    typed_cols = {
        name: _NUMERIC_FIELD_PARSERS.get(name, parse_text)(F.col(f"_{name}"))
        for name in FILM_FIELDS
    }
    parse_failures = (
        (F.col(f"_{name}") != "") & F.col(name).isNull()
        for name in _NUMERIC_FIELD_PARSERS
    )
    return (
        records.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("malformed", F.greatest(cell_count_mismatch, *parse_failures))
    )


def record_count() -> Column:
    """Count the records that a file contributes to bronze. Requires an `outcome` column."""
    return (
        F.when(F.col("outcome") == LOADED, F.size(_split_records()) - 1)
        .otherwise(0)
        .cast("bigint")
    )


def parse_records(files: DataFrame, carry: Sequence[str] = ("file_path",)) -> DataFrame:
    """Parse the loadable files into one row per CSV record.

    Each row has its file's `carry` columns, `record_no`, the raw `record`, the 16 typed film fields
    and `malformed`, which flags an invalid numeric value or a cell count that differs from the header's.
    """
    records = (
        with_outcome(files)
        .filter(F.col("outcome") == LOADED)
        .select(
            *carry,
            "csv_text",
            F.size("header").alias("width"),
            field_positions().alias("places"),
        )
        .select("*", F.posexplode(_split_records()).alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .withColumn("cells", evaluate_once(_split_cells(F.col("record"))))
    )
    typed_records = with_film_fields(
        records, F.size("cells") != F.col("width"), _unescape_cell
    )
    return typed_records.select(
        *carry, "record_no", "record", *FILM_FIELDS, "malformed"
    )


class YearFileTable:
    """A load source backed by a DataFrame of year files, with the same two views as `landing.LandingFolder`."""

    def __init__(self, files: DataFrame):
        self.spark = files.sparkSession
        self._files = files.withColumn("source_path", F.col("file_path"))

    def outcomes(self) -> DataFrame:
        """Return the load `outcome` for each `source_path`."""
        return with_outcome(self._files).select("source_path", "outcome")

    def records(self) -> DataFrame:
        """Return the records of the loaded files: `source_path`, the 16 typed film fields and `malformed`."""
        return parse_records(self._files, carry=["source_path"]).drop(
            "record_no", "record"
        )
