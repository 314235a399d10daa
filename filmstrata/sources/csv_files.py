"""CSV readers and writers that round-trip data unchanged.

By default, Spark escapes quotes with a backslash, trims values on write and ends a record at any
line break, which misaligns or corrupts film overviews. This dialect doubles quotes, following RFC 4180.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from filmstrata.sources.folders import escape_glob

# Multiline CSV files are not splittable across tasks, so keep each file small.
RECORDS_PER_FILE = 250_000

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_READ_OPTIONS = {
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
}


def write_csv(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write the CSV dataset `name` under `output_dir`, overwriting any existing one, and return its path.

    Every file has a header. Nulls, empty strings and NaN are all written as empty fields.
    """
    path = f"{output_dir}/{name}"
    nan_to_null = {
        field.name: F.when(~F.isnan(field.name), F.col(field.name))
        for field in rows.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    (
        rows.withColumns(nan_to_null)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(**_DIALECT, **_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files recursively from `path`, matching columns to `schema` by position.

    Empty or unparseable fields become null. Add a `_corrupt_record` string column to the
    schema to inspect malformed records. For files with differing headers, see `year_files`.
    """
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, **_READ_OPTIONS)
        .csv(path, recursiveFileLookup=True)
    )


def read_cells(
    spark: SparkSession, files: Sequence[str], width: int, line_end: str
) -> DataFrame:
    """Read CSV files with `width` header columns into `file_path`, `cells` (`width` strings) and `ragged`.

    `ragged` flags records with too many or too few fields. Blank lines are skipped.
    """
    column_names = [f"cell{index}" for index in range(width)]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in (*column_names, "_corrupt_record"))
    )
    rows = reader.options(**_DIALECT, **_READ_OPTIONS).csv(
        list(map(escape_glob, files)), lineSep=line_end
    )
    corrupt_record = F.col("_corrupt_record")
    records = rows.select(
        "_metadata.file_path", F.array(*column_names).alias("cells"), corrupt_record
    )
    is_blank = F.regexp_like(corrupt_record, F.lit(r"\A\s*\z")) & ~F.concat_ws(
        "", "cells"
    ).rlike(r"\S")
    return records.filter(corrupt_record.isNull() | ~is_blank).select(
        "file_path", "cells", corrupt_record.isNotNull().alias("ragged")
    )
