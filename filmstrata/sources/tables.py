"""Parquet I/O for the five input tables, which are read with explicit schemas, and for job outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField

from filmstrata.schemas import INPUT_SCHEMAS

# By default, a file stream ignores files last modified more than seven days before the newest one.
STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": f"{10_000 * 365}d"}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, listing its folder recursively and processing the oldest files first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(**STREAM_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table, which has one row per film record and load."""
    return read_input(spark, data_dir, "movies_bronze")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows delivered since the last load, with their arrival timestamps."""
    return read_input(spark, data_dir, "bronze_arrivals")


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paginated API responses that list each year's films."""
    return read_input(spark, data_dir, "listing_pages")


def read_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API responses to per-film detail requests."""
    return read_input(spark, data_dir, "detail_responses")


def read_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files, one row per file."""
    return read_input(spark, data_dir, "year_files")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table `name` in `folder` and return a DataFrame backed by the written files."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by `write_table`."""
    return spark.read.parquet(f"{folder}/{name}")


def flatten(df: DataFrame) -> DataFrame:
    """Join arrays with '|' and cast floats to doubles, for tools that support neither arrays nor 32-bit floats."""

    def flatten_field(field: StructField) -> Column | str:
        if isinstance(field.dataType, ArrayType):
            return F.array_join(field.name, "|").alias(field.name)
        if isinstance(field.dataType, FloatType):
            return F.col(field.name).cast("double")
        return field.name

    return df.select(*map(flatten_field, df.schema))
