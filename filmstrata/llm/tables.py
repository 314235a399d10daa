"""Readers for the corpus tables, each stored as `<name>.parquet` in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.tables import input_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: (page_id, url, html)."""
    return spark.read.parquet(input_path(data_dir, "pages"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: (doc_id, quality), where 1 is high quality and 0 is low."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: (item_id, text)."""
    return spark.read.parquet(input_path(data_dir, "benchmark"))
