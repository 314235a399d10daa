"""Bronze layer: the records of all year files in one table, with their load date."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.concurrency import map_concurrently
from filmstrata.functions.casts import is_finite
from filmstrata.plans.extract import read_year_outputs
from filmstrata.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    FILM_FIELDS,
    FILM_TYPES,
    SCORE_FIELDS,
    build_nullable_schema,
)
from filmstrata.sources.csv_files import read_csv, write_csv
from filmstrata.sources.landing import LandingFolder
from filmstrata.sources.tables import write_table
from filmstrata.sources.year_files import LOADED, YearFileTable

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze"
COMBINED_CSV = "combined.csv"
SOURCES_TABLE = "sources"

RAW_PREVIEW_ROWS = 10

YearFiles = LandingFolder | YearFileTable


@dataclass(frozen=True)
class BronzeLoad:
    """Result of a bronze load: the stored table, the stored source report and the malformed record count."""

    rows: DataFrame
    sources: DataFrame
    malformed_records: int


def with_load_date(records: DataFrame, load_date: Column) -> DataFrame:
    """Select the 16 film fields and add the load date as a yyyy-MM-dd string in `sample_date`."""
    return records.select(*FILM_FIELDS, load_date.cast("string").alias("sample_date"))


def export_csv(bronze: DataFrame, folder: str) -> DataFrame:
    """Write bronze as `combined.csv/` in `folder` and return the rows as they read back."""
    path = write_csv(bronze.select(*BRONZE_COLUMNS), folder, COMBINED_CSV)
    return read_csv(bronze.sparkSession, path, BRONZE_SCHEMA)


def write_bronze(records: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Overwrite the bronze table and the combined CSV with typed records, and return the table."""
    bronze = write_table(
        with_load_date(records, F.lit(run_date.isoformat())), folder, BRONZE_TABLE
    )
    export_csv(bronze, folder)
    log.info("bronze has %d rows and %d columns", bronze.count(), len(bronze.columns))
    return bronze


def _build_source_report(sources: YearFiles) -> DataFrame:
    counts = (
        sources.records()
        .groupBy("source_path")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if("malformed").alias("malformed_records"),
        )
    )
    return sources.outcomes().join(counts, "source_path", "left").fillna(0)


def load_year_files(sources: YearFiles, folder: str, run_date: date) -> BronzeLoad:
    """Load landed year files into bronze, writing the parsed records directly.

    Sources that cannot be loaded are skipped, and malformed records are loaded as far as they can
    be parsed. The `sources` table lists every source with its outcome and record counts.
    """
    writers = (
        lambda: write_bronze(sources.records(), folder, run_date),
        lambda: write_table(_build_source_report(sources), folder, SOURCES_TABLE),
    )
    bronze, report = map_concurrently(sources.spark, lambda write: write(), writers)
    totals = F.count_if(F.col("outcome") != LOADED), F.zeroifnull(
        F.sum("malformed_records")
    )
    skipped, malformed = report.agg(*totals).first()
    level = logging.WARNING if skipped else logging.INFO
    log.log(
        level,
        "%d sources skipped and %d records malformed; see %s/%s",
        skipped,
        malformed,
        folder,
        SOURCES_TABLE,
    )
    return BronzeLoad(bronze, report, malformed)


def log_raw_rows(bronze: DataFrame) -> None:
    """Log a few bronze rows in full, to show what was loaded before any cleaning."""
    for row in bronze.take(RAW_PREVIEW_ROWS):
        log.info("bronze row: %s", row.asDict())


def load_extract(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """Load the extract's per-year outputs in `folder` into bronze, with the same types as landed files.

    These outputs share one known header, so Spark's CSV source can stream through them at any size.
    """
    records = read_year_outputs(spark, folder, build_nullable_schema(FILM_TYPES))
    finite_scores = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in SCORE_FIELDS
    }
    return write_bronze(records.withColumns(finite_scores), folder, run_date)
