"""End-to-end catalogue pipeline: extract, bronze, silver and gold, each reading the previous stage's stored output."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.concurrency import map_concurrently
from filmstrata.plans import bronze, extract, gold
from filmstrata.plans.details import latest_details
from filmstrata.plans.ledger import CompletedOutput, RunLedger
from filmstrata.plans.listings import flatten_listings
from filmstrata.plans.silver import SILVER_TABLE, store_silver
from filmstrata.quality.profile import profile_columns, value_ranges
from filmstrata.schemas import FIRST_YEAR, LAST_YEAR, MEASURES
from filmstrata.sources.tables import (
    read_detail_responses,
    read_listing_pages,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

AUDIT_FOLDER = "audit"
BRONZE_PROFILE = "bronze_profile"
SILVER_RANGES = "silver_ranges"

SilverWriter = Callable[[DataFrame, str], DataFrame]


def run_from_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    cap: int | None = None,
    resume: bool = False,
) -> dict[str, CompletedOutput]:
    """Run every stage on the landed API responses in `input_dir`, and return the outputs by name.

    `cap` limits the number of extracted records. With `resume`, outputs completed by an interrupted
    run with the same arguments are kept; otherwise all outputs are overwritten.
    """
    if first_year > last_year:
        raise ValueError(f"the year range {first_year} to {last_year} is empty")

    def write_extract() -> int:
        entries = flatten_listings(
            read_listing_pages(spark, input_dir), first_year, last_year
        )
        details = latest_details(read_detail_responses(spark, input_dir))
        if cap is None:
            records = extract.look_up_details(entries, details)
        else:
            records = extract.take_first_records(entries, details, cap).withColumn(
                "copies", F.lit(1)
            )
        return sum(
            extract.write_year_outputs(
                records, output_dir, first_year, last_year
            ).values()
        )

    arguments = {
        "responses": input_dir,
        "run_date": run_date,
        "years": (first_year, last_year),
        "cap": cap,
    }
    ledger = RunLedger(spark, output_dir)
    ledger.start_run(arguments, resume)
    ledger.produce(extract.EXTRACT_OUTPUT, write_extract)
    ledger.produce(
        bronze.BRONZE_TABLE,
        lambda: bronze.load_extract(spark, output_dir, run_date).count(),
    )
    _build_silver_and_gold(spark, output_dir, ledger, store_silver)
    return ledger.finished


def run_from_year_files(
    files: bronze.YearFiles,
    source: str,
    output_dir: str,
    run_date: date,
    resume: bool = False,
    write_silver: SilverWriter = store_silver,
) -> dict[str, CompletedOutput]:
    """Run bronze, silver and gold on landed year files, and return the outputs by name.

    `source` identifies where the files come from, which prevents resuming a run that had a different input.
    """
    spark = files.spark
    ledger = RunLedger(spark, output_dir)
    ledger.start_run({"year_files": source, "run_date": run_date}, resume)
    ledger.produce(
        bronze.BRONZE_TABLE,
        lambda: bronze.load_year_files(files, output_dir, run_date).rows.count(),
    )
    _build_silver_and_gold(spark, output_dir, ledger, write_silver)
    return ledger.finished


def _build_silver_and_gold(
    spark: SparkSession, folder: str, ledger: RunLedger, write_silver: SilverWriter
) -> None:
    """Build silver and gold from the stored bronze table. Outputs that read the same layer are written concurrently."""

    def write_outputs(writers: dict[str, Callable[[], DataFrame]]) -> None:
        map_concurrently(
            spark,
            lambda name: ledger.produce(name, lambda: writers[name]().count()),
            writers,
        )

    bronze_rows = read_table(spark, folder, bronze.BRONZE_TABLE)
    bronze.log_raw_rows(bronze_rows)
    write_profile = partial(
        _write_audit, profile_columns(bronze_rows), folder, BRONZE_PROFILE
    )
    write_outputs(
        {
            SILVER_TABLE: partial(write_silver, bronze_rows, folder),
            BRONZE_PROFILE: write_profile,
        }
    )

    films = read_table(spark, folder, SILVER_TABLE)
    report_writers = {
        name: partial(gold.publish_report, films, folder, name) for name in gold.REPORTS
    }
    write_outputs(
        report_writers
        | {
            SILVER_RANGES: partial(
                _write_audit, value_ranges(films, MEASURES), folder, SILVER_RANGES
            )
        }
    )


def _write_audit(findings: DataFrame, folder: str, name: str) -> DataFrame:
    """Write and log a data profile, which has at most one row per column of the profiled table."""
    audit_table = write_table(findings, f"{folder}/{AUDIT_FOLDER}", name)
    for row in audit_table.collect():
        log.info("%s: %s", name, row.asDict())
    return audit_table
