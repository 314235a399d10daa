"""Fault injection to verify that an interrupted run resumes safely on a given cluster and storage system."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.plans.bronze import YearFiles
from filmstrata.plans.catalog import run_from_year_files
from filmstrata.plans.ledger import CompletedOutput
from filmstrata.plans.silver import SILVER_TABLE, build_silver
from filmstrata.sources.tables import write_table


class SimulatedFailure(Exception):
    """Raised to deliberately interrupt a run during a recovery test."""


def stop_while_writing_silver(bronze: DataFrame, folder: str) -> DataFrame:
    """Write part of silver and then fail. This simulates the worst case: a readable but incomplete table."""
    write_table(
        build_silver(bronze).filter(F.month("release_date") <= 6), folder, SILVER_TABLE
    )
    raise SimulatedFailure(f"stopped while writing {folder}/{SILVER_TABLE}")


def simulate_restart(
    files: YearFiles, source: str, output_dir: str, run_date: date
) -> dict[str, CompletedOutput]:
    """Fail a run during the silver write, resume it, and return the completed outputs recorded in the ledger."""
    with suppress(SimulatedFailure):
        run_from_year_files(
            files,
            source,
            output_dir,
            run_date,
            resume=True,
            write_silver=stop_while_writing_silver,
        )
    return run_from_year_files(files, source, output_dir, run_date, resume=True)
