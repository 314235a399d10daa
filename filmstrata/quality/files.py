"""Validation of landed year files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.sources.tables import write_table
from filmstrata.sources.year_files import parse_records, record_count, with_outcome

QUARANTINE_TABLE = "malformed_records"


def validate_year_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Report whether the bronze load accepts each file and how many of its records are malformed.

    Malformed records are quarantined verbatim, with their file path and record number, in the
    `malformed_records` table in `output_dir`.
    """
    malformed = (
        parse_records(files)
        .filter("malformed")
        .select("file_path", "record_no", "record")
    )
    quarantine = write_table(malformed, output_dir, QUARANTINE_TABLE)
    return (
        with_outcome(files)
        .select("file_path", "outcome", record_count().alias("records"))
        .join(
            quarantine.groupBy("file_path").agg(
                F.count("*").alias("malformed_records")
            ),
            "file_path",
            "left",
        )
        .fillna(0)
    )
