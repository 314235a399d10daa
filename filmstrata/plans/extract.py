"""Extract stage: join listed films with their details and write one CSV output per release year.

The jobs take `entries` from `listings.flatten_listings` and `details` from
`details.latest_details`. Each entry with matching details produces one record; unmatched entries are dropped.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.functions.lists import to_list_text
from filmstrata.operators.ranking import find_cumulative_cutoff, with_row_number
from filmstrata.operators.repeats import replicate_rows
from filmstrata.operators.skew import find_hot_keys, prepare_lookup_join, salted_join
from filmstrata.schemas import (
    EXTRACT_SCHEMA,
    FILM_FIELDS,
    FIRST_YEAR,
    FLAG_FIELDS,
    LAST_YEAR,
    LIST_FIELDS,
)
from filmstrata.sources import folders
from filmstrata.sources.csv_files import read_csv, write_csv
from filmstrata.sources.scratch import materialize, materialize_all
from filmstrata.sources.year_files import NAME_PREFIX, year_file_name

log = logging.getLogger(__name__)

EXTRACT_OUTPUT = "extracted"

# Default maximum number of records in a capped extract.
RECORD_CAP = 106_632

_ENTRY_COLUMNS = ("release_year", "crawl_id", "entry_no", "movie_id")
_LISTING_ORDER = ("crawl_id", "entry_no")


def _select_valid_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.withColumnRenamed("id", "movie_id")
        .select(*_ENTRY_COLUMNS)
        .filter(F.col("movie_id").isNotNull())
    )


def _join_details_with_counts(entries: DataFrame, details: DataFrame) -> DataFrame:
    return (
        entries.groupBy("release_year", "movie_id")
        .agg(F.count("*").alias("copies"))
        .join(details, "movie_id")
    )


def _count_records_per_year(records: DataFrame) -> dict[int, int]:
    return dict(
        sorted(records.groupBy("release_year").sum("copies").collect(), reverse=True)
    )


def look_up_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Return the distinct records for each release year, with their occurrence count in `copies`.

    Every crawl lists a year's films again, so popular films are heavily duplicated. Aggregating
    the entries first reduces the join input to one row per film and year.
    """
    return _join_details_with_counts(_select_valid_entries(entries), details)


def select_crawls_up_to_cap(
    entries: DataFrame, details: DataFrame, cap: int
) -> DataFrame:
    """Return the records of all crawls up to and including the one that reaches `cap`, newest year first.

    Both inputs are materialized so their JSON is parsed only once. Record counts per crawl are computed from
    the id columns alone, and their cumulative sum determines the cutoff crawl. Full rows are joined only after that.
    """
    valid_entries, details = materialize_all(
        entries=_select_valid_entries(entries), details=details
    )
    semi_join = prepare_lookup_join(
        valid_entries,
        ["movie_id"],
        _LISTING_ORDER,
        details.count(),
        row_bytes=16,
        how="semi",
    )
    matched = semi_join(valid_entries, details.select("movie_id"))
    crawl_counts = materialize(
        matched.groupBy("release_year", "crawl_id").agg(F.count("*").alias("copies")),
        "crawls",
    )

    year_col, remaining = F.col("release_year"), cap
    for year, count in _count_records_per_year(crawl_counts).items():
        if count >= remaining:
            last_crawl = find_cumulative_cutoff(
                crawl_counts.filter(year_col == year), "crawl_id", "copies", remaining
            )
            valid_entries = valid_entries.filter(
                (year_col > year)
                | ((year_col == year) & (F.col("crawl_id") <= last_crawl))
            )
            break
        remaining -= count
    return salted_join(
        valid_entries,
        details,
        find_hot_keys(valid_entries, ["movie_id"]),
        _LISTING_ORDER,
    )


def take_first_records(
    entries: DataFrame, details: DataFrame, cap: int = RECORD_CAP
) -> DataFrame:
    """Return the first `cap` records by descending year and then listing order, with a 1-based `record_no`.

    At most one crawl's records beyond the cap are sorted.
    """
    records = select_crawls_up_to_cap(entries, details, cap)
    ranked = with_row_number(records, [F.desc("release_year"), "crawl_id", "entry_no"])
    fields = details.drop("movie_id").columns
    return ranked.filter(F.col("position") <= cap).select(
        F.col("position").alias("record_no"), *_ENTRY_COLUMNS, *fields
    )


def _format_for_csv(records: DataFrame) -> DataFrame:
    flags = {
        name: F.when(F.col(name), "True").when(~F.col(name), "False")
        for name in FLAG_FIELDS
    }
    return records.withColumns(
        flags | {name: to_list_text(name) for name in LIST_FIELDS}
    )


def write_year_outputs(
    records: DataFrame,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> dict[int, int]:
    """Write `extracted/movies_data_<year>.csv/` for every year in the range and return the record count per year.

    Each record is written `copies` times. A single job writes all years and overwrites the entire
    previous extract. Large years are split across tasks, while small years produce a single file.
    Years with no records get a header-only file.
    """
    spark = records.sparkSession
    records = materialize(
        _format_for_csv(
            records.filter(F.col("release_year").between(first_year, last_year))
        ),
        "records",
    )
    nonzero_counts = _count_records_per_year(records)
    replicated = replicate_rows(records, "release_year", nonzero_counts).select(
        "release_year", *FILM_FIELDS
    )
    path = write_csv(replicated, folder, EXTRACT_OUTPUT, partition_by=["release_year"])

    counts = {
        year: nonzero_counts.get(year, 0)
        for year in range(last_year, first_year - 1, -1)
    }
    for year, count in counts.items():
        year_path = f"{path}/{year_file_name(year)}"
        if count:
            folders.rename(spark, f"{path}/release_year={year}", year_path)
        else:
            folders.write_text(
                spark, f"{year_path}/part-00000.csv", ",".join(FILM_FIELDS) + "\n"
            )
        log.info("extracted %d records for %d", count, year)
    return counts


def read_year_outputs(
    spark: SparkSession, folder: str, schema: StructType = EXTRACT_SCHEMA
) -> DataFrame:
    """Read the extract, deriving each record's `release_year` from its output directory name."""
    records = read_csv(spark, f"{folder}/{EXTRACT_OUTPUT}", schema)
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    year = F.regexp_extract(relative_path, rf"^{NAME_PREFIX}(\d+)", 1).cast("int")
    return records.select(year.alias("release_year"), "*")
