"""Profiling and audit queries over a directory of input tables. Any tables they write go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans.listings import flatten_listings
from filmstrata.plans.silver import read_films
from filmstrata.quality import bronze, files, films, profile, responses
from filmstrata.schemas import MEASURES
from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import (
    flatten,
    read_bronze,
    read_detail_responses,
    read_listing_pages,
    read_year_files,
    write_table,
)

# Bronze columns used as grouping and join keys, where a frequent value causes data skew.
KEY_COLUMNS = ["id", "title", "release_date", "genres", "production_countries"]


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze table's size, schema, and null and non-null counts per column."""
    return profile.profile_columns(read_bronze(spark, data_dir))


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the silver table's size, column types, and null counts after cleaning."""
    return profile.profile_columns(read_films(spark, data_dir)).drop("nullable")


def silver_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of each numeric film measure after cleaning."""
    return flatten(profile.value_ranges(read_films(spark, data_dir), MEASURES))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five films with the lowest ids, with their derived month and year."""
    silver_films = read_films(spark, data_dir).select(
        "id", "title", "release_date", "month_name", "year"
    )
    return profile.preview(silver_films, ["id"], 5)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each bronze column."""
    return profile.estimate_distinct_values(read_bronze(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in the bronze key columns, such as the id of a repeatedly fetched film."""
    return profile.estimate_frequent_values(read_bronze(spark, data_dir), KEY_COLUMNS)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric film measures per genre."""
    return films.estimate_percentiles(read_films(spark, data_dir))


def approx_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per country and load, then estimate per-load and cumulative distinct film counts."""
    sketches = bronze.sketch_films_per_load(read_bronze(spark, data_dir))
    return bronze.estimate_growth(
        write_table(sketches, scratch_folder(spark, "growth"), "film_sketches")
    )


def listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first film in each release year's latest listing."""
    return responses.sample_listings(read_listing_pages(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's pagination progress and stop reason."""
    return responses.audit_crawls(read_listing_pages(spark, data_dir))


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed films that have no usable detail response and need to be refetched."""
    entries = flatten_listings(read_listing_pages(spark, data_dir))
    return responses.find_missing_details(
        entries, read_detail_responses(spark, data_dir)
    )


def extract_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing entries and films included in the extract per release year."""
    entries = flatten_listings(read_listing_pages(spark, data_dir))
    return responses.measure_extract_yield(
        entries, read_detail_responses(spark, data_dir)
    )


def detail_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the detail responses: which keys occur, how often, and since when."""
    return responses.count_detail_keys(read_detail_responses(spark, data_dir))


def source_silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the latest detail responses to find films that differ or are missing from either side."""
    return responses.reconcile_with_source(
        read_films(spark, data_dir), read_detail_responses(spark, data_dir)
    )


def year_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file and quarantine its malformed records."""
    return files.validate_year_files(
        read_year_files(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load that reach silver or are dropped, by reason, and quarantine the dropped rows."""
    return bronze.reconcile_loads(
        read_bronze(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def typing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per load and column that become null when cast to their silver types."""
    return bronze.count_cast_failures(read_bronze(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the conflicting columns that deduplication must resolve for each duplicate id."""
    return bronze.find_id_conflicts(read_bronze(spark, data_dir))


def list_parse_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genre, country and language names that silver's list parsing drops or wrongly introduces."""
    return bronze.find_list_parsing_mismatches(read_bronze(spark, data_dir))


def invalid_film_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned films with invalid or inconsistent measures, with one row per rule violation."""
    return films.find_invalid_values(read_films(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films per release year that the gold reports omit or misreport because of missing values."""
    return films.measure_report_coverage(read_films(spark, data_dir))


def profit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films whose profit percentage is an outlier for their release year."""
    return films.find_profit_outliers(read_films(spark, data_dir))
