"""Batch jobs exposed as queries over a folder of input tables. Outputs are written to a scratch folder."""

from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.times import utc_date
from filmstrata.plans import (
    bronze,
    catalog,
    extract,
    gold,
    history,
    incremental,
    silver,
    upkeep,
)
from filmstrata.plans.arrivals import BronzeTable
from filmstrata.plans.details import latest_details
from filmstrata.plans.links import build_name_bridge_table
from filmstrata.plans.listings import flatten_listings
from filmstrata.plans.recovery import simulate_restart
from filmstrata.sources.deliveries import split_by_arrival
from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import (
    flatten,
    read_arrivals,
    read_bronze,
    read_detail_responses,
    read_listing_pages,
    read_table,
    read_year_files,
    write_table,
)
from filmstrata.sources.versioned import VersionStore
from filmstrata.sources.year_files import YearFileTable

# A fixed run date keeps the queries reproducible; scheduled runs pass their own.
RUN_DATE = date(2025, 3, 31)


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing entry in each crawl, up to the page where pagination stopped."""
    return flatten_listings(
        read_listing_pages(spark, data_dir), fields=["id", "popularity"]
    )


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's latest usable detail response as a flat record."""
    return flatten(latest_details(read_detail_responses(spark, data_dir)))


def extract_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listed films' details as one CSV output per release year, and read them back."""
    folder = scratch_folder(spark, "extract")
    entries = flatten_listings(read_listing_pages(spark, data_dir))
    details = latest_details(read_detail_responses(spark, data_dir))
    extract.write_year_outputs(extract.look_up_details(entries, details), folder)
    return extract.read_year_outputs(spark, folder)


def capped_extract(
    spark: SparkSession, data_dir: str, cap: int = extract.RECORD_CAP
) -> DataFrame:
    """Return up to `cap` records for listed films that have details, newest year first."""
    entries = flatten_listings(read_listing_pages(spark, data_dir))
    details = latest_details(
        read_detail_responses(spark, data_dir), ["title", "release_date"]
    )
    return extract.take_first_records(entries, details, cap)


def bronze_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the landed year files into bronze, write it as Parquet and CSV, and read it back."""
    files = YearFileTable(read_year_files(spark, data_dir))
    return flatten(
        bronze.load_year_files(files, scratch_folder(spark, "load"), run_date).rows
    )


def combined_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as CSV and read it back."""
    return flatten(
        bronze.export_csv(read_bronze(spark, data_dir), scratch_folder(spark, "export"))
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from bronze, write it and read it back."""
    return flatten(
        silver.store_silver(
            read_bronze(spark, data_dir), scratch_folder(spark, "silver")
        )
    )


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver once, publish the seven reports from it, and return their chart rows."""
    folder = scratch_folder(spark, "gold")
    films = silver.store_silver(read_bronze(spark, data_dir), folder)
    return gold.chart_rows(gold.publish_reports(films, folder))


def _counts_to_chart_rows(
    spark: SparkSession, report_name: str, counts: dict[str, int]
) -> DataFrame:
    count_map = F.map_from_arrays(
        F.lit(list(counts)), F.lit([float(count) for count in counts.values()])
    )
    return spark.tvf.posexplode(count_map).select(
        F.lit(report_name), F.col("pos") + 1, "key", "value"
    )


def catalog_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from API responses to gold; return the chart rows and the row count per stage."""
    folder = scratch_folder(spark, "catalog")
    completed = catalog.run_from_responses(spark, data_dir, folder, RUN_DATE)
    stages = [extract.EXTRACT_OUTPUT, bronze.BRONZE_TABLE, silver.SILVER_TABLE]
    stage_counts = _counts_to_chart_rows(
        spark, "stage_rows", {stage: completed[stage].row_count for stage in stages}
    )
    return gold.chart_rows(gold.read_reports(spark, folder)).union(stage_counts)


def catalog_resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a run during the silver write and resume it; return each output's row count and the run that completed it."""
    folder = scratch_folder(spark, "catalog")
    completed = simulate_restart(
        YearFileTable(read_year_files(spark, data_dir)), data_dir, folder, RUN_DATE
    )
    layers = {
        name: read_table(spark, folder, name)
        for name in (bronze.BRONZE_TABLE, silver.SILVER_TABLE)
    }
    output_stats = (
        df.select(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.lit(completed[name].run).alias("finished_in_run"),
        )
        for name, df in (layers | gold.read_reports(spark, folder)).items()
    )
    return reduce(DataFrame.union, output_stats)


def bronze_merge_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by load, insert arrivals not already present, and return the row counts per load."""
    table = BronzeTable(spark, scratch_folder(spark, "bronze"))
    table.append(read_bronze(spark, data_dir))
    return table.merge(read_arrivals(spark, data_dir))


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = upkeep.TARGET_FILE_BYTES
) -> DataFrame:
    """Write bronze with separate files for each day's arrivals, compact it, and return row and file counts per load."""
    table = BronzeTable(spark, scratch_folder(spark, "bronze"))
    table.append(read_bronze(spark, data_dir))
    table.append(read_arrivals(spark, data_dir), delivery=utc_date("arrived_at"))
    files_before = upkeep.count_files(table)
    upkeep.compact(table, target_bytes)
    file_counts = {
        "files_before": upkeep.lookup_by_load(files_before),
        "files_after": upkeep.lookup_by_load(upkeep.count_files(table)),
    }
    agg_exprs = F.count("*").alias("row_count"), F.count_distinct("id").alias(
        "distinct_ids"
    )
    return table.read().groupBy("sample_date").agg(*agg_exprs).withColumns(file_counts)


def deleted_films_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze and silver, purge films deleted at the source, and publish the reports without them."""
    folder = scratch_folder(spark, "purge")
    bronze_rows = read_bronze(spark, data_dir)
    bronze_table = BronzeTable(spark, f"{folder}/bronze")
    silver_store = VersionStore(spark, f"{folder}/silver")
    bronze_table.append(bronze_rows)
    silver_store.commit(silver.build_silver(bronze_rows), 0)
    purge_result = upkeep.purge_films(
        bronze_table,
        silver_store,
        upkeep.find_deleted_ids(read_detail_responses(spark, data_dir)),
    )
    reports = gold.publish_reports(silver_store.read_latest(), folder)
    return gold.chart_rows(reports).union(
        _counts_to_chart_rows(spark, "purge", asdict(purge_result))
    )


def _read_bronze_and_arrival_batches(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        read_bronze(spark, data_dir),
        *split_by_arrival(read_arrivals(spark, data_dir), "arrived_at"),
    ]


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, upsert each subsequent arrival batch, and return the resulting films."""
    table = incremental.SilverTable(spark, scratch_folder(spark, "silver"))
    for batch in _read_bronze_and_arrival_batches(spark, data_dir):
        table.merge(batch)
    return flatten(table.films())


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the financial totals per country and refresh them incrementally after each arrival batch."""
    folder = scratch_folder(spark, "refresh")
    table = incremental.SilverTable(spark, f"{folder}/silver")
    totals = incremental.country_totals(spark, f"{folder}/country_totals")
    for batch in _read_bronze_and_arrival_batches(spark, data_dir):
        table.merge(batch)
        totals.refresh(table)
    return incremental.country_finance(totals.read())


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films added, removed or changed in each load relative to the previous load."""
    return history.compare_loads(read_bronze(spark, data_dir))


def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history table, with one row per film version and its validity period."""
    bronze_rows = read_bronze(spark, data_dir).unionByName(
        read_arrivals(spark, data_dir).drop("arrived_at")
    )
    return write_table(
        history.build_film_versions(bronze_rows),
        scratch_folder(spark, "history"),
        "film_history",
    )


def top_countries_as_of_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by film count as of each load."""
    return history.rank_countries_as_of_loads(read_bronze(spark, data_dir))


def film_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table linking films to their genres, countries and languages, preserving the original names."""
    return write_table(
        build_name_bridge_table(read_bronze(spark, data_dir)),
        scratch_folder(spark, "links"),
        "film_names",
    )
