"""Gold layer: publish the seven reports as tables from a single silver snapshot."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstrata.concurrency import map_concurrently
from filmstrata.reports import gold
from filmstrata.sources.tables import read_table, write_table

GOLD_FOLDER = "gold"


@dataclass(frozen=True)
class Report:
    """A report's build function and the columns used for chart labels and values."""

    build: Callable[[DataFrame], DataFrame]
    label: str
    value: str


REPORTS = {
    "top_countries_by_films": Report(gold.rank_countries_by_films, "country", "count"),
    "top_films_by_budget": Report(
        partial(gold.rank_films, by="budget"), "title", "budget"
    ),
    "top_films_by_revenue": Report(
        partial(gold.rank_films, by="revenue"), "title", "revenue"
    ),
    "releases_per_month": Report(gold.count_by_month, "month_name", "count"),
    "top_genre_shares": Report(gold.rank_genres, "genre", "share_pct"),
    "drama_films_per_year": Report(gold.count_genre_by_year, "year", "count"),
    "top_countries_by_profit": Report(
        gold.rank_countries_by_profit, "country", "profit_percentage"
    ),
}


def publish_report(films: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one report to `gold/<name>`, overwriting any existing table."""
    return write_table(REPORTS[name].build(films), f"{folder}/{GOLD_FOLDER}", name)


def publish_reports(films: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write all reports and return the written tables. Pass a stored table as `films` to allow column pruning."""
    return dict(
        zip(
            REPORTS,
            map_concurrently(
                films.sparkSession, partial(publish_report, films, folder), REPORTS
            ),
        )
    )


def read_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the published reports, keyed by name."""
    return dict(
        zip(
            REPORTS,
            map_concurrently(
                spark, partial(read_table, spark, f"{folder}/{GOLD_FOLDER}"), REPORTS
            ),
        )
    )


def _chart_series(name: str, df: DataFrame) -> DataFrame:
    """Convert a report to chart rows. Reports without a `place` column have one row per year, ranked in year order."""
    report = REPORTS[name]
    rank = (
        F.col("place")
        if "place" in df.columns
        else F.row_number().over(Window.orderBy(report.label))
    )
    return df.select(
        F.lit(name).alias("report"),
        rank.alias("place"),
        F.col(report.label).cast("string").alias("label"),
        F.col(report.value).cast("double").alias("value"),
    )


def chart_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into a single (report, place, label, value) DataFrame for dashboards."""
    return reduce(
        DataFrame.unionByName, (_chart_series(name, df) for name, df in reports.items())
    )
