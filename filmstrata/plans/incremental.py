"""Incremental updates to silver and gold. I/O scales with batch size rather than table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.lists import non_empty_names, reported_countries
from filmstrata.functions.money import total_profit, total_profit_percentage
from filmstrata.operators.latest import WEIGHT, compute_upsert_changes
from filmstrata.operators.skew import prefilter_by_keys
from filmstrata.plans.silver import (
    CLEANING_RULES,
    LOAD_ORDER,
    clean,
    filter_rows_with_id,
    is_film,
)
from filmstrata.reports.gold import explode_countries
from filmstrata.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_RENAMES
from filmstrata.sources.scratch import materialize, scratch_scope
from filmstrata.sources.versioned import KeyedTable, VersionStore


def _to_bronze_schema(silver: DataFrame) -> DataFrame:
    source_columns = (
        f"raw.{name}" if name in CLEANING_RULES else SILVER_RENAMES.get(name, name)
        for name in BRONZE_COLUMNS
    )
    return silver.select(*source_columns).toDF(*BRONZE_COLUMNS)


class SilverTable:
    """A persisted silver table that upserts bronze rows, regardless of arrival order or batching.

    The result always matches a full rebuild from all rows merged so far. To guarantee this, the table
    also retains the raw values of cleaned columns, which are used for tie-breaking, and latest rows
    that are not valid films, which act as tombstones so an older row cannot restore a removed film.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["id"])

    def merge(self, bronze: DataFrame) -> None:
        """Insert, update and delete films in a single commit. Merging the same rows again is idempotent."""
        batch = filter_rows_with_id(bronze)
        with scratch_scope():
            existing = None if self.table.version() is None else self.rivals(batch)
            changes = compute_upsert_changes(existing, batch, ["id"], LOAD_ORDER)
            self.table.commit(
                clean(
                    changes.withColumns(
                        {"raw": F.struct(*CLEANING_RULES), "is_film": is_film()}
                    )
                )
            )

    def rivals(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows matching the batch's ids, in the bronze schema. Extra rows may be included.

        Ids and load dates are compared first, so a row is read in full only if the batch has the same or a later date.
        Newer existing rows take precedence on date alone and are returned with nulls in the other columns.
        """
        ids = batch.select("id")
        existing_dates = prefilter_by_keys(
            self.table.read(touching=ids).select("id", "sample_date"), ids
        )
        incoming_dates = batch.groupBy("id").agg(F.max("sample_date").alias("offered"))
        matched = materialize(existing_dates.join(incoming_dates, "id"), "rivals")
        candidate_ids = matched.filter("sample_date <= offered").select("id")
        full_rows = _to_bronze_schema(
            prefilter_by_keys(self.table.read(touching=candidate_ids), candidate_ids)
        )
        return full_rows.unionByName(
            matched.filter("sample_date > offered").drop("offered"),
            allowMissingColumns=True,
        )

    def films(self) -> DataFrame:
        """Return the films as of the latest commit."""
        return self.table.read(where=F.col("is_film")).select(*SILVER_COLUMNS)

    def film_changes_after(self, version: int) -> DataFrame:
        """Return the film rows added (weight +1) and retracted (weight -1) after `version`."""
        return (
            self.table.changes_after(version)
            .filter("is_film")
            .select(*SILVER_COLUMNS, WEIGHT)
        )


class IncrementalAggregate:
    """Sums over the films in a `SilverTable`, maintained incrementally from its change feed.

    `contributions` maps weighted films to rows containing the `keys`, the weight and the `amounts`.
    `entries` counts the contributions per key, and a key is dropped when its count reaches zero.
    Each version of the totals is numbered after the silver version it reflects, so a refresh can be
    retried, or catch up after an interruption, without double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        contributions: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        amounts: Sequence[str] = (),
    ):
        self._versions = VersionStore(spark, path)
        self._contributions = contributions
        self._keys = keys
        self._amounts = amounts

    def refresh(self, silver: SilverTable) -> None:
        """Update the totals to silver's latest commit, falling back to a full recompute if its changes have expired."""
        target_version = silver.table.version()
        current_version = self._versions.latest()
        if target_version == current_version:
            return
        is_incremental = current_version is not None and silver.table.has_changes_after(
            current_version
        )
        films = (
            silver.film_changes_after(current_version)
            if is_incremental
            else silver.films().withColumn(WEIGHT, F.lit(1))
        )
        weight = F.col(WEIGHT)
        weighted = self._contributions(films).select(
            *self._keys,
            weight.alias("entries"),
            *((weight * F.col(name)).alias(name) for name in self._amounts),
        )
        if is_incremental:
            weighted = weighted.unionByName(self.read())
        totals = weighted.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in ("entries", *self._amounts))
        )
        self._versions.publish(totals.filter(F.col("entries") > 0), target_version)

    def read(self) -> DataFrame:
        """Read the latest published totals."""
        return self._versions.read_latest()


def _country_finance_contributions(films: DataFrame) -> DataFrame:
    non_null_flags = {
        f"{name}s_known": F.col(name).isNotNull().cast("int")
        for name in ("budget", "revenue")
    }
    return explode_countries(films).withColumns(non_null_flags)


def country_totals(spark: SparkSession, path: str) -> IncrementalAggregate:
    """Aggregate budget and revenue per country. Non-null counts let a total revert to null when no values remain."""
    amounts = ["budget", "revenue", "budgets_known", "revenues_known"]
    return IncrementalAggregate(
        spark, path, _country_finance_contributions, ["country"], amounts
    )


def country_finance(totals: DataFrame) -> DataFrame:
    """Build the per-country financial report from the rows of `country_totals`."""
    sums = {
        f"total_{name}": F.when(F.col(f"{name}s_known") > 0, F.col(name))
        for name in ("budget", "revenue")
    }
    return totals.withColumns(sums).select(
        "country",
        *sums,
        total_profit(),
        total_profit_percentage(),
        F.col("entries").alias("total_movies"),
    )


def _dimension_entries(films: DataFrame) -> DataFrame:
    dimensions = films.select(
        WEIGHT,
        reported_countries(F.col("production_countries")).alias("country"),
        non_empty_names("genres").alias("genre"),
        F.array("month_name").alias("month"),
    )
    return dimensions.unpivot(WEIGHT, None, "dimension", "names").withColumn(
        "name", F.explode("names")
    )


def dimension_counts(spark: SparkSession, path: str) -> IncrementalAggregate:
    """Aggregate film counts per country, genre and release month."""
    return IncrementalAggregate(spark, path, _dimension_entries, ["dimension", "name"])
