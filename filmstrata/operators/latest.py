"""Deduplication to the latest row per key, and change sets for upserts and replacements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import explode_rows

# In a change set, +1 marks an inserted row and -1 a deleted row.
WEIGHT = "weight"


def _build_ranking_struct(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> Column:
    return F.struct(*order, *(name for name in columns if name not in (*keys, *order)))


def _get_unpacked_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [name if name in keys else f"_row.{name}" for name in columns]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, comparing by `order` and then by the other columns from left to right.

    Null sorts lowest and NaN highest. All columns break ties, so the result is independent of row
    order and task retries. Partial aggregation means that even a heavily skewed key shuffles only
    one row per task.
    """
    columns = rows.columns
    latest_row = F.max(_build_ranking_struct(columns, keys, order)).alias("_row")
    return (
        rows.groupBy(*keys).agg(latest_row).select(_get_unpacked_columns(columns, keys))
    )


def compute_upsert_changes(
    existing: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the weighted change set that upserts `batch` into `existing`, a result of `latest_per_key`.

    A row that does not rank above the existing one produces no change, so stale and duplicate rows are ignored.
    """
    if existing is None:
        return latest_per_key(batch, keys, order).withColumn(WEIGHT, F.lit(1))

    columns = batch.columns
    ranking_struct = _build_ranking_struct(columns, keys, order)
    existing_row = F.col("_holder")
    incoming_row = F.col("_challenger")
    upserts = (
        existing.select(*keys, ranking_struct.alias("_holder"))
        .unionByName(
            batch.select(*keys, ranking_struct.alias("_challenger")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.max(existing_row).alias("_holder"),
            F.max(incoming_row).alias("_challenger"),
        )
        .filter(existing_row.isNull() | (incoming_row > existing_row))
    )
    changes = explode_rows(
        {"_row": incoming_row, WEIGHT: F.lit(1)},
        {"_row": existing_row, WEIGHT: F.lit(-1)},
    )
    return (
        upserts.select(*keys, changes)
        .filter(F.col("_row").isNotNull())
        .select(*_get_unpacked_columns(columns, keys), WEIGHT)
    )


def compute_replacement_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Return the weighted change set that turns `old` into `new`; rows present in both cancel out."""
    inserts = new.withColumn(WEIGHT, F.lit(1))
    if old is None:
        return inserts
    return (
        inserts.unionByName(old.withColumn(WEIGHT, F.lit(-1)))
        .groupBy(*new.columns)
        .agg(F.sum(WEIGHT).cast("int").alias(WEIGHT))
        .filter(F.col(WEIGHT) != 0)
    )
