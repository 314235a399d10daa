"""Joins and group aggregates for skewed keys.

Adaptive query execution cannot split a skewed window at all, nor a skewed join whose other side has just
been aggregated on the same key. These operators detect the hot keys first and handle them separately.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.sources.scratch import materialize

# A key is always hot with at least HOT_KEY_ROWS rows, and never with fewer than MIN_HOT_KEY_ROWS.
HOT_KEY_ROWS = 100_000
MIN_HOT_KEY_ROWS = 256

BROADCAST_BYTES = 64 * 2**20

# Column added by `HotKeys.mark`: the number of salt buckets for a row's key, which is 1 unless the key is hot.
SALT_COUNT_COLUMN = "_salts"


@dataclass(frozen=True)
class HotKeys:
    """The key columns, the number of hot keys, and a materialized table of each hot key's hash and salt count."""

    keys: Sequence[str]
    count: int = 0
    table: DataFrame | None = None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `SALT_COUNT_COLUMN` to `rows`, which must contain the key columns."""
        if not self.count:
            return rows.withColumn(SALT_COUNT_COLUMN, F.lit(1))
        salt_counts = broadcast_if_small(self.table, self.count, row_bytes=16)
        marked = rows.join(
            salt_counts, F.xxhash64(*self.keys) == F.col("_hot_hash"), "left"
        )
        return marked.drop("_hot_hash").fillna({SALT_COUNT_COLUMN: 1})


def is_hot() -> Column:
    """Return whether a row marked by `HotKeys.mark` has a hot key."""
    return F.col(SALT_COUNT_COLUMN) > 1


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], by_share: bool = True
) -> HotKeys:
    """Find the hot keys in a materialized table with one row per key and its row count in `count`.

    With `by_share`, a key is also hot if it has at least as many rows as an average shuffle partition.
    """
    total_rows, max_count = counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    threshold = (
        min(
            HOT_KEY_ROWS,
            max(total_rows // get_shuffle_partitions(counts), MIN_HOT_KEY_ROWS),
        )
        if by_share
        else HOT_KEY_ROWS
    )
    if max_count < threshold:
        return HotKeys(keys)
    return _build_hot_keys(
        counts.filter(F.col("count") >= threshold)
        .groupBy(F.xxhash64(*keys))
        .sum("count"),
        keys,
        threshold,
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> HotKeys:
    """Find hot keys by counting rows per key hash. The job is skipped if the upper bound `max_rows` rules them out."""
    if max_rows is not None and max_rows < HOT_KEY_ROWS:
        return HotKeys(keys)
    return _build_hot_keys(rows.groupBy(F.xxhash64(*keys)).count(), keys, HOT_KEY_ROWS)


def _build_hot_keys(
    counts_by_hash: DataFrame, keys: Sequence[str], threshold: int
) -> HotKeys:
    hot_hashes = counts_by_hash.toDF("_hot_hash", "rows").filter(
        F.col("rows") >= threshold
    )
    salt_count = (4 * F.ceil(F.col("rows") / threshold)).cast("int")
    table = materialize(
        hot_hashes.select("_hot_hash", salt_count.alias(SALT_COUNT_COLUMN)), "hot_keys"
    )
    return HotKeys(keys, table.count(), table)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension (inner, left, semi or anti) on `hot_keys.keys`, whose types must match on both sides.

    Fact rows with a hot key are salted by a hash of the `spread_by` columns, which should distinguish them, and the
    dimension row is replicated for each salt. The salt depends only on column values, so task retries are deterministic.
    """
    if not hot_keys.count:
        return facts.join(dimension, list(hot_keys.keys), how)
    salted_facts = hot_keys.mark(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), SALT_COUNT_COLUMN).cast("int")
    )
    salted_dim = hot_keys.mark(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT_COLUMN) - 1))
    )
    return (
        salted_facts.drop(SALT_COUNT_COLUMN)
        .join(salted_dim.drop(SALT_COUNT_COLUMN), [*hot_keys.keys, "_salt"], how)
        .drop("_salt")
    )


def prepare_lookup_join(
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    row_count: int,
    row_bytes: int,
    how: str = "inner",
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a join function that broadcasts a dimension of the given size if it fits, or salts the hot keys of `facts`."""
    if fits_broadcast(row_count, row_bytes):
        return lambda rows, dimension: rows.join(
            F.broadcast(dimension), list(keys), how
        )
    hot_keys = find_hot_keys(facts, keys)
    return lambda rows, dimension: salted_join(
        rows, dimension, hot_keys, spread_by, how
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    row_bytes: int = 64,
) -> DataFrame:
    """Join facts to a materialized dimension, using the strategy `prepare_lookup_join` selects for its row count."""
    return prepare_lookup_join(
        facts, keys, spread_by, dimension.count(), row_bytes, how
    )(facts, dimension)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows that match `keys` on its columns. Matching is null-safe; the types must be the same.

    This avoids shuffling existing rows that a batch does not affect. If `keys` is too large to broadcast, filtering
    would itself need that shuffle, so all rows are returned. Callers must produce the same result either way.
    """
    if not fits_broadcast(keys.count(), row_bytes=16):
        return rows
    key_hash = F.xxhash64(*keys.columns)
    return rows.join(
        F.broadcast(keys.select(key_hash.alias("_wanted"))),
        key_hash == F.col("_wanted"),
        "semi",
    )


def with_group_aggregates(
    rows: DataFrame, hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add fixed-size group aggregates to each row, grouping by `hot_keys.keys`, which must not be null.

    Regular keys use a window. Hot keys use a groupBy with partial aggregation, and the results,
    one row per hot key, are joined back.
    """
    group_window = Window.partitionBy(*hot_keys.keys)
    window_aggregates = {
        name: aggregate.over(group_window) for name, aggregate in aggregates.items()
    }
    if not hot_keys.count:
        return rows.withColumns(window_aggregates)
    marked = hot_keys.mark(rows)
    hot_rows = marked.filter(is_hot()).drop(SALT_COUNT_COLUMN)
    regular_rows = marked.filter(~is_hot()).drop(SALT_COUNT_COLUMN)
    hot_aggregates = hot_rows.groupBy(*hot_keys.keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    hot_rows = hot_rows.join(
        broadcast_if_small(hot_aggregates, hot_keys.count), list(hot_keys.keys)
    )
    return regular_rows.withColumns(window_aggregates).unionByName(hot_rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before expensive per-row work. `by` should be evenly distributed.

    Adaptive query execution sizes partitions by bytes, and would coalesce narrow rows into just a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *by)


def fits_broadcast(row_count: int, row_bytes: int) -> bool:
    """Return whether the estimated table size is within the broadcast threshold."""
    return row_count * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, row_count: int, row_bytes: int = 64
) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is small enough; otherwise the join shuffles."""
    return F.broadcast(rows) if fits_broadcast(row_count, row_bytes) else rows
