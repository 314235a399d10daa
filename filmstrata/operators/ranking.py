"""Top-k lists, exact ranks and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmstrata.operators.skew import broadcast_if_small
from filmstrata.sources.scratch import materialize

Order = Sequence[Column | str]

# Running totals are computed in blocks of this many positions.
POSITIONS_PER_BLOCK = 1024

# Each pass of the cumulative cutoff search resolves this many bits of the result.
BITS_PER_PASS = 12


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows in a total order, numbered from 1 in a leading `place` column.

    Each task keeps its local top `k`, and only the final `k` rows are numbered.
    """
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def top_k_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `place`.

    For `k` up to 1000, Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def with_row_number(
    rows: DataFrame, order: Order, groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's exact 1-based `position` in a total order within its group, and the `group_size`.

    A window would sort a whole group, or the whole table, in one task. Instead the rows are evenly
    range-partitioned and numbered within each partition, offset by the row count of the preceding
    partitions. Range boundaries are sampled, so the partitions are materialized to keep them stable.
    The group columns must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        ),
        "slices",
    )
    partition_stats = partitioned.groupBy("_slice", *groups).agg(
        F.count("*").alias("_rows"), F.min("_index").alias("_first")
    )
    group_window = Window.partitionBy(*groups)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = partition_stats.select(
        "_slice",
        *groups,
        (preceding_count - F.col("_first") + 1).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined = partitioned.join(
        broadcast_if_small(offsets, partition_stats.count()), ["_slice", *groups]
    )
    return joined.select(
        *rows.columns,
        (F.col("_index") + F.col("_offset")).alias("position"),
        "group_size",
    )


def find_cumulative_cutoff(
    rows: DataFrame, key: str, amount: str, target_sum: int
) -> int:
    """Return the smallest integer `key` at which the cumulative sum of `amount` reaches `target_sum`.

    `rows` should be materialized, and its amounts must sum to at least `target_sum`. To avoid a sort,
    each pass sums the amounts in a few thousand key ranges and narrows the search to one of them.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        shift = max((high - low).bit_length() - BITS_PER_PASS, 0)
        bucket_sums = (
            rows.filter(F.col(key).between(low, high))
            .groupBy(F.shiftright(key, shift))
            .sum(amount)
        )
        for bucket, bucket_sum in sorted(bucket_sums.collect()):
            if bucket_sum >= target_sum:
                break
            target_sum -= bucket_sum
        low = bucket << shift
        high = (bucket + 1 << shift) - 1
    return low


def with_exclusive_prefix_sums(
    rows: DataFrame, group: str, position: str, **amounts: Column
) -> DataFrame:
    """Add, for each amount, its sum over the group's rows with a lower `position`, a unique non-null integer.

    Each block of positions is summed independently, so a large group is spread over many tasks. The total
    of the preceding blocks is added to each block as an extra row with a null position, which sorts first.
    """
    amount_columns = list(amounts)

    def build_prefix_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in amount_columns
        }

    blocks = rows.withColumns(
        {"_block": F.floor(F.col(position) / POSITIONS_PER_BLOCK), **amounts}
    )
    block_offsets = (
        blocks.groupBy(group, "_block")
        .agg(*(F.sum(name).alias(name) for name in amount_columns))
        .withColumns(build_prefix_sums(Window.partitionBy(group).orderBy("_block")))
        .dropna("all", subset=amount_columns)
    )
    return (
        blocks.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            build_prefix_sums(Window.partitionBy(group, "_block").orderBy(position))
        )
        .filter(F.col(position).isNotNull())
        .fillna(0, amount_columns)
        .drop("_block")
    )
