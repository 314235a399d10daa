"""Row replication by a count column, balanced across partitions."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of output rows per partition.
ROWS_PER_PART = 200_000

# A row with more copies than this is split across several partitions.
COPIES_KEPT_TOGETHER = 1_000


def replicate_rows(
    rows: DataFrame, group: str, group_sizes: Mapping[int, int]
) -> DataFrame:
    """Replicate each row `copies` times, in evenly sized partitions that each hold a single group.

    The rows must be distinct, and `group_sizes` is the sum of `copies` per group. Rows are replicated
    after the shuffle, so each is shuffled once, or once per target partition if it has many copies.
    """
    partition_counts = [
        math.ceil(size / ROWS_PER_PART) for size in group_sizes.values()
    ]
    *partition_offsets, total_partitions = accumulate(partition_counts, initial=0)
    if not total_partitions:
        return rows.drop("copies")

    def look_up_by_group(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(list(group_sizes)), F.lit(values))[F.col(group)]

    partition_count = F.col("_parts")
    split_count = F.col("_pieces")
    split_id = F.col("_piece")
    partition_id = look_up_by_group(partition_offsets) + F.pmod(
        F.hash(*rows.columns) + split_id, partition_count
    )
    return (
        rows.withColumn("_parts", look_up_by_group(partition_counts))
        .withColumn(
            "_pieces",
            F.least(partition_count, F.ceil(F.col("copies") / COPIES_KEPT_TOGETHER)),
        )
        .withColumn("_piece", F.explode(F.sequence(F.lit(1), split_count)))
        .repartitionById(total_partitions, partition_id.cast("int"))
        .withColumn("_copy", F.explode(F.sequence(split_id, "copies", split_count)))
        .select(rows.columns)
        .drop("copies")
    )
