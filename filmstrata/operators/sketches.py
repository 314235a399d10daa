"""Tree aggregation of mergeable sketches for jobs with very many tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_BRANCHES = 1024


def merge_sketches(
    rows: DataFrame,
    groups: Sequence[str],
    sketches: Mapping[str, Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Return one row per group with the named `sketches`; `merge` is the aggregate that combines a sketch column.

    Every task builds partial sketches. With a million tasks they would overload a single reducer,
    so they are merged in two stages, each with a fan-in of about a thousand.
    """
    branch = F.pmod(F.spark_partition_id(), F.lit(MERGE_BRANCHES)).alias("_branch")
    return (
        rows.groupBy(*groups, branch)
        .agg(*(sketch.alias(name) for name, sketch in sketches.items()))
        .groupBy(*groups)
        .agg(*(merge(name).alias(name) for name in sketches))
    )
