"""Time-based operators that avoid pairwise event joins and processing all events of a key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.times import MINUTE_MICROS, micros_between, period_number
from filmstrata.operators.skew import SALT_COUNT_COLUMN, HotKeys, is_hot


def merge_intervals(
    intervals: DataFrame, key: str, gap_micros: int, count_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`first_at`, `last_at`) that are at most `gap_micros` apart, summing `count_columns`.

    Intervals that start in the same gap-sized time bucket always merge. They are pre-aggregated,
    so the window sees at most one row per bucket, even for a hot key.
    """
    aggregates = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in count_columns),
    ]
    window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, period_number("first_at", gap_micros).alias("_slot"))
        .agg(*aggregates)
        .withColumn(
            "_after_gap", micros_between(max_previous_end, "first_at") > gap_micros
        )
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(key, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def _candidate_time_buckets(timestamp: Column | str, tolerance_micros: int) -> Column:
    """Return the tolerance-sized time buckets a right row at `timestamp` can match: its own and the previous one."""
    bucket = period_number(timestamp, tolerance_micros)
    return F.array(bucket - 1, bucket)


def _next_match_per_bucket(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """For each time bucket in which a key has events, return its earliest `answer` from any later bucket."""
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(*keys, "_period")
        .agg(F.min("answer").alias("answer"))
        .withColumn("answer", F.min("answer").over(later_buckets))
        .filter(F.col("answer").isNotNull())
        .withColumn(time_col, F.col("answer")[time_col])
    )


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    tolerance_micros: int,
) -> DataFrame:
    """Match each left row to the earliest right row with the same `hot_keys.keys` up to `tolerance_micros` later.

    The match is added as `answer`, a struct of `time_col` and the other non-key columns of `right`,
    which break ties; it is null if there is no match. Both sides are unioned and scanned once in reverse
    time order per key and tolerance-sized time bucket, which avoids a pairwise join. Hot keys use
    one-minute buckets instead, each seeded with the earliest right row from a later bucket.
    """
    keys = list(hot_keys.keys)
    minute = period_number(time_col, MINUTE_MICROS)
    left_bucket = F.when(is_hot(), minute).otherwise(
        period_number(time_col, tolerance_micros)
    )
    right_buckets = F.when(is_hot(), F.array(minute)).otherwise(
        _candidate_time_buckets(time_col, tolerance_micros)
    )
    right_struct = F.struct(time_col, *right.drop(*keys, time_col).columns)
    candidates = hot_keys.mark(right).select(
        *keys,
        time_col,
        SALT_COUNT_COLUMN,
        right_struct.alias("answer"),
        F.explode(right_buckets).alias("_period")
    )
    events = (
        hot_keys.mark(left)
        .withColumn("_period", left_bucket)
        .unionByName(candidates, allowMissingColumns=True)
    )
    if hot_keys.count:
        events = events.unionByName(
            _next_match_per_bucket(events.filter(is_hot()), keys, time_col),
            allowMissingColumns=True,
        )

    lookahead_window = Window.partitionBy(*keys, "_period").orderBy(F.desc(time_col))
    earliest = F.col("_earliest")
    within_tolerance = micros_between(time_col, earliest[time_col]) <= tolerance_micros
    return (
        events.withColumn("_earliest", F.min("answer").over(lookahead_window))
        .filter(F.col("answer").isNull())
        .select(*left.columns, F.when(within_tolerance, earliest).alias("answer"))
    )
