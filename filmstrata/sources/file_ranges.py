"""Data skipping for range-partitioned Parquet files, so that a batch opens only the files it affects.

Only a few numbers per file are collected to the driver, on top of the file listing Spark already holds.
"""

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.search import search_sorted, long_array
from filmstrata.sources import folders

FileRanges = Mapping[str, Sequence[int]]

# Maximum number of range predicates pushed down to Parquet. Extra intervals are merged without changing the result.
PUSHED_STRETCHES = 32

_RANGES_FILE = "_ranges.json"


@dataclass(frozen=True)
class Extent:
    """The lower and upper bounds of a stored row's lookup key, as longs; they are equal for a single-valued key."""

    low: Column
    high: Column

    @classmethod
    def at(cls, column: str) -> "Extent":
        """Create an extent for rows looked up by a single column."""
        return cls(F.col(column), F.col(column))

    def arrange(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition and sort rows for writing. `keys` spread skewed values across partitions."""
        return rows.repartitionByRange(self.low, *keys).sortWithinPartitions(
            self.low, *keys
        )

    def file_ranges(self, spark: SparkSession, folder: str) -> FileRanges:
        """Return each file's min/max in a fully written folder, computed on first use and cached in a sidecar file."""
        stats_path = f"{folder}/{_RANGES_FILE}"
        if not folders.exists(spark, stats_path):
            ranges = (
                spark.read.parquet(folder)
                .groupBy("_metadata.file_name")
                .agg(F.min(self.low), F.max(self.high))
            )
            folders.write_text(spark, stats_path, json.dumps(ranges.collect()))
        return {
            f"{folder}/{name}": bounds
            for name, *bounds in json.loads(folders.read_text(spark, stats_path))
        }


class AffectedRanges:
    """Intervals covering all values in a single-column DataFrame of longs. No interval crosses a file boundary."""

    def __init__(self, values: DataFrame, file_ranges: FileRanges):
        boundaries = sorted(
            {
                bound
                for low, high in file_ranges.values()
                for bound in (low, min(high + 1, 2**63 - 1))
            }
        )
        buckets = (
            values.toDF("value")
            .dropna()
            .groupBy(search_sorted(boundaries, F.col("value")).alias("border"))
        )
        intervals = sorted(buckets.agg(F.min("value"), F.max("value")).collect())
        self._starts = [start for _, start, _ in intervals]
        self._ends = [end for _, _, end in intervals]

    def files(self, file_ranges: FileRanges) -> list[str]:
        """Return the files whose range overlaps an interval."""

        def overlaps(low: int, high: int) -> bool:
            index = bisect_right(self._starts, high)
            return index > 0 and self._ends[index - 1] >= low

        return [path for path, bounds in file_ranges.items() if overlaps(*bounds)]

    def _stretches(self) -> list[tuple[int, int]]:
        """Merge the intervals into at most `PUSHED_STRETCHES` ranges, preserving the widest gaps."""
        indices_by_gap = sorted(
            range(1, len(self._starts)),
            key=lambda i: self._ends[i - 1] - self._starts[i],
        )
        split_indices = [
            0,
            *sorted(indices_by_gap[: PUSHED_STRETCHES - 1]),
            len(self._starts),
        ]
        return [
            (self._starts[start], self._ends[stop - 1])
            for start, stop in pairwise(split_indices)
        ]

    def holds(self, extent: Extent) -> Column:
        """Test whether a row's extent overlaps an interval. Simple comparisons come first so Parquet can skip pages."""
        if not self._starts:
            return F.lit(False)
        pushdown_filter = reduce(
            or_,
            (
                (extent.high >= start) & (extent.low <= end)
                for start, end in self._stretches()
            ),
        )
        return pushdown_filter & (
            F.get(long_array(self._ends), search_sorted(self._starts, extent.high))
            >= extent.low
        )
