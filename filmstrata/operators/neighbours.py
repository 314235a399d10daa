"""An exact k-nearest-neighbour join for low-dimensional points.

The targets of each group are indexed in a packed R-tree: they are sorted along a Z-order curve and
packed into small leaves with bounding boxes, and consecutive boxes are grouped under parent boxes
up to one root per group. Each level is a table. A probe traverses the tree twice using equi-joins:
first by Z-order value to its own leaf, whose k-th nearest target gives an initial search radius,
then into every box within that radius. Every box holds at least k targets, so the distance to its
farthest corner also bounds the radius. This pruning keeps the work per probe small even near a
dense region or a discontinuity in the curve, where the initial radius is much too large.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.ranking import with_row_number
from filmstrata.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    salted_join,
    repartition_evenly,
)
from filmstrata.sources.scratch import materialize, release

# Entries per box. The last box of a group also takes the remainder, so none is left nearly empty.
NODE_CAPACITY = 16

# Z-order grid resolution in steps per unit. It affects search performance only, not correctness.
GRID_STEPS = 1024

# Estimated size of an entry with five axes and a payload of a dozen numbers.
_ENTRY_BYTES = 256


@dataclass(frozen=True)
class _IndexLevel:
    """One tree level as rows of (group, `_box`, `_entries`); an entry is a child box or, in a leaf, a target.

    All levels share `stored_visits`, so materializing one search step releases the previous one.
    """

    boxes: DataFrame
    entry_count: int
    stored_visits: list[DataFrame]

    def open(self, visits: DataFrame, group: str, axes: Sequence[str]) -> DataFrame:
        """Join visits to this level, replacing each `_box` with that box's `_entries`."""
        join_keys = [group, "_box"]
        if fits_broadcast(self.entry_count, _ENTRY_BYTES):
            return visits.join(F.broadcast(self.boxes), join_keys).drop("_box")
        visits = materialize(visits, "visits")
        if self.stored_visits:
            release(self.stored_visits.pop())
        self.stored_visits.append(visits)
        return salted_join(
            visits, self.boxes, find_hot_keys(visits, join_keys), spread_by=axes
        ).drop("_box")


def _root_box_id() -> Column:
    return F.lit(1).cast("bigint")


def _z_order_value(axes: Sequence[str]) -> Column:
    """Interleave the bits of the grid coordinates. Reading binary digits in base 2**d spaces them d bits apart."""
    bits = 60 // len(axes)

    def spread_bits(axis: str) -> Column:
        grid_coord = F.greatest(
            F.lit(0),
            F.least(
                F.floor(F.col(axis) * GRID_STEPS) + 2 ** (bits - 1), F.lit(2**bits - 1)
            ),
        )
        return F.conv(F.bin(grid_coord), 2 ** len(axes), 10).cast("bigint")

    return reduce(
        add, (F.shiftleft(spread_bits(axis), shift) for shift, axis in enumerate(axes))
    )


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (F.pow(delta, 2) for delta in deltas)))


def _min_box_distance(axes: Sequence[str], entry: Column) -> Column:
    """Return the minimum distance from a probe to an entry's bounding box. A target's box is the point itself."""
    return _euclidean_norm(
        F.greatest(entry["low"][a] - F.col(a), F.col(a) - entry["high"][a], F.lit(0.0))
        for a in axes
    )


def _max_box_distance(axes: Sequence[str], entry: Column) -> Column:
    return _euclidean_norm(
        F.greatest(F.col(a) - entry["low"][a], entry["high"][a] - F.col(a))
        for a in axes
    )


def _build_index_levels(
    targets: DataFrame, group: str, axes: Sequence[str], payload: str, size: int
) -> list[_IndexLevel]:
    """Build the tree bottom-up and return its levels from root to leaves."""
    numbered = with_row_number(
        targets.withColumn("start", _z_order_value(axes)), ["start", *axes], [group]
    )
    point = F.struct(*axes)
    entries = numbered.withColumns(
        {"low": point, "high": point, "content": F.col(payload)}
    )
    levels, stored_visits = [], []
    while True:
        box_count = F.greatest(F.floor(F.col("group_size") / size), F.lit(1))
        box_id = F.least(F.ceil(F.col("position") / size), box_count)
        boxes = materialize(
            entries.groupBy(
                group, box_id.alias("_box"), box_count.alias("group_size")
            ).agg(
                F.sort_array(
                    F.collect_list(F.struct("start", "low", "high", "content"))
                ).alias("_entries"),
                F.min("start").alias("start"),
                F.struct(
                    *(F.min(F.col("low")[axis]).alias(axis) for axis in axes)
                ).alias("low"),
                F.struct(
                    *(F.max(F.col("high")[axis]).alias(axis) for axis in axes)
                ).alias("high"),
            ),
            "boxes",
        )
        entry_count, max_box_count = boxes.agg(
            F.sum(F.size("_entries")), F.max("group_size")
        ).first()
        levels.insert(
            0,
            _IndexLevel(
                boxes.select(group, "_box", "_entries"), entry_count or 0, stored_visits
            ),
        )
        if max_box_count in (None, 1):
            return levels
        entries = boxes.withColumns(
            {"position": F.col("_box"), "content": F.col("_box")}
        )


def _with_initial_radius(
    probes: DataFrame,
    levels: list[_IndexLevel],
    group: str,
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Add `_radius`, the distance to the `k`-th nearest target in the leaf that covers the probe's Z-order value."""
    entries = F.col("_entries")
    visits = probes.withColumns(
        {"_start": _z_order_value(axes), "_box": _root_box_id()}
    )
    for level in levels[:-1]:
        insertion_point = F.size(
            F.filter(entries["start"], lambda start: start <= F.col("_start"))
        )
        visits = level.open(visits, group, axes)
        visits = visits.withColumn(
            "_box", entries[F.greatest(insertion_point - 1, F.lit(0))]["content"]
        ).drop("_entries")
    distances = F.sort_array(
        F.transform(entries, lambda entry: _min_box_distance(axes, entry))
    )
    radius = F.coalesce(F.get(distances, k - 1), F.lit(math.inf))
    return (
        levels[-1]
        .open(visits, group, axes)
        .select(*probes.columns, radius.alias("_radius"))
    )


def find_nearest_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    group: str,
    axes: Sequence[str],
    payload: str,
    k: int,
) -> DataFrame:
    """Join each probe to the nearby targets in its group, adding the target's `payload` and Euclidean `distance`.

    The result always includes a probe's `k` nearest targets, and usually a few more. Probes and targets
    must have finite doubles in up to five `axes`; on each side, points should be distinct within a group.
    """
    levels = _build_index_levels(targets, group, axes, payload, max(NODE_CAPACITY, k))
    hashed_probes = repartition_evenly(
        probes.withColumn("_probe", F.xxhash64(group, *axes)), "_probe"
    )
    entry = F.col("_entry")
    within_radius = F.col("distance") <= F.col("_radius")

    def search_level(visits: DataFrame, level: _IndexLevel) -> DataFrame:
        return (
            level.open(
                visits.select(*hashed_probes.columns, "_radius", "_box"), group, axes
            )
            .withColumn("_entry", F.explode_outer("_entries"))
            .withColumn("distance", _min_box_distance(axes, entry))
            .filter(within_radius)
            .withColumns(
                {"_box": entry["content"], "_far": _max_box_distance(axes, entry)}
            )
        )

    min_radius = F.least(
        "_radius", F.min("_far").over(Window.partitionBy("_probe", group, *axes))
    )
    visits = _with_initial_radius(hashed_probes, levels, group, axes, k).withColumn(
        "_box", _root_box_id()
    )
    for level in levels[:-1]:
        visits = (
            search_level(visits, level)
            .withColumn("_radius", min_radius)
            .filter(within_radius)
        )
    return search_level(visits, levels[-1]).select(
        *probes.columns, F.col("_box").alias(payload), "distance"
    )
