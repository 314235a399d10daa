"""Binary search as a column expression."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Sequence[int]) -> Column:
    """Build an array<long> literal from one JSON string, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def search_sorted(boundaries: Sequence[int], value: Column) -> Column:
    """Return the index of the last boundary <= `value`, or -1 if there is none. `boundaries` must be ascending."""
    array = long_array(boundaries)
    steps = F.lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(array, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(-1), advance)
