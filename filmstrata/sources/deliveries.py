"""Split a stored table into batches by arrival time, for backfills and replays."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DELIVERIES = 2


def assign_delivery_number(
    tables: Sequence[DataFrame], arrival_col: str, num_deliveries: int
) -> Column:
    """Return an expression that buckets rows by arrival time into deliveries 0, 1, ... of roughly equal size.

    All tables share the same boundaries, and rows with the same arrival time fall in the same delivery.
    """
    micros = F.unix_micros(arrival_col)
    arrival_times = reduce(
        DataFrame.union, (table.select(micros.alias("micros")) for table in tables)
    )
    boundaries = arrival_times.approxQuantile(
        "micros", [i / num_deliveries for i in range(1, num_deliveries)], 0.01
    )
    return sum(
        ((micros > int(boundary)).cast("int") for boundary in boundaries), F.lit(0)
    )


def split_by_arrival(
    table: DataFrame, arrival_col: str, num_deliveries: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split a table into consecutive batches, in arrival order, that together cover all its rows."""
    delivery_number = assign_delivery_number([table], arrival_col, num_deliveries)
    return [
        table.filter(delivery_number == delivery) for delivery in range(num_deliveries)
    ]
