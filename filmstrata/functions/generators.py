"""Generators: expressions that turn one row into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """One output row per mapping of column names to values; all mappings have the same names."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def evaluate_once(costly: Column) -> Column:
    """The value of a costly expression, computed a single time per row.

    The optimizer copies an ordinary projection into every later filter that mentions it, but does
    not push filters through a generator.
    """
    return F.explode(F.array(costly))
