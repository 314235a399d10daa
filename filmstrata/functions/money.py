"""Percentage and aggregate expressions for monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for the difference of any two 64-bit integers.
_EXACT_DECIMAL_TYPE = "decimal(20,0)"


def percentage_of(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def two_decimal_percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded HALF_UP to two decimals, or null if `total` is 0.

    Uses decimal division because budgets are mostly multiples of a thousand: exact ties are
    common, and binary floating point would round them inconsistently.
    """
    return F.round(
        F.try_divide(
            part.cast(_EXACT_DECIMAL_TYPE) * 100, total.cast(_EXACT_DECIMAL_TYPE)
        ),
        2,
    ).cast("double")


def film_profit_percentage(budget: Column, revenue: Column) -> Column:
    """Return profit as a percentage of budget, to two decimals; 0 unless budget is positive and revenue is non-null."""
    is_valid = (budget > 0) & revenue.isNotNull()
    return F.when(
        is_valid,
        two_decimal_percentage(revenue.cast(_EXACT_DECIMAL_TYPE) - budget, budget),
    ).otherwise(0.0)


def exact_sum(amount_col: str) -> Column:
    """Sum 64-bit amounts as a decimal, for intermediate totals that could overflow a long."""
    return F.sum(F.col(amount_col).cast(_EXACT_DECIMAL_TYPE))


def money_totals(budget: str = "budget", revenue: str = "revenue") -> list[Column]:
    """Return the `total_budget` and `total_revenue` aggregates. Each is null if all of its inputs are null."""
    return [F.sum(budget).alias("total_budget"), F.sum(revenue).alias("total_revenue")]


def total_profit() -> Column:
    """Compute a group's profit from its `money_totals` columns."""
    return (F.col("total_revenue") - F.col("total_budget")).alias("profit")


def total_profit_percentage() -> Column:
    """Return a group's profit as a percentage of budget. Unlike the per-film value, it is unrounded and nullable."""
    return (F.try_divide(total_profit(), "total_budget") * 100).alias(
        "profit_percentage"
    )
