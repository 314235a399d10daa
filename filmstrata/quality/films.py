"""Data quality checks for the measures in the silver films table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.casts import positive_or_null
from filmstrata.functions.lists import (
    distinct_names,
    non_empty_names,
    reported_countries,
)
from filmstrata.operators.ranking import with_row_number
from filmstrata.operators.sketches import merge_sketches
from filmstrata.schemas import FIRST_YEAR, LAST_YEAR, MEASURES

PERCENTILES = (1, 25, 50, 75, 99)

# A KLL sketch of this size has a normalized rank error of about 0.15%.
PERCENTILE_SKETCH_SIZE = 2_000

# A value is an outlier if it lies more than this many interquartile ranges (IQR) below Q1 or above Q3.
OUTLIER_FENCE = 3


def _validation_rules() -> dict[str, tuple[str, Column]]:
    """Map each rule name to the column it reports and its violation condition."""
    vote = F.col("average_vote")
    popularity = F.col("popularity")
    non_negative_columns = ("budget", "revenue", "runtime", "total_votes")
    return {
        f"negative_{name}": (name, F.col(name) < 0) for name in non_negative_columns
    } | {
        "bad_popularity": ("popularity", (popularity < 0) | F.isnan(popularity)),
        "bad_average_vote": ("average_vote", ~vote.between(0, 10)),
        "vote_without_voters": (
            "average_vote",
            (F.col("total_votes") == 0) & (vote > 0) & ~F.isnan(vote),
        ),
        "year_out_of_range": ("year", ~F.col("year").between(FIRST_YEAR, LAST_YEAR)),
    }


def find_invalid_values(films: DataFrame) -> DataFrame:
    """Return one row per film and violated rule, with the invalid value. NaN is reported as null."""
    violations = (
        F.when(
            is_violated,
            F.struct(
                F.lit(rule).alias("rule"), F.col(column).cast("double").alias("value")
            ),
        )
        for rule, (column, is_violated) in _validation_rules().items()
    )
    return (
        films.select("id", F.inline(F.array(*violations)))
        .filter(F.col("rule").isNotNull())
        .withColumn("value", F.nanvl("value", F.lit(None)))
    )


def measure_report_coverage(films: DataFrame) -> DataFrame:
    """Count the films per release year that the gold reports omit or misreport because of missing values.

    These films may be excluded from the country or genre counts, show a spurious profit of 0% or -100%,
    or inflate their countries' profit by contributing revenue without a budget.
    """
    countries = F.col("production_countries")
    revenue = F.col("revenue")
    has_budget = F.zeroifnull("budget") > 0
    gap_conditions = {
        "in_no_country": F.size(reported_countries(countries)) == 0,
        "filed_as_other": countries.isNull(),
        "in_no_genre": F.size(non_empty_names("genres")) == 0,
        "false_break_even": ~has_budget | revenue.isNull(),
        "false_total_loss": has_budget & (revenue == 0),
        "revenue_without_budget": ~has_budget & (revenue > 0),
    }
    return films.groupBy("year").agg(
        F.count("*").alias("films"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in gap_conditions.items()
        ),
    )


def find_profit_outliers(films: DataFrame) -> DataFrame:
    """Find films whose profit percentage is an outlier for their year, usually because of a mistyped budget.

    Quartiles are exact and compared as decimals, so a film exactly at the threshold is never flagged.
    """
    ranked = with_row_number(
        films.filter("budget > 0 AND revenue > 0").select(
            "id", "year", "budget", "revenue", "profit_percentage"
        ),
        order=["profit_percentage", "id"],
        groups=["year"],
    )
    profit = F.col("profit_percentage").cast("decimal(24,2)")

    def quartile(number: int) -> Column:
        return F.max(
            F.when(
                F.col("position") == F.ceil(F.col("group_size") * number / 4), profit
            )
        ).alias(f"q{number}")

    q1, q3 = F.col("q1"), F.col("q3")
    iqr_margin = OUTLIER_FENCE * (q3 - q1)
    outlier_side = F.when(profit > q3 + iqr_margin, "high").when(
        profit < q1 - iqr_margin, "low"
    )

    # The broadcast is bounded because it has one row per four-digit year.
    return (
        ranked.join(
            F.broadcast(ranked.groupBy("year").agg(quartile(1), quartile(3))), "year"
        )
        .withColumns(
            {"side": outlier_side, "q1": q1.cast("double"), "q3": q3.cast("double")}
        )
        .filter(F.col("side").isNotNull())
        .select(
            "id", "year", "budget", "revenue", "profit_percentage", "q1", "q3", "side"
        )
    )


def estimate_percentiles(films: DataFrame) -> DataFrame:
    """Estimate percentiles of known values per genre and measure, using one mergeable KLL sketch for each."""
    film_genres = films.select(
        F.explode(distinct_names("genres")).alias("genre"), *MEASURES
    )
    sketch_aggs = {
        name: F.kll_sketch_agg_double(positive_or_null(name), PERCENTILE_SKETCH_SIZE)
        for name in MEASURES
    }
    value_count = F.kll_sketch_get_n_double("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in PERCENTILES])
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(PERCENTILES)), F.when(value_count > 0, estimates)
    )
    return (
        merge_sketches(film_genres, ["genre"], sketch_aggs, F.kll_merge_agg_double)
        .unpivot("genre", list(MEASURES), "measure", "sketch")
        .select(
            "genre",
            "measure",
            value_count.alias("films"),
            F.explode(percentile_map).alias("percentile", "value"),
        )
        .select("genre", "measure", "percentile", "films", "value")
    )
