"""Financial reports on film budgets, revenue and profitability."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.casts import positive_or_null
from filmstrata.functions.lists import distinct_names, reported_countries
from filmstrata.functions.money import (
    exact_sum,
    money_totals,
    percentage_of,
    total_profit_percentage,
)
from filmstrata.functions.times import decade
from filmstrata.operators.ranking import top_k_per_group, with_row_number
from filmstrata.schemas import MEASURES


def build_finance_cube(films: DataFrame) -> DataFrame:
    """Build a cube of film counts and financial totals by country, genre and decade; null means 'all'.

    `cube` over exploded arrays would count a film in its subtotals once per country and genre.
    Appending a null 'all' element to each array instead counts a film exactly once in each matching cell.
    Films with the same arrays and decade are pre-aggregated before the explode.
    """
    dimensions = {
        "country": F.sort_array(
            F.array_distinct(reported_countries(F.col("production_countries")))
        ),
        "genre": F.sort_array(distinct_names("genres")),
        "decade": F.array(decade(F.col("year"))),
    }
    cells = (
        films.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("films"), *money_totals())
    )
    for name in dimensions:
        cells = cells.withColumn(name, F.explode(F.array_append(name, F.lit(None))))
    return (
        cells.groupBy(*dimensions)
        .agg(
            F.sum("films").alias("films"),
            *money_totals("total_budget", "total_revenue"),
        )
        .select("*", total_profit_percentage())
    )


def allocate_finances_by_country(films: DataFrame) -> DataFrame:
    """Allocate each film, its budget and its revenue evenly across its countries, so shares sum to catalogue totals.

    To preserve precision, amounts are summed as integers per number of co-producing countries before dividing.
    """
    countries = F.array_distinct(
        reported_countries(F.col("production_countries"), empty_as_other=True)
    )
    totals_by_partner_count = (
        films.select(
            "budget",
            "revenue",
            F.size(countries).alias("partners"),
            F.explode(countries).alias("country"),
        )
        .groupBy("country", "partners")
        .agg(
            F.count("*").alias("films"),
            exact_sum("budget").alias("budget"),
            exact_sum("revenue").alias("revenue"),
        )
    )
    shares = {
        "film_share": "films",
        "budget_share": "budget",
        "revenue_share": "revenue",
    }
    return totals_by_partner_count.groupBy("country").agg(
        F.sum("films").alias("films"),
        *(
            F.sum(F.zeroifnull(total).cast("double") / F.col("partners")).alias(name)
            for name, total in shares.items()
        ),
    )


def rank_films_by_revenue(films: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` films by revenue per genre and year, with their share of the group's total revenue."""
    group_keys = ["genre", "year"]
    films_with_revenue = films.filter(F.col("revenue") > 0).withColumn(
        "genre", F.explode(distinct_names("genres"))
    )
    totals = films_with_revenue.groupBy(*group_keys).agg(
        exact_sum("revenue").alias("group_revenue")
    )
    revenue_share = percentage_of(F.col("revenue"), F.col("group_revenue")).alias(
        "revenue_share_pct"
    )
    return (
        top_k_per_group(films_with_revenue, group_keys, [F.desc("revenue"), "id"], k)
        .join(totals, group_keys)
        .select(
            *group_keys,
            "place",
            "id",
            "title",
            "revenue",
            "profit_percentage",
            revenue_share,
        )
    )


def compare_budget_deciles(films: DataFrame) -> DataFrame:
    """Compare profitability across budget deciles for films with a known budget and revenue.

    The deciles and their medians are exact and are computed from a distributed ranking.
    """
    valid_films = films.filter("budget > 0 AND revenue > 0").select(
        "id", "budget", "revenue", "profit_percentage"
    )
    decile = F.expr("CAST((position - 1) * 10 DIV group_size + 1 AS INT)")
    deciles = with_row_number(valid_films, ["budget", "id"]).select(
        *valid_films.columns, decile.alias("decile")
    )
    is_median_row = (2 * F.col("position") - F.col("group_size")).between(0, 2)
    return (
        with_row_number(deciles, ["profit_percentage", "id"], groups=["decile"])
        .groupBy("decile")
        .agg(
            F.count("*").alias("films"),
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            *money_totals(),
            F.count_if(F.col("revenue") > F.col("budget")).alias("profitable_films"),
            F.avg(F.when(is_median_row, F.col("profit_percentage"))).alias(
                "median_profit_percentage"
            ),
        )
    )


def correlate_measures(films: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures, using the films where both are known."""
    pair_columns = ["measure_a", "measure_b"]
    pairs = list(combinations(sorted(MEASURES), 2))
    measures = films.select(*(positive_or_null(name).alias(name) for name in MEASURES))
    value_pairs = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    # `corr` raises on a constant measure in ANSI mode, so derive it from the covariance and standard deviations.
    corr = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = (
        measures.select(F.posexplode(value_pairs).alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("films"),
            F.when(has_variance("a") & has_variance("b"), corr).alias("correlation"),
        )
    )
    all_pairs = films.sparkSession.tvf.posexplode(
        F.lit([list(pair) for pair in pairs])
    ).toDF("pair", "names")
    return all_pairs.join(F.broadcast(correlations), "pair", "left").select(
        *(F.col("names")[i].alias(name) for i, name in enumerate(pair_columns)),
        F.zeroifnull("films").alias("films"),
        "correlation",
    )
