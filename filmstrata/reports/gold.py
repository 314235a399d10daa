"""The seven gold reports. Each takes the silver films table and returns a small DataFrame."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.lists import non_empty_names, reported_countries
from filmstrata.functions.money import (
    money_totals,
    total_profit,
    total_profit_percentage,
    two_decimal_percentage,
)
from filmstrata.operators.ranking import top_k

# Hard-coded example counts for the genre chart.
EXAMPLE_GENRE_COUNTS = {
    "Action": 100,
    "Comedy": 80,
    "Drama": 60,
    "Horror": 40,
    "Sci-Fi": 20,
}


def explode_countries(films: DataFrame, empty_as_other: bool = False) -> DataFrame:
    """Explode each film's production countries into a `country` column, keeping duplicates."""
    return films.withColumn(
        "country",
        F.explode(reported_countries(F.col("production_countries"), empty_as_other)),
    )


def _explode_genres(films: DataFrame) -> DataFrame:
    return films.withColumn("genre", F.explode(non_empty_names("genres")))


def _share_of_total(count_column: str) -> Column:
    """Return each row's percentage of the column total. The window is unpartitioned, so use only on small inputs."""
    return two_decimal_percentage(
        F.col(count_column), F.sum(count_column).over(Window.partitionBy())
    )


def rank_countries_by_films(
    films: DataFrame, k: int = 10, empty_as_other: bool = False
) -> DataFrame:
    """Return the top `k` production countries by film count."""
    return top_k(
        explode_countries(films, empty_as_other).groupBy("country").count(),
        [F.desc("count"), "country"],
        k,
    )


def rank_films(films: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Return the top `k` films by the column `by`. Nulls rank last and ties are broken by lowest id."""
    return top_k(films, [F.desc(by), "id"], k).select(
        "place", "title", "budget", "revenue", "profit_percentage"
    )


def count_by_month(films: DataFrame) -> DataFrame:
    """Count releases per calendar month across all years, sorted by count descending."""
    return top_k(
        films.groupBy("month_name").count(), [F.desc("count"), "month_name"], 12
    )


def rank_genres(films: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most common genres, each with its percentage of their combined count."""
    top_genres = top_k(
        _explode_genres(films).groupBy("genre").count(), [F.desc("count"), "genre"], k
    )
    return top_genres.withColumn("share_pct", _share_of_total("count"))


def count_genre_by_year(films: DataFrame, genre: str = "Drama") -> DataFrame:
    """Count the films in `genre` (exact match) per release year, sorted by year."""
    return (
        _explode_genres(films)
        .filter(F.col("genre") == genre)
        .groupBy("year")
        .count()
        .orderBy("year")
    )


def rank_countries_by_profit(
    films: DataFrame, k: int = 10, empty_as_other: bool = False
) -> DataFrame:
    """Return the top `k` production countries by profit percentage.

    A co-production counts in full for each of its countries, so country totals sum to more than the
    catalogue total. A film with an unknown budget still contributes its revenue. For additive figures,
    use `finance.allocate_finances_by_country`.
    """
    totals = (
        explode_countries(films, empty_as_other)
        .groupBy("country")
        .agg(*money_totals(), F.count("*").alias("films"))
    )
    report = totals.select(
        "country",
        "total_budget",
        "total_revenue",
        total_profit(),
        total_profit_percentage(),
        F.col("films").alias("total_movies"),
    )
    return top_k(report, [F.desc("profit_percentage"), "country"], k)


def compare_example_genres(films: DataFrame) -> DataFrame:
    """Compare the genre chart's example counts with the actual counts, each with its share of the five-genre total."""
    examples = films.sparkSession.tvf.explode(
        F.map_from_arrays(
            F.lit(list(EXAMPLE_GENRE_COUNTS)),
            F.lit(list(EXAMPLE_GENRE_COUNTS.values())),
        )
    ).toDF("genre", "example_count")
    actual = (
        _explode_genres(films)
        .filter(F.col("genre").isin(*EXAMPLE_GENRE_COUNTS))
        .select("genre", "id")
    )
    return (
        examples.unionByName(actual, allowMissingColumns=True)
        .groupBy("genre")
        .agg(
            F.sum("example_count").alias("example_count"),
            F.count("id").alias("actual_count"),
        )
        .select(
            "genre",
            "example_count",
            _share_of_total("example_count").alias("example_share_pct"),
            "actual_count",
            _share_of_total("actual_count").alias("actual_share_pct"),
        )
    )
