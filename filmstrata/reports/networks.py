"""Co-occurrence analysis of countries, genres and languages."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import distinct_names
from filmstrata.functions.money import money_totals
from filmstrata.operators.pagerank import pagerank
from filmstrata.sources.scratch import materialize

# The prefix that labels each array column's items in an itemset.
ITEM_KINDS = {
    "genres": "genre",
    "production_countries": "country",
    "spoken_languages": "language",
}


def _aggregate_by_country_set(films: DataFrame) -> DataFrame:
    """Materialize film counts and financial totals per distinct country set, the only input the country graphs need."""
    countries = F.sort_array(distinct_names("production_countries")).alias("countries")
    return materialize(
        films.groupBy(countries).agg(F.count("*").alias("films"), *money_totals()),
        "line_ups",
    )


def _count_films_per_country(country_sets: DataFrame) -> DataFrame:
    return (
        country_sets.withColumn("country", F.explode("countries"))
        .groupBy("country")
        .agg(F.sum("films").alias("films"))
    )


def _aggregate_country_pairs(country_sets: DataFrame) -> DataFrame:
    """Aggregate totals per country pair. Pairs are generated within each country array, which avoids a self-join."""
    remaining_countries = F.slice("countries", F.col("index") + 2, F.size("countries"))
    return (
        country_sets.select("*", F.posexplode("countries").alias("index", "country_a"))
        .withColumn("country_b", F.explode(remaining_countries))
        .groupBy("country_a", "country_b")
        .agg(
            F.sum("films").alias("films"),
            *money_totals("total_budget", "total_revenue"),
        )
    )


def compute_country_pair_lift(films: DataFrame) -> DataFrame:
    """Return co-producing country pairs with their `lift`: the ratio of observed films to those expected by chance."""
    country_sets = _aggregate_by_country_set(films)
    country_counts = _count_films_per_country(country_sets)
    total_films = (
        country_sets.filter(F.size("countries") > 0)
        .agg(F.sum("films").cast("double"))
        .scalar()
    )
    lift = (
        F.col("films")
        * total_films
        / (F.col("films_a").cast("double") * F.col("films_b"))
    )
    return (
        _aggregate_country_pairs(country_sets)
        .join(country_counts.toDF("country_a", "films_a"), "country_a")
        .join(country_counts.toDF("country_b", "films_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "films",
            "total_budget",
            "total_revenue",
            lift.alias("lift"),
        )
    )


def score_country_influence(films: DataFrame) -> DataFrame:
    """Compute each country's degree and PageRank in the co-production graph, with edges weighted by film count."""
    country_sets = _aggregate_by_country_set(films)
    nodes = _count_films_per_country(country_sets).select(
        F.col("country").alias("node")
    )
    edges = (
        _aggregate_country_pairs(country_sets)
        .select("country_a", "country_b", "films")
        .toDF("a", "b", "weight")
    )
    return pagerank(nodes, edges).toDF("country", "partners", "score")


def mine_frequent_itemsets(
    films: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Find genre, country and language itemsets with at least two films and support >= 1 / `support_denominator`."""

    def prefix_items(column: str) -> Column:
        return F.transform(
            distinct_names(column),
            lambda name: F.concat(F.lit(f"{ITEM_KINDS[column]}="), name),
        )

    baskets = materialize(
        films.select(F.concat(*map(prefix_items, ITEM_KINDS)).alias("items")), "baskets"
    )
    total_films = baskets.count()
    min_count = max(2, -(-total_films // support_denominator))

    # FP-growth uses ceil(min_support * total_films) as its threshold; subtracting 0.5 makes that exactly `min_count`.
    min_support = min((min_count - 0.5) / max(total_films, 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("item_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("films"),
    )
