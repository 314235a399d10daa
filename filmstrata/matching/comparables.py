"""Find comparable films to benchmark a film's revenue against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import non_empty_names
from filmstrata.operators.neighbours import find_nearest_neighbours
from filmstrata.operators.ranking import top_k_per_group
from filmstrata.operators.skew import find_hot_keys, salted_join
from filmstrata.sources.scratch import materialize

FEATURE_COLUMNS = ("log_budget", "decades", "half_hours")
_POINT_COLUMNS = ("genre", *FEATURE_COLUMNS)


def _build_film_features(films: DataFrame) -> DataFrame:
    """Build features scaled so that one unit is a factor of e in budget, ten years or thirty minutes of runtime."""
    return (
        films.filter("budget > 0 AND runtime > 0")
        .select(
            "id",
            (F.col("revenue") > 0).alias("has_revenue"),
            F.get(non_empty_names("genres"), 0).alias("genre"),
            F.ln("budget").alias("log_budget"),
            (F.col("year") / 10).alias("decades"),
            (F.col("runtime") / 30).alias("half_hours"),
        )
        .filter(F.col("genre").isNotNull())
    )


def find_comparables(films: DataFrame, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours with known revenue for each film that has a budget, runtime and genre.

    The search is exact and only compares films with the same first genre. Many films share a feature vector,
    so it runs once per distinct vector. It retrieves `k` + 1 films because one may be the query film itself,
    so only the `k` + 1 lowest ids per vector are needed as candidates.
    """
    features = materialize(_build_film_features(films), "points")
    candidates = top_k_per_group(
        features.filter("has_revenue"), _POINT_COLUMNS, ["id"], k + 1
    )
    targets = candidates.groupBy(*_POINT_COLUMNS).agg(F.collect_list("id").alias("ids"))
    neighbours = find_nearest_neighbours(
        features.select(*_POINT_COLUMNS).distinct(),
        targets,
        "genre",
        FEATURE_COLUMNS,
        "ids",
        k + 1,
    )

    sort_cols = ["distance", "comparable_id"]
    neighbour_lists = (
        top_k_per_group(
            neighbours.withColumn("comparable_id", F.explode("ids")),
            _POINT_COLUMNS,
            sort_cols,
            k + 1,
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("shortlist"))
    )
    hot_keys = find_hot_keys(features, _POINT_COLUMNS)
    comparables = F.slice(
        F.filter(
            "shortlist", lambda neighbour: neighbour["comparable_id"] != F.col("id")
        ),
        1,
        k,
    )
    return (
        salted_join(features, neighbour_lists, hot_keys, spread_by=["id"])
        .select("id", F.posexplode(comparables).alias("index", "other"))
        .select(
            "id",
            (F.col("index") + 1).alias("place"),
            "other.comparable_id",
            "other.distance",
        )
    )
