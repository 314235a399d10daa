"""Audience ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import distinct_names
from filmstrata.operators.ranking import top_k_per_group


def rank_by_rating(films: DataFrame, k: int = 10, prior_votes: int = 100) -> DataFrame:
    """Return the top `k` films per genre by Bayesian average rating, breaking ties by lowest id.

    A plain average would rank a film with a single perfect vote first, so each rating is smoothed with
    `prior_votes` extra votes at the mean rating of all rated films, rounded to two decimals.
    """
    rating = F.col("average_vote").cast("double")
    votes = F.col("total_votes").cast("double")
    rated = films.filter((votes > 0) & rating.between(0, 10))
    prior_mean = rated.agg(F.round(F.avg(rating), 2)).scalar()
    scored = rated.select(
        "id",
        "title",
        "genres",
        rating.alias("average_vote"),
        "total_votes",
        ((votes * rating + prior_votes * prior_mean) / (votes + prior_votes)).alias(
            "weighted_vote"
        ),
    )
    by_genre = scored.withColumn("genre", F.explode(distinct_names("genres")))
    top_films = top_k_per_group(by_genre, ["genre"], [F.desc("weighted_vote"), "id"], k)
    return top_films.select(
        "genre", "place", "id", "title", "average_vote", "total_votes", "weighted_vote"
    )
