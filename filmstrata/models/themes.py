"""Unsupervised discovery of plot themes that recur across the catalogue.

Overviews are too short to cluster as bags of words, as two films on one theme may have no word in common. They are
first embedded in a low-dimensional space, where co-occurring words have similar directions, then clustered by k-means.
"""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.money import percentage_of
from filmstrata.models.clusters import with_cluster
from filmstrata.models.embedding import embed
from filmstrata.models.words import has_min_overview_length, tokenize_overview
from filmstrata.operators.ranking import top_k_per_group
from filmstrata.sources.scratch import materialize

KEYWORDS_PER_THEME = 8

# Sentinel theme for films whose overview is missing, is a placeholder or contains no words.
NO_THEME = -1


def _assign_themes(texts: DataFrame, themes: int, seed: int) -> DataFrame:
    """Add a `theme` to every film."""
    non_empty_texts = texts.filter(F.size("words") > 0)
    if non_empty_texts.isEmpty():
        return texts.withColumn("theme", F.lit(NO_THEME))
    vectors = embed(non_empty_texts, themes, seed).withColumn(
        "vector", array_to_vector("vector")
    )
    unit_vectors = (
        Normalizer(inputCol="vector", outputCol="features")
        .transform(vectors)
        .drop("vector")
    )
    return texts.join(
        with_cluster(unit_vectors, "theme", themes, seed), "id", "left"
    ).fillna({"theme": NO_THEME})


def _extract_keywords(film_themes: DataFrame) -> DataFrame:
    """Return each theme's top words by contribution to its KL divergence: frequent in the theme, rarer overall."""
    assigned = film_themes.filter(F.col("theme") != NO_THEME)
    sizes = assigned.groupBy("theme").agg(F.count("*").alias("films"))
    sizes = sizes.withColumn("all_films", F.sum("films").over(Window.partitionBy()))
    counts = (
        assigned.select("theme", F.explode("words").alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    theme_freq = F.col("count") / F.col("films")
    overall_freq = F.sum("count").over(Window.partitionBy("word")) / F.col("all_films")
    scored = counts.join(F.broadcast(sizes), "theme").withColumn(
        "score", theme_freq * F.ln(theme_freq / overall_freq)
    )
    return (
        top_k_per_group(
            scored, ["theme"], [F.desc("score"), "word"], KEYWORDS_PER_THEME
        )
        .groupBy("theme")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
            ).alias("keywords")
        )
    )


def compute_theme_trends(
    films: DataFrame, themes: int = 12, seed: int = 1
) -> DataFrame:
    """Return one row per theme and release year, with its keywords, film count and share of the year's releases.

    `share_change` is the year-over-year change in percentage points, null if the previous year has no
    releases. Films without an overview count under `NO_THEME`, so a year's counts sum to its total releases.
    """
    words = F.when(has_min_overview_length(), F.array_distinct(tokenize_overview()))
    texts = materialize(films.select("id", "year", words.alias("words")), "overviews")
    film_themes = materialize(_assign_themes(texts, themes, seed), "themes")

    # Safe to broadcast: these tables have at most one row per theme and four-digit year.
    theme_years = (
        film_themes.groupBy("year")
        .agg(F.count("*").alias("releases"))
        .withColumn("theme", F.explode(F.sequence(F.lit(NO_THEME), F.lit(themes - 1))))
        .join(F.broadcast(film_themes.select("theme").distinct()), "theme")
        .join(F.broadcast(_extract_keywords(film_themes)), "theme", "left")
        .join(
            F.broadcast(film_themes.groupBy("theme", "year").count()),
            ["theme", "year"],
            "left",
        )
        .withColumn("films", F.zeroifnull("count"))
        .withColumn("share_pct", percentage_of(F.col("films"), F.col("releases")))
    )
    previous_year_window = (
        Window.partitionBy("theme").orderBy("year").rangeBetween(-1, -1)
    )
    share_change = F.col("share_pct") - F.max("share_pct").over(previous_year_window)
    return theme_years.select(
        "theme",
        "keywords",
        "year",
        "films",
        "share_pct",
        share_change.alias("share_change"),
    )
