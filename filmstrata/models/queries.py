"""Query entry points that run the models on a directory of input tables. Test set metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.models import earnings, genres, segments, themes
from filmstrata.plans.silver import read_films
from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import write_table


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log revenue for every film with a budget."""
    return earnings.predict_revenue(read_films(spark, data_dir)).rows


def profit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a profit for every film with a budget."""
    return earnings.predict_profitability(read_films(spark, data_dir)).rows


def genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from each plot summary, as a suggestion for films that have no genre."""
    return genres.suggest_genres(read_films(spark, data_dir)).rows


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign films to eight market segments, and write the segment sizes and centroids to a table."""
    segmented = segments.segment_films(read_films(spark, data_dir))
    write_table(
        segments.describe_segments(segmented),
        scratch_folder(spark, "segments"),
        "segments",
    )
    return segmented.select("id", "segment")


def overview_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring plot themes, each with its keywords and its share of every year's releases."""
    return themes.compute_theme_trends(read_films(spark, data_dir))
