"""Query entry points that run the matching jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.matching.comparables import find_comparables
from filmstrata.matching.duplicates import (
    group_duplicates,
    match_titles,
    merge_duplicates,
)
from filmstrata.matching.plots import find_similar_plots
from filmstrata.plans.silver import read_films
from filmstrata.sources.scratch import scratch_folder
from filmstrata.sources.tables import write_table


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate films: the same release date and an exact or fuzzy title match."""
    return match_titles(read_films(spark, data_dir))


def duplicate_film_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one group id to all ids that refer to the same film."""
    return group_duplicates(read_films(spark, data_dir))


def merged_duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one merged record for each film that has several ids, with the latest known value of each field."""
    return merge_duplicates(read_films(spark, data_dir))


def comparable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film with a budget, find the five most similar films with a known revenue."""
    return find_comparables(read_films(spark, data_dir))


def similar_plot_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 'more like this' table: for every film, the five films with the most similar plot summaries."""
    similar_films = find_similar_plots(read_films(spark, data_dir))
    return write_table(similar_films, scratch_folder(spark, "plots"), "similar_films")
