"""Market segments: films clustered by budget, revenue, runtime and audience size."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.models.clusters import with_cluster
from filmstrata.sources.scratch import materialize

SEGMENT_MEASURES = ("budget", "revenue", "runtime", "total_votes")

# A standard deviation below this is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-12


def _standardise_features(films: DataFrame) -> tuple[DataFrame, int]:
    """Return z-scores of the log-transformed measures for films that have all four, and the count of those films."""
    log_features = films.select(
        "id", *(F.ln(name).alias(name) for name in SEGMENT_MEASURES)
    ).dropna()
    log_features = materialize(log_features, "logarithms")
    film_count, *moments = log_features.agg(
        F.count("*"),
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_MEASURES),
    ).first()
    standardised = {
        name: (
            (F.col(name) - mean) / stddev
            if film_count and stddev > _MIN_STDDEV
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(SEGMENT_MEASURES, moments)
    }
    return log_features.withColumns(standardised), film_count


def segment_films(films: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Return the standardised features and zero-based k-means `segment` of each film that has all four measures."""
    features, film_count = _standardise_features(films)
    if not film_count:
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(F.array(*SEGMENT_MEASURES))
    )
    return with_cluster(vectors, "segment", num_segments, seed)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's film count and centroid."""
    means = (F.avg(name).alias(f"mean_{name}") for name in SEGMENT_MEASURES)
    return segmented.groupBy("segment").agg(F.count("*").alias("films"), *means)
