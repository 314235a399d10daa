"""K-means clustering shared by the models."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Clustering stops once no centroid moves further than this. Assumes features of roughly unit scale.
CONVERGENCE_TOLERANCE = 0.02

MAX_ITERATIONS = 300


def with_cluster(df: DataFrame, name: str, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means and replace `features` with a zero-based cluster id in the column `name`.

    Logs a warning if training reaches `MAX_ITERATIONS`. Uses the row solver because Spark's
    default solver fails if there are fewer distinct points than clusters.
    """
    params = {"maxIter": MAX_ITERATIONS, "tol": CONVERGENCE_TOLERANCE, "solver": "row"}
    model = KMeans(k=num_clusters, seed=seed, predictionCol=name, **params).fit(df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "k-means for %s stopped after %d iterations and may not have converged",
            name,
            MAX_ITERATIONS,
        )
    return model.transform(df).drop("features")
