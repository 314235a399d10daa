"""Predict revenue and the probability of a profit for the many films whose revenue is unknown.

Both models are linear. They are fitted from per-partition partial aggregates, so training costs
a few scans of a narrow table at any scale.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.casts import positive_or_null
from filmstrata.functions.lists import distinct_names
from filmstrata.models.holdout import TEST, TRAIN, Predictions, in_split, assign_split
from filmstrata.schemas import FIRST_YEAR, LAST_YEAR
from filmstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

# Values outside these ranges are data entry errors, such as a budget entered in millions, and are treated as missing.
PLAUSIBLE_RANGES = {
    "budget": (1_000, 1e10),
    "average_vote": (0, 10),
    "runtime": (1, 1_000),
}

GENRE_HASH_BUCKETS = 256

# Just enough L2 regularisation to avoid overfitting rare genres.
REG_PARAM = 0.01


def _numeric_features() -> dict[str, Column]:
    """Build the numeric features. Missing measures become 0, with an indicator so the model can learn their effect."""
    features = {
        "decades": (
            F.greatest(F.lit(FIRST_YEAR), F.least("year", F.lit(LAST_YEAR))) - LAST_YEAR
        )
        / 10
    }
    for name in ("budget", "total_votes", "popularity", "average_vote", "runtime"):
        value = positive_or_null(name)
        if name in PLAUSIBLE_RANGES:
            value = F.when(value.between(*PLAUSIBLE_RANGES[name]), value)
        features[f"{name}_level"] = F.zeroifnull(
            value if name == "average_vote" else F.ln(value)
        )
        features[f"{name}_unknown"] = value.isNull().cast("double")
    return features


def _build_examples(films: DataFrame) -> DataFrame:
    """Build the `features` vector and both labels for every film with a budget."""
    features = _numeric_features()
    revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    df = films.filter(F.col("budget") > 0).select(
        "id",
        "budget",
        assign_split(revenue.isNotNull()),
        F.ln(revenue).alias("log_revenue"),
        (revenue > F.col("budget")).alias("profitable"),
        distinct_names("genres").alias("genres"),
        *(value.alias(name) for name, value in features.items()),
    )
    df = HashingTF(
        inputCol="genres",
        outputCol="genre_slots",
        numFeatures=GENRE_HASH_BUCKETS,
        binary=True,
    ).transform(df)
    df = VectorAssembler(
        inputCols=[*features, "genre_slots"], outputCol="features"
    ).transform(df)
    return materialize(df.drop("genres", "genre_slots", *features), "examples")


def predict_revenue(films: DataFrame) -> Predictions:
    """Predict the natural log of revenue for every film with a budget, evaluated by RMSE.

    If the training set is empty, every film is predicted to break even.
    """
    examples = _build_examples(films)
    train = examples.filter(in_split(TRAIN))
    if train.isEmpty():
        scored = examples.withColumn("prediction", F.ln("budget"))
    else:
        model = LinearRegression(
            labelCol="log_revenue", regParam=REG_PARAM, solver="normal"
        ).fit(train)
        scored = model.transform(examples)

    [rmse] = (
        scored.filter(in_split(TEST))
        .agg(F.sqrt(F.avg((F.col("prediction") - F.col("log_revenue")) ** 2)))
        .first()
    )
    log.info("revenue model: root mean squared error on the test films is %s", rmse)
    predictions = scored.select(
        "id", "split", "log_revenue", F.col("prediction").alias("predicted_log_revenue")
    )
    return Predictions(predictions, rmse)


def predict_profitability(films: DataFrame) -> Predictions:
    """Predict the probability that revenue exceeds budget for every film with a budget, evaluated by ROC AUC."""
    examples = _build_examples(films).withColumn(
        "label", F.col("profitable").cast("double")
    )
    positive_rates = dict(examples.groupBy("split").avg("label").collect())
    if 0 < positive_rates.get(TRAIN, 0) < 1:
        model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(
            examples.filter(in_split(TRAIN))
        )
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn(
            "probability", F.lit(positive_rates.get(TRAIN, 0.5))
        )

    auc = None
    if 0 < positive_rates.get(TEST, 0) < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored.filter(in_split(TEST))
        )
    log.info("profit classifier: area under the ROC curve on the test films is %s", auc)
    return Predictions(scored.select("id", "split", "profitable", "probability"), auc)
