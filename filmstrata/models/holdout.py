"""Split films into training, test and unlabelled sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"

# One in this many labelled films is held out. Splitting by id keeps the split deterministic across runs.
HOLDOUT_MODULUS = 5


def assign_split(is_labelled: Column) -> Column:
    """Return the `split` column: 'unknown' for unlabelled films, otherwise 'test' or 'train'."""
    is_held_out = F.pmod("id", F.lit(HOLDOUT_MODULUS)) == 0
    return (
        F.when(is_labelled, F.when(is_held_out, TEST).otherwise(TRAIN))
        .otherwise(UNKNOWN)
        .alias("split")
    )


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col("split") == name


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for every film and its test set metric, which is None if it cannot be computed."""

    rows: DataFrame
    test_score: float | None
