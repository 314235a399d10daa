"""Scores document quality with a sparse rule ensemble trained on text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import evaluate_once
from filmstrata.llm.columns import columns_except, unique_column_name
from filmstrata.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from filmstrata.llm.text_statistics import TextStatistics, text_statistics
from filmstrata.operators.skew import broadcast_if_small
from filmstrata.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000
MIN_QUALITY_SCORE = 0.7


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout set used for evaluation, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Train a model to predict the labels (doc_id, quality) of documents (doc_id, text) from text alone.

    Training uses at most `max_examples` labelled documents, sampled by lowest id hash so that the model
    does not depend on how either table is partitioned. Labels that are not 0 or 1, or have no matching
    document, are ignored, and duplicate rows count once. With no training examples, every text scores 1.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.distinct().orderBy(id_hash, "label").limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    with scratch_scope():
        features = labelled_docs.select(
            "doc_id", "label", F.inline(F.array(text_statistics("text")))
        ).distinct()
        examples = materialize(
            features.orderBy(id_hash, *features.columns).limit(max_examples),
            "quality_examples",
        )
        return fit_rule_ensemble(examples.coalesce(1), TextStatistics._fields)


def _with_score(docs: DataFrame, model: RuleEnsemble, score_col: str) -> DataFrame:
    stats_col = unique_column_name(docs, "statistics")
    with_stats = docs.select(
        "*", evaluate_once(text_statistics("text")).alias(stats_col)
    )
    return with_stats.select(
        *columns_except(docs, [score_col]),
        model.probability(f"{stats_col}.").alias(score_col),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` column with the probability that the row's full `text` is high quality.

    Null text is scored as an empty string. Rows are scored independently and without a shuffle, so identical texts
    get the same score and duplicates are preserved. Other columns are kept; an existing `score` is replaced.
    """
    return _with_score(docs, model, "score")


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that `score_quality` scores at least `min_score`, with all columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )
