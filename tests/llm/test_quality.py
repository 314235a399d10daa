import math

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.quality import drop_low_quality, fit_quality_model, score_quality
from filmstrata.llm.queries import quality_scores
from filmstrata.llm.rule_ensemble import Rule, RuleEnsemble, fit_rule_ensemble
from filmstrata.llm.tables import read_documents, read_labels
from filmstrata.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    sentences,
    with_conflicting_columns,
)
from tests.support import frame, get_executed_plan, collect_sorted_rows

TEXTS = [
    (doc_id, (junk if doc_id >= 160 else sentences)(doc_id, 20 + doc_id % 97))
    for doc_id in range(240)
]
LABELS = [(doc_id, int(doc_id < 160)) for doc_id in range(240)]


def make_labels_df(spark, rows):
    return frame(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*TEXTS, *TEXTS[:9], (None, "x"), (300, None)]),
        "label",
        "words",
        "quality",
    )
    return fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*LABELS, *LABELS[:9], (300, None), (None, 1), (301, 0), (5, 7)]
        ),
    )


def test_computes_statistics_for_short_and_null_texts(spark):
    docs_df = make_documents_df(
        spark, [(1, "Été été été,\n\n#1 #1\n#1 #1"), (2, None)]
    ).orderBy("doc_id")
    short_stats, null_stats = (
        row[0].asDict() for row in docs_df.select(text_statistics("text")).collect()
    )
    assert set(null_stats.values()) == {0}
    assert short_stats == pytest.approx(
        {
            "words": 7,
            "mean_word_length": 18 / 7,
            "short_word_share": 6 / 7,
            "distinct_word_share": 4 / 7,
            "top_word_share": 3 / 7,
            "doubled_word_share": 3 / 7,
            "words_per_line": 7 / 3,
            "repeated_line_share": 1 / 3,
            "letter_share": 9 / 18,
            "upper_case_share": 1 / 18,
            "digit_share": 4 / 18,
            "punctuation_share": 1 / 18,
            "symbol_share": 4 / 18,
        }
    )


def test_ratio_features_are_stable_across_text_lengths(spark):
    docs_df = make_documents_df(
        spark, [(1, sentences(1, 2_000)), (2, sentences(2, 100_000))]
    )
    short_stats, long_stats = (
        row[0].asDict() for row in docs_df.select(text_statistics("text")).collect()
    )
    assert all(
        abs(short_stats[name] - long_stats[name]) < 0.03
        for name in short_stats
        if name.endswith("_share")
    )


def test_rules_compile_to_native_column_expressions(spark):
    range_rule = (
        Rule()
        .narrowed("x", "<=", 9.0)
        .narrowed("x", ">", 1e-07)
        .narrowed("x", "<=", 5.0)
    )
    assert range_rule.sql() == "x <= 5.0D AND x > 1e-07D"
    features_df = frame(spark, "x double", [(0.0,), (5.0,), (6.0,)])
    scores_df = features_df.select(
        "x", RuleEnsemble(-1.0, {range_rule: 3.0}).probability()
    )
    low = 1 / (1 + math.exp(1))
    high = 1 / (1 + math.exp(-2))
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        [low, high, low]
    )
    assert "Python" not in get_executed_plan(scores_df)


def test_lasso_selects_sparse_rule_set_that_captures_feature_interaction(spark):
    features_df = spark.range(0, 1600, numPartitions=1).selectExpr(
        "id % 20 AS x", "id DIV 20 % 20 AS y", "hash(id) AS noise"
    )
    train_df = features_df.withColumn("label", F.expr("double(x > 9 AND y <= 9)"))
    ensemble = fit_rule_ensemble(train_df, features_df.columns)
    assert 0 < len(ensemble.weights) < 25
    assert (
        train_df.filter(F.abs(ensemble.probability() - F.col("label")) > 0.2).count()
        == 0
    )


def test_drops_unseen_low_quality_documents_and_preserves_clean_ones(spark, model):
    rows = [
        (doc_id, (junk if doc_id >= 1020 else sentences)(doc_id, 80))
        for doc_id in range(1000, 1040)
    ]
    rows += [(None, sentences(1, 150_000))] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "statistics"
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == [
        (*row, *["clash"] * 3) for row in rows[-2:] + rows[:20]
    ]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_edge_case_texts_have_valid_scores(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), "score"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(docs_df, model), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[6]
    assert score_quality(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "same"), (2, "same")])
    assert (
        collect_sorted_rows(
            score_quality(
                docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels))
            ),
            "score",
        )
        == [(score,)] * 2
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    scores_df = quality_scores(spark, data_dir)
    assert scores_df.count() == read_documents(spark, data_dir).count()
    labels_and_predictions = collect_sorted_rows(
        scores_df.filter("held_out").join(read_labels(spark, data_dir), "doc_id"),
        "quality",
        "predicted",
    )
    for label in (0, 1):
        assert labels_and_predictions.count(
            (label, label)
        ) > 9 * labels_and_predictions.count((label, 1 - label))
