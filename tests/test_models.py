"""Tests for models trained on synthetic films with known patterns and evaluated on held-out films."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.models import clusters, earnings, genres, segments, themes
from filmstrata.sources.scratch import materialize
from tests.support import film, make_silver_df, frame, collect_sorted_rows

TOPICS = {
    genre: [f"{genre.lower()}{n}" for n in range(60)]
    for genre in ("Space", "Crime", "Любовь")
}
FILLER_WORDS = ["the", "and", "of"]


def generate_film(rng: random.Random, id: int) -> dict:
    """Generate a film with revenue based on budget and votes and a genre-specific overview. Space films start in 2011."""
    year = rng.randrange(2008, 2014)
    genre = rng.choice([name for name in TOPICS if name != "Space" or year > 2010])
    budget = rng.lognormvariate(15, 1)
    appeal = rng.gauss(0, 1)
    return film(
        id,
        budget=int(budget),
        revenue=rng.choice(
            [None, 0, *[int(budget * math.exp(appeal + rng.gauss(0, 0.3)))] * 8]
        ),
        vote_count=int(math.exp(6 + appeal)),
        runtime=rng.randrange(80, 140),
        popularity=rng.choice([None, math.nan, math.inf, 2.5]),
        release_date=f"{year}-01-01",
        genres=rng.choice(["[]", *[f"['{genre}']"] * 8]),
        overview=" ".join(FILLER_WORDS + rng.choices(TOPICS[genre], k=8)),
    )


@pytest.fixture(scope="module")
def films(spark):
    rng = random.Random(8)
    unseen_genre_film = film(
        -1,
        revenue=None,
        genres="['Unseen']",
        runtime=None,
        vote_count=None,
        vote_average=math.nan,
    )
    return materialize(
        make_silver_df(
            spark, unseen_genre_film, *(generate_film(rng, id) for id in range(1500))
        ),
        "films",
    )


def perturb_test_labels(films):
    is_test_row = F.col("id") % 5 == 0
    return films.withColumn(
        "revenue",
        F.when(is_test_row, F.col("revenue") * 1000).otherwise(F.col("revenue")),
    )


def test_revenue_model_outperforms_budget_only_baseline(films):
    predictions = earnings.predict_revenue(films)
    pdf = predictions.rows.join(
        films.select("id", F.ln("budget").alias("log_budget")), "id"
    ).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    baseline_pred = np.polyval(
        np.polyfit(train.log_budget, train.log_revenue, 1), test.log_budget
    )
    test_preds = (test.predicted_log_revenue, baseline_pred)
    model_rmse, baseline_rmse = (
        math.sqrt(((pred - test.log_revenue) ** 2).mean()) for pred in test_preds
    )
    assert predictions.test_score == pytest.approx(model_rmse)
    assert model_rmse < 0.4 * baseline_rmse
    assert len(pdf) == 1501 and np.isfinite(pdf.predicted_log_revenue).all()


def test_held_out_revenue_does_not_leak_into_training(films):
    original, perturbed = (
        dict(
            collect_sorted_rows(
                earnings.predict_revenue(df).rows, "id", "predicted_log_revenue"
            )
        )
        for df in (films, perturb_test_labels(films))
    )
    assert original == pytest.approx(perturbed)


def test_profitable_films_get_higher_probabilities(films):
    predictions = earnings.predict_profitability(films)
    pdf = predictions.rows.toPandas()
    test = pdf[pdf.split == "test"].astype({"profitable": bool})
    pairwise_diffs = np.subtract.outer(
        test[test.profitable].probability.values,
        test[~test.profitable].probability.values,
    )
    roc_auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert roc_auc > 0.9 and predictions.test_score == pytest.approx(roc_auc, abs=0.01)
    assert pdf.probability.between(0, 1).all()


def test_genre_prediction_is_case_insensitive(films, either_path):
    overview_col = F.when(F.col("id") % 5 == 0, F.upper("overview")).otherwise(
        F.col("overview")
    )
    predictions = genres.suggest_genres(films.withColumn("overview", overview_col))
    rows = collect_sorted_rows(
        predictions.rows.join(films, "id"), "split", "predicted_genre", "overview"
    )
    assert {split for split, _, _ in rows} == {"train", "test", "unknown"}
    assert all(genre.lower() in overview for _, genre, overview in rows)
    assert predictions.test_score == 1


def test_models_handle_empty_and_single_row_training_sets(spark):
    overview = "A plot that is long enough to count."
    for ids, genre in [([5], None), ([1, 5], "Drama")]:
        small_df = make_silver_df(spark, *(film(id, overview=overview) for id in ids))
        assert all(
            math.isfinite(row[-1])
            for row in collect_sorted_rows(earnings.predict_revenue(small_df).rows)
        )
        assert all(
            0 <= row[-1] <= 1
            for row in collect_sorted_rows(
                earnings.predict_profitability(small_df).rows
            )
        )
        assert collect_sorted_rows(
            genres.suggest_genres(small_df).rows, "predicted_genre"
        ) == [(genre,)] * len(ids)
        assert collect_sorted_rows(
            segments.segment_films(small_df), "id", "segment"
        ) == [(id, 0) for id in ids]


def test_segments_are_compact_and_summary_matches_centroids(films):
    segmented_df = segments.segment_films(films)
    pdf = (
        segmented_df.select("id", "segment")
        .join(films.select("id", *segments.SEGMENT_MEASURES), "id")
        .toPandas()
    )
    log_features = np.log(pdf[list(segments.SEGMENT_MEASURES)].to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = pdf.segment.values
    centroids = np.array([points[labels == segment].mean(0) for segment in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()

    summary = np.array(collect_sorted_rows(segments.describe_segments(segmented_df)))
    np.testing.assert_allclose(
        summary, np.column_stack([range(8), np.bincount(labels), centroids]), atol=1e-9
    )


def test_recovers_ground_truth_themes_and_trends(films):
    trends = themes.compute_theme_trends(films, themes=3).toPandas()
    assert trends.groupby("year").films.sum().to_dict() == dict(
        collect_sorted_rows(films.groupBy("year").count())
    )
    trends = trends[trends.theme != themes.NO_THEME].copy()
    topic_by_word = {word: genre for genre, words in TOPICS.items() for word in words}
    trends["topics"] = [
        " ".join({topic_by_word[word] for word in keywords.split(", ")})
        for keywords in trends.keywords
    ]
    assert set(trends.topics) == set(TOPICS)
    assert trends.films.sum() == 1500

    space_trend = trends[trends.topics == "Space"].set_index("year")
    assert (
        space_trend.share_pct[2010] == 0
        and space_trend.share_change[2011] == space_trend.share_pct[2011] > 25
    )
    assert math.isnan(space_trend.share_change[2008])


def generate_topic_films(spark, sizes: list[int]):
    """Generate `sizes[i]` films for theme `i`, with overviews sampled from 70 words unique to that theme."""
    rng = random.Random(3)
    true_themes = [theme for theme, size in enumerate(sizes) for _ in range(size)]
    overviews = (
        " ".join(FILLER_WORDS + [f"t{theme}w{rng.randrange(70)}" for _ in range(8)])
        for theme in true_themes
    )
    return frame(
        spark,
        "id long, year int, overview string",
        [(id, 2020, overview) for id, overview in enumerate(overviews)],
    )


@pytest.mark.parametrize("sizes", [[300] * 8 + [150] * 4, [2700, 300]])
def test_recovers_all_themes_from_imbalanced_data(spark, sizes):
    rows = collect_sorted_rows(
        themes.compute_theme_trends(
            generate_topic_films(spark, sizes), themes=len(sizes)
        ),
        "keywords",
        "films",
    )
    theme_sizes = {
        " ".join({word.partition("w")[0] for word in keywords.split(", ")}): count
        for keywords, count in rows
    }
    assert theme_sizes == {f"t{theme}": size for theme, size in enumerate(sizes)}


def test_genre_model_scales_to_many_classes_and_large_vocabulary(spark):
    rng = random.Random(4)
    overviews = (
        " ".join(f"g{id // 25}w{rng.randrange(130)}" for _ in range(20))
        for id in range(300 * 25)
    )
    rows = [
        (id, [f"Genre {id // 25}"], overview) for id, overview in enumerate(overviews)
    ]
    assert (
        len({word for id, _, overview in rows if id % 5 for word in overview.split()})
        > 32_768
    )
    assert (
        genres.suggest_genres(
            frame(spark, "id long, genres array<string>, overview string", rows)
        ).test_score
        > 0.95
    )


def test_clustering_logs_convergence_warning(films, monkeypatch, caplog):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    segments.segment_films(films)
    assert "may not have converged" in caplog.text
