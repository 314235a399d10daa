"""Tests for genre prediction on synthetic films."""

import math
import random
from collections import Counter

from filmstrata.models import genres
from filmstrata.operators import blocks, skew
from tests.support import frame, collect_sorted_rows, measure_shuffle_bytes

FILMS_SCHEMA = "id long, genres array<string>, overview string"


def generate_films(
    film_count: int, genre_count: int, vocabulary_size: int
) -> list[tuple]:
    rng = random.Random(5)
    overviews = (
        " ".join(f"word{rng.randrange(vocabulary_size)}" for _ in range(5))
        for _ in range(film_count)
    )
    return [
        (id, [f"Genre {rng.randrange(genre_count)}"], overview)
        for id, overview in enumerate(overviews)
    ]


def test_scoring_does_not_shuffle_every_film_genre_pair(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    films = frame(spark, FILMS_SCHEMA, generate_films(5000, 200, 10))
    assert (
        measure_shuffle_bytes(spark, lambda: genres.suggest_genres(films)) < 5000 * 200
    )


def test_multi_block_predictions_match_naive_bayes(spark, monkeypatch, either_path):
    monkeypatch.setattr(blocks, "WORDS_PER_BLOCK", 30)
    films = [
        *generate_films(300, 60, 500),
        (300, [], "nothing but unseen words"),
        (301, [], "." * 20),
    ]
    train = [
        (labels[0], overview.split())
        for id, labels, overview in films
        if labels and id % 5
    ]
    genre_counts = Counter(genre for genre, _ in train)
    word_counts = Counter((genre, word) for genre, words in train for word in words)
    vocabulary = {word for _, word in word_counts}

    def fixed_point_log(value: float) -> int:
        return round(math.log(value) * 1e6)

    def score(genre: str, words: list[str]) -> int:
        unseen_log_prob = fixed_point_log(
            genres.SMOOTHING
            / (5 * genre_counts[genre] + genres.SMOOTHING * len(vocabulary))
        )
        log_gain = sum(
            fixed_point_log(1 + word_counts[genre, word] / genres.SMOOTHING)
            for word in words
        )
        return (
            fixed_point_log(genre_counts[genre])
            + len(words) * unseen_log_prob
            + log_gain
        )

    def predict_genre(overview: str) -> str:
        words = [word for word in overview.split() if word in vocabulary]
        candidates = [
            genre
            for genre in genre_counts
            if any(word_counts[genre, word] for word in words)
        ] or genre_counts
        return max(candidates, key=lambda genre: (score(genre, words), genre))

    predictions = genres.suggest_genres(frame(spark, FILMS_SCHEMA, films))
    assert collect_sorted_rows(predictions.rows, "id", "predicted_genre") == [
        (id, predict_genre(overview)) for id, _, overview in films
    ]
