"""Test the plot similarity search against brute-force pairwise cosine similarity."""

import random
from collections import Counter

import numpy as np
import pytest
import regex

from filmstrata.matching import plots
from filmstrata.operators import skew
from filmstrata.plans.silver import read_films
from tests.support import frame, collect_sorted_rows, measure_shuffle_bytes


def compute_cosine_matrix(films: list[tuple]) -> tuple[dict[int, int], np.ndarray]:
    """Return the row index for each film ID and the TF-IDF cosine similarity matrix with a zeroed diagonal."""
    texts = {id: text.lower() for id, text in films if text and text.lower() != "nan"}
    term_counts = {
        id: Counter(tokens)
        for id, text in texts.items()
        if (tokens := regex.findall(r"\p{L}+", text))
    }
    term_index = {
        term: column for column, term in enumerate(set().union(*term_counts.values()))
    }
    weights = np.zeros((len(term_counts), len(term_index)))
    for row, counts in enumerate(term_counts.values()):
        weights[row, [term_index[term] for term in counts]] = list(counts.values())
    weights *= np.log(len(term_counts) / (weights > 0).sum(axis=0))
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    similarities = weights @ weights.T
    np.fill_diagonal(similarities, 0)
    return {id: row for row, id in enumerate(term_counts)}, similarities


def validate_and_score_neighbours(films_df) -> float:
    """Check each film's neighbour count, rank order and cosine similarities.

    Return the total similarity found as a fraction of the exact top-5 total.
    """
    row_index, similarities = compute_cosine_matrix(
        collect_sorted_rows(films_df, "id", "overview")
    )
    rows = collect_sorted_rows(plots.find_similar_plots(films_df))
    expected_ranks = [
        (id, rank + 1)
        for id, row in row_index.items()
        for rank in range(min((similarities[row] > 0).sum(), 5))
    ]
    assert [row[:2] for row in rows] == expected_ranks and len(
        {(id, other_id) for id, _, other_id, _ in rows}
    ) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [
            similarities[row_index[id], row_index[other_id]]
            for id, _, other_id, _ in rows
        ]
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    return sum(row[3] for row in rows) / np.sort(similarities)[:, -5:].sum()


def test_handles_duplicates_placeholders_and_zero_idf_terms(spark, either_path):
    texts = [
        "The cat, the dog",
        "DOG the CAT the",
        "the cat cat2cat",
        "the",
        "the loner",
        "NaN",
        None,
        "123",
        "",
    ]
    texts += ["the same plot"] * 8
    assert validate_and_score_neighbours(
        frame(spark, "id long, overview string", enumerate(texts))
    ) == pytest.approx(1)


def test_champion_lists_grow_until_quality_threshold_is_met(
    spark, data_dir, monkeypatch, caplog
):
    monkeypatch.setattr(plots, "FIRST_CHAMPIONS", 6)
    monkeypatch.setattr(plots, "REQUIRED_SHARE", 0.985)
    with caplog.at_level("INFO", plots.log.name):
        assert validate_and_score_neighbours(read_films(spark, data_dir)) > 0.98
    assert "12 champions" in caplog.text


def generate_plots(count: int, words_per_plot: int, vocab_size: int) -> list[str]:
    rng = random.Random(1)
    return [
        " ".join(
            chr(ord("一") + rng.randrange(vocab_size)) for _ in range(words_per_plot)
        )
        for _ in range(count)
    ]


def test_candidate_pairs_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    films_df = frame(
        spark, "id long, overview string", enumerate(generate_plots(3000, 12, 500))
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: collect_sorted_rows(plots.find_similar_plots(films_df))
        )
        < 3000 * 2000
    )


def test_chunked_posting_lists_preserve_top_candidates(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(plots, "STRETCH_FILMS", 7)
    monkeypatch.setattr(plots, "FILMS_PER_MERGE", 100)
    assert (
        validate_and_score_neighbours(
            frame(
                spark, "id long, overview string", enumerate(generate_plots(600, 4, 15))
            )
        )
        > 0.93
    )


def test_film_with_rare_top_terms_gets_full_neighbour_list(spark, monkeypatch):
    monkeypatch.setattr(plots, "SAMPLE_FILMS", 1000)
    texts = (
        ["ann bob cy di eve meet"] * 2
        + ["fay gus hal ida jo meet"] * 50
        + ["other"] * 50
    )
    assert validate_and_score_neighbours(
        frame(spark, "id long, overview string", enumerate(texts))
    ) == pytest.approx(1)


@pytest.mark.parametrize("texts", [[None], ["one", "two"]])
def test_films_without_candidates_have_no_rows(spark, texts):
    assert (
        collect_sorted_rows(
            plots.find_similar_plots(
                frame(spark, "id long, overview string", enumerate(texts))
            )
        )
        == []
    )
