"""Tests for text embeddings, using synthetic documents."""

import random

import numpy as np

from filmstrata.models.embedding import embed
from filmstrata.operators import blocks
from tests.support import frame, collect_sorted_rows, measure_shuffle_bytes


def test_word_vectors_are_not_shuffled_per_occurrence(spark):
    rng = random.Random(1)
    rows = [
        (id, [f"w{word}" for word in rng.sample(range(300), 40)]) for id in range(3000)
    ]
    texts_df = frame(spark, "id long, words array<string>", rows)
    assert (
        measure_shuffle_bytes(spark, lambda: embed(texts_df, 12, seed=1))
        < 3000 * 40 * 50
    )


def test_multi_block_embeddings_match_truncated_svd(spark, monkeypatch):
    monkeypatch.setattr(blocks, "WORDS_PER_BLOCK", 100)
    rng = random.Random(2)
    texts = [
        [id % 3 * 10 + word for word in rng.sample(range(12), rng.randrange(6, 10))]
        for id in range(90)
    ]
    doc_term = np.array([[word in text for word in range(32)] for text in texts], float)
    doc_term *= np.log((len(texts) + 1) / doc_term.sum(0))
    doc_term /= np.sqrt(
        np.outer(
            doc_term.sum(1) + doc_term.sum(1).mean(),
            doc_term.sum(0) + doc_term.sum(0).mean(),
        )
    )
    left_vectors, singular_values, _ = np.linalg.svd(doc_term)
    expected = left_vectors[:, :3] * singular_values[:3]

    rows = [(id, [f"w{word}" for word in text]) for id, text in enumerate(texts)]
    embeddings_df = embed(frame(spark, "id long, words array<string>", rows), 3, seed=1)
    vectors = np.array([vector for _, vector in collect_sorted_rows(embeddings_df)])
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-6)
