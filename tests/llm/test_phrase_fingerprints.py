import pytest
from pyspark.sql import functions as F

from filmstrata.llm.phrase_fingerprints import (
    compare_texts,
    fingerprint_documents,
    signature_to_hex,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    sentences,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def extract_phrases(text):
    phrases = set()
    start = 0
    encoded = (text or "").encode()
    for end in range(1, len(encoded) + 1):
        if encoded[start:end] not in phrases:
            phrases.add(encoded[start:end])
            start = end
    return phrases


def jaccard(left, right):
    left = extract_phrases(left)
    right = extract_phrases(right)
    return len(left & right) / len(left | right) if left | right else 1


def compute_similarities(spark, pairs, size):
    pairs_df = frame(
        spark,
        "n int, text string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    similarities_df = compare_texts(
        with_conflicting_columns(pairs_df, "signatures", "near_other"), ["other"], size
    )
    return [
        similarity
        for _, similarity in collect_sorted_rows(similarities_df, "n", "near_other")
    ]


def test_similarity_is_exact_for_small_phrase_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "aaaaaa",
        "aaaaaaa",
        "\0\0\0",
        "abababab",
        sentences(1, 40),
        sentences(1, 30),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert compute_similarities(spark, pairs, 1024) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )


def test_similarity_approximates_jaccard_and_preserves_ranking_for_large_phrase_sets(
    spark,
):
    text = sentences(1, 4000)
    texts_by_similarity_desc = (
        text,
        sentences(1, 2500) + sentences(2, 1500),
        sentences(2, 4000),
        junk(4, 4000),
    )
    pairs = [(text, other) for other in texts_by_similarity_desc]
    estimates = compute_similarities(spark, pairs, 128)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.13)
    assert estimates == sorted(set(estimates), reverse=True) and estimates[0] == 1


def test_suffix_of_long_text_affects_similarity(spark):
    prefix = sentences(1, 100_000)
    assert (
        compute_similarities(spark, [(prefix, prefix + junk(4, 50_000))], 128)[0] < 0.9
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "aab"), (None, "aab"), (1, None)]), "signature"
    )
    signatures_df = fingerprint_documents(docs_df).select(
        F.size("signature"), "signature", signature_to_hex("signature")
    )
    empty, first, second = collect_sorted_rows(signatures_df)
    assert empty == (0, [], "") and first == second
    assert first == (2, sorted(first[1]), "".join(f"{value:08x}" for value in first[1]))
    assert fingerprint_documents(docs_df.limit(0)).count() == 0
