from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm import substring_dedup
from filmstrata.llm.fm_index import FMIndex, WaveletTree
from filmstrata.llm.passages import split_passages
from filmstrata.llm.queries import repeated_substrings
from filmstrata.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    run_corpus_sql,
    split_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    lower_size_thresholds,
    collect_sorted_rows,
)

SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=25), min_size=1, max_size=6
)
hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


def concatenate_sequences(sequences):
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def extract_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def assert_matches_brute_force(spark, rows, window):
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text), window)
    )

    def build_expected_row(doc_id, text):
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words, window))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        return (
            doc_id,
            len(words),
            len(removed_positions),
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
        )

    result_rows = (
        find_repeats(make_documents_df(spark, rows), window).drop("spans").collect()
    )
    actual = [(*fields, split_words(text)) for *fields, text in result_rows]
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)


def test_wavelet_tree_returns_smaller_symbol_count_plus_rank():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 300, 1024)
    symbols = rng.integers(0, 300, 500)
    positions = rng.integers(0, 1025, 500)
    expected = [
        (text < symbol).sum() + (text[:end] == symbol).sum()
        for symbol, end in zip(symbols, positions)
    ]
    assert WaveletTree(text).sorted_positions(symbols, positions).tolist() == expected


@hypothesis_settings
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_return_longest_match_lengths(
    indexed_sequences, query_sequences, min_count
):
    indexed_sequences = [*indexed_sequences, [3]]
    ngram_counts = Counter(
        ngram
        for sequence in indexed_sequences
        for size in range(1, 26)
        for ngram in extract_ngrams(sequence, size)
    )
    expected = [
        sum(
            ngram_counts[tuple(sequence[start:end])] >= min_count
            for end in range(start + 1, len(sequence) + 1)
        )
        for sequence in query_sequences + indexed_sequences
        for start in range(len(sequence))
    ]
    index = FMIndex(*concatenate_sequences(indexed_sequences))
    assert (
        index.matching_statistics(
            *concatenate_sequences(query_sequences + indexed_sequences), min_count
        ).tolist()
        == expected
    )


@hypothesis_settings
@given(SEQUENCES, st.integers(1, 3), st.integers(0, 5))
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(
    sequences, anchor_words, extra_words
):
    window = anchor_words + extra_words
    doc_indices, passages = split_passages(
        [" ".join(map(str, words)).encode() for words in sequences],
        window,
        anchor_words,
    )
    anchors, windows = {}, []
    for doc_index, anchor, start, end in zip(
        doc_indices, passages["anchor"], passages["start"], passages["end"]
    ):
        assert end - start < 2 * window
        for ngram in extract_ngrams(sequences[doc_index][start:end], window):
            assert anchors.setdefault(ngram, anchor) == anchor
            windows.append(ngram)
    assert windows == [
        ngram for words in sequences for ngram in extract_ngrams(words, window)
    ]


def test_edge_cases_match_brute_force(spark):
    shared_text = generate_text(1, 35)
    short_text = generate_text(2, 34)
    intra_doc_repeat = generate_text(3, 50)
    texts = [
        f"{generate_text(4, 20)} {shared_text} {short_text} a",
        f"{short_text} {generate_text(5, 100_000)}\n"
        + shared_text.replace(" ", "\t\r\n"),
        f"{intra_doc_repeat} é {intra_doc_repeat}",
        shared_text.upper(),
        "echo " * 36,
        "once " * 35,
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *[(40, generate_text(6, 40))] * 2,
        (None, f"b {shared_text}"),
        (None, generate_text(7, 40)),
    ]
    assert_matches_brute_force(spark, [*rows, (0, generate_text(8, 60))], window=35)


def test_skewed_anchors_hot_keys_and_small_shards_do_not_affect_results(
    spark, monkeypatch
):
    lower_size_thresholds(monkeypatch)
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", 12)
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 10)
    texts = [generate_text(seed, 60, vocabulary=2) for seed in range(30)]
    texts += [
        f"{generate_text(seed, seed % 7)} {generate_text(0, 12 + seed % 9)} {generate_text(-seed, 5)}"
        for seed in range(1, 60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + [generate_text(99, 40)] * 20)), window=14
    )


def test_heavily_duplicated_row_does_not_cause_join_explosion(spark):
    repeats_df = find_repeats(
        make_documents_df(
            spark, [(1, generate_text(1, 40))] * 20_000 + [(2, generate_text(2, 40))]
        )
    )
    assert collect_sorted_rows(repeats_df.groupBy("doc_id", "n_removed").count()) == [
        (1, 40, 20_000),
        (2, 0, 1),
    ]


def test_remove_repeats_preserves_text_formatting_and_schema(spark):
    rows = [(1, " Title\na b\tc  end\n", 0), (2, "x\n\na b c\n", 0), (3, "a b c", 0)]
    rows += [(4, " as is ", 0), (5, None, None)]
    docs_df = with_conflicting_columns(
        frame(spark, "doc_id long, text string, n_chars long", rows),
        "removal",
        "spans",
        "key_hash",
    )
    result_df = remove_repeats(docs_df, window=3)
    expected = [
        (1, " Title\nend\n", 11),
        (2, "x", 1),
        (4, " as is ", 0),
        (5, None, None),
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df) == [
        (*row, *["clash"] * 4) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).count() == 0


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="window"):
        find_repeats(make_documents_df(spark, []), window=0)


def test_sample_corpus_matches_sql(spark, data_dir):
    assert_same_rows(
        repeated_substrings(spark, data_dir).toArrow(),
        run_corpus_sql("repeated_substrings", data_dir),
    )
