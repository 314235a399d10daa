import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from filmstrata.llm.queries import document_token_counts
from filmstrata.llm.tables import read_documents
from filmstrata.llm.token_counts import (
    MAX_TRIE_DEPTH,
    ForwardTrie,
    count_tokens,
    aggregate_token_counts,
    unigram_scores,
)
from filmstrata.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    sentences,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

TOKEN_SCORES = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -3.25,
    " a": -5.5,
    "bab": -5.125,
    "aab": -9.0,
}


def enumerate_segmentations(text):
    """Yield (score, token count) for every possible segmentation of the text."""
    if not text:
        yield 0, 0
    for end in range(1, len(text) + 1):
        if text[:end] in TOKEN_SCORES or end == 1:
            score, token_count = (
                (TOKEN_SCORES[text[:end]], 1)
                if text[:end] in TOKEN_SCORES
                else (-19, len(text[0].encode()))
            )
            yield from (
                (score + suffix_score, token_count + suffix_count)
                for suffix_score, suffix_count in enumerate_segmentations(text[end:])
            )


@pytest.fixture(scope="module")
def independent_count():
    """Return a reference token counter using the `tokenizers` Unigram model, without pre-tokenization."""
    fallback_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    model = Unigram(
        [*fallback_tokens, *unigram_scores(load_vocabulary()).items()], 0, True
    )
    return lambda text: len(model.tokenize(f" {text}")) if text else 0


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text(" abé", min_size=1, max_size=9), max_size=12),
    st.sampled_from([3, 1000]),
)
def test_counts_match_optimal_segmentation_regardless_of_trie_capacity(
    words, max_nodes
):
    trie = ForwardTrie(TOKEN_SCORES, max_nodes)
    for word in words:
        segmentations = set(enumerate_segmentations(word))
        assert (max(segmentations)[0], trie[word]) in segmentations
        assert trie.node_count < max_nodes + 10


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(TOKEN_SCORES)
    assert [trie[word] for word in (" abab", " aba", " abb", " abab")] == [3, 3, 3, 3]
    assert trie.node_count == 1 + len(" abab") + 1


@pytest.mark.parametrize(
    "length", [MAX_TRIE_DEPTH - 1, MAX_TRIE_DEPTH, MAX_TRIE_DEPTH + 1, 50_000]
)
def test_long_word_is_fully_counted_without_exceeding_max_trie_depth(
    independent_count, length
):
    word = sentences(1, length).replace(" ", "梦")[: length - 1]
    trie = ForwardTrie(unigram_scores(load_vocabulary()))
    assert trie[f" {word}"] == trie[f" {word}"] == independent_count(word)
    assert trie.node_count <= MAX_TRIE_DEPTH + 1 and len(trie) == (
        length <= MAX_TRIE_DEPTH
    )


def test_tie_break_prefers_longer_last_token():
    assert ForwardTrie({"a": -1.0, "aa": -2.0})["aa"] == 1


def test_unigram_model_scores_are_preserved():
    assert unigram_scores(Vocabulary(["", "a", "b"], [0.0, -0.5, -1.5], [], 0)) == {
        "a": -0.5,
        "b": -1.5,
    }


def test_edge_cases_match_reference_tokenizer(spark, independent_count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, sentences(1, 100_000), "ab" * 20_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    scores = unigram_scores(load_vocabulary())
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"), scores
    )
    expected = [(doc_id, independent_count(text)) for doc_id, text in rows]
    assert sort_rows(collect_sorted_rows(counts_df, "doc_id", "n_tokens")) == sort_rows(
        expected
    )
    totals_df = aggregate_token_counts(counts_df.filter("doc_id IS NULL"), ["doc_id"])
    assert collect_sorted_rows(totals_df) == [
        (None, 2, 2, 2 * independent_count("twice"))
    ]
    assert count_tokens(make_documents_df(spark, []), scores).count() == 0


def test_sample_corpus_matches_reference_tokenizer_without_shuffle(
    spark, data_dir, independent_count
):
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    counts_df = document_token_counts(spark, data_dir)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, independent_count(text)) for doc_id, text in rows
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
