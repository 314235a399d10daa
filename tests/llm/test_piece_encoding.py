import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from filmstrata.llm import merge_agenda, piece_encoding
from filmstrata.llm.piece_encoding import PieceCodec, decode_documents, encode_documents
from filmstrata.llm.queries import dropout_encodings
from filmstrata.llm.tables import read_documents
from filmstrata.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sentences,
    with_conflicting_columns,
)
from tests.support import frame, get_executed_plan, collect_sorted_rows

TEXTS = st.lists(
    st.text(" \nthe=ar-é梦", max_size=90) | st.text(max_size=20), min_size=1, max_size=5
)
hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return PieceCodec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(codec, texts, dropout):
    return codec.encode(
        pa.array(texts, pa.binary()), pa.array(range(len(texts)), pa.int64()), dropout
    )


@hypothesis_settings
@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(codec, library, texts):
    texts = [text.replace("\u2581", "") for text in texts] + [
        "=" * 200,
        " " * 99,
        "the" * 50,
    ]
    assert encode(codec, texts, 0).to_pylist() == library.encode(texts, num_threads=1)


@hypothesis_settings
@given(TEXTS, st.floats(0, 1))
def test_round_trip_is_lossless_for_any_dropout(codec, texts, dropout):
    assert codec.decode(encode(codec, texts, dropout)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_heap_and_matrix_implementations_skip_same_merges(codec, monkeypatch):
    texts = [sentences(seed, 200) + " " * seed + "-" * 3 * seed for seed in range(20)]
    matrix_token_ids = encode(codec, texts, 0.3)
    monkeypatch.setattr(merge_agenda, "MATRIX_HEIGHTS", (1,))
    assert encode(codec, texts, 0.3) == matrix_token_ids


@hypothesis_settings
@given(TEXTS, st.integers(1, 40))
def test_chunk_size_does_not_affect_token_ids(codec, texts, chunk_size):
    texts = [*texts, "=" * 1100, "the\0the"]
    expected = encode(codec, texts, 0.3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(piece_encoding, "STRETCH_CHARACTERS", chunk_size)
        assert encode(codec, texts, 0.3) == expected


def test_merges_are_skipped_at_dropout_rate(codec):
    num_words = 20_000
    [ids] = encode(codec, [" ".join("a" * num_words)], 0.25).to_pylist()
    assert len(ids) / num_words - 1 == pytest.approx(0.25, abs=0.015)
    assert len(encode(codec, ["the cat"], 1)[0]) == len(" the cat")


def test_encoding_depends_on_seed_and_doc_id_but_not_partitioning(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(doc_id, sentences(1, 100)) for doc_id in range(6)]
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            encode_documents(df, vocabulary, seed=seed), "doc_id", "token_ids"
        )
        for df, seed in ((docs_df, 1), (docs_df.repartition(3), 1), (docs_df, 2))
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 12


def test_edge_case_rows_decode_with_sentencepiece(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, sentences(1, 120_000), "ab" * 20_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "lossless"
    )
    encoded_rows = encode_documents(docs_df, vocabulary).collect()
    assert len(encoded_rows) == len(rows)
    for row in encoded_rows:
        assert (library.decode(row.token_ids), len(row.token_ids), row.lossless) == (
            row.text or "",
            row.n_tokens,
            True,
        )
    assert encode_documents(docs_df.limit(0), vocabulary).count() == 0


def test_decode_skips_control_ids_and_returns_null_for_invalid_ids(
    spark, vocabulary, library
):
    token_id_lists = [
        [1, *library.encode("Hi there"), 2],
        [],
        None,
        [99_999],
        [-1],
        [None],
    ]
    decoded_df = decode_documents(
        frame(spark, "n int, token_ids array<int>", enumerate(token_id_lists)),
        vocabulary,
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "n", "text")] == [
        "Hi there",
        "",
        None,
        None,
        None,
        None,
    ]


def test_dropout_must_be_a_probability(spark, vocabulary):
    with pytest.raises(ValueError, match="probability"):
        encode_documents(make_documents_df(spark, []), vocabulary, dropout=2)


def test_sample_corpus_is_encoded_once_and_round_trips(spark, data_dir, library):
    encoded_df = dropout_encodings(spark, data_dir)
    decoded_rows = [
        (doc_id, library.decode(ids))
        for doc_id, ids, _, lossless in collect_sorted_rows(encoded_df)
        if lossless
    ]
    assert decoded_rows == collect_sorted_rows(
        read_documents(spark, data_dir), "doc_id", "text"
    )
    plan = get_executed_plan(encoded_df)
    assert "Exchange" not in plan and plan.count("xxhash64") == 1
