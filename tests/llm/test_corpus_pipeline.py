import pytest

import corpus_pipeline
from filmstrata.llm.piece_encoding import decode_documents
from filmstrata.llm.tables import read_documents
from filmstrata.llm.vocabulary import load_vocabulary
from filmstrata.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, sentences, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = sentences(900, 20)
PASSAGE = sentences(901, 60)

# Synthetic corpus: clean documents, low-quality documents, and an injected case for each later stage (IDs 200+).
CLEAN_DOCS = {doc_id: sentences(doc_id, 60 + 7 * doc_id) for doc_id in range(80)}
JUNK_DOCS = {doc_id: junk(doc_id, 70) for doc_id in range(100, 160)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[5],
    201: CLEAN_DOCS[79].replace(" ", "  ", 1),
    202: f"{sentences(202, 50)} {PASSAGE}",
    203: f"{PASSAGE} {sentences(203, 50)}",
    204: f"{sentences(204, 50)} {ITEM}",
    205: f"{sentences(205, 500)} {ITEM}",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in (CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS]
    frame(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    frame(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tables, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(
            f"{empty_dir}/{name}.parquet"
        )
    return str(empty_dir)


def test_pipeline_filters_injected_cases_and_preserves_clean_documents(spark, tables):
    tokens_df = corpus_pipeline.run(spark, tables)
    decoded_df = decode_documents(tokens_df, load_vocabulary()).select(
        "doc_id", "text", "n_chars", "lossless"
    )
    expected = CLEAN_DOCS | {
        202: sentences(202, 50),
        203: sentences(203, 50),
        205: sentences(205, 500),
    }
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text, len(text), True) for doc_id, text in expected.items()
    ]


def test_empty_tables_produce_no_tokens(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).count() == 0


@pytest.mark.parametrize(
    "stage, rows_left", list(zip(dict(corpus_pipeline.STAGES), [10, 5, 10, 10, 10]))
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, empty_tables, stage, rows_left
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 3]
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "fingerprint",
        "spans",
        "count",
        "key_id",
        "start",
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[stage](spark, docs_df, empty_tables), stage
    )
    assert (
        collect_sorted_rows(result_df, "score", "spans", "key_id")
        == [("clash",) * 3] * rows_left
    )
    if stage != "sentencepiece_encoding":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.dtypes[:5] == read_documents(spark, empty_tables).dtypes
