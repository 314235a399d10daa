import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm import window_sieve
from filmstrata.llm.decontamination import decontaminate, find_contamination
from filmstrata.llm.queries import benchmark_overlap
from filmstrata.llm.suffix_automaton import WindowFinder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    collect_sorted_rows,
)

LONG_ITEM = generate_text(1, 70)
EXACT_ITEM = generate_text(2, 13)
BENCHMARK_ITEMS = [
    (2, LONG_ITEM),
    (10, LONG_ITEM),
    (10, EXACT_ITEM),
    (3, "Short, item"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_matches_brute_force(words, items, window):
    matched_positions, item_ids = set(), set()
    for item_id, item_words in items:
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if item_words else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return matched_positions, item_ids - {None}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return frame(spark, "item_id long, text string", items)


WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 6))
def test_automaton_finds_all_matching_ngrams_and_item_ids(texts, words, window):
    items = [(str(i), text) for i, text in enumerate(texts)]
    spans, item_ids = WindowFinder(items, window).find(words)
    assert (
        {position for span in spans for position in range(*span)},
        item_ids,
    ) == find_matches_brute_force(words, items, window)


@pytest.mark.parametrize("automaton_words", [10_000, 60])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_words
):
    excerpt = " ".join(LONG_ITEM.split()[40:65])
    texts = [
        f"{generate_text(3, 30)} {LONG_ITEM.upper().replace(' ', ', ')}",
        f"{excerpt} between {EXACT_ITEM} SHORT-item no id",
        EXACT_ITEM.rpartition(" ")[0],
        f"{generate_text(4, 150_000)} {EXACT_ITEM}",
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (1, texts[1]),
        (None, excerpt),
        (None, "short item"),
    ]
    items = [
        (item_id and str(item_id), tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ]

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        matched_positions, item_ids = find_matches_brute_force(words, items, 13)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]
        return (
            doc_id,
            len(words),
            len(matched_positions),
            sorted(item_ids),
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            remaining_words,
        )

    contamination_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark),
        automaton_words=automaton_words,
    )
    actual = [
        (*fields, tokenize(text))
        for *fields, text in contamination_df.drop("spans").collect()
    ]
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize("automaton_words", [10_000, 100])
def test_drops_document_at_five_percent_overlap_and_removes_spans_below_threshold(
    spark, automaton_words
):
    rows = [
        (1, f"{generate_text(5, 247)} {EXACT_ITEM}", 0),
        (2, f"Ah:\n{EXACT_ITEM}. {generate_text(5, 247)}", 0),
        (3, None, None),
    ]
    docs_df = frame(
        spark,
        "doc_id long, text string, n_chars long",
        [*rows, *[(None, " clean ", 9)] * 2],
    )
    docs_df = with_conflicting_columns(docs_df, "overlap", "hits", "key_id")
    clean_df = decontaminate(
        docs_df, make_benchmark_df(spark), automaton_words=automaton_words
    )
    remaining_text = f"Ah:\n{generate_text(5, 247)}"
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        (None, " clean ", 9),
        (None, " clean ", 9),
        (2, remaining_text, len(remaining_text)),
        (3, None, None),
    ]
    assert collect_sorted_rows(clean_df) == [(*row, *["clash"] * 4) for row in expected]


@pytest.mark.parametrize("sieve_windows", [1000, 20])
def test_prefilter_returns_only_documents_with_matching_ngrams(
    spark, monkeypatch, sieve_windows
):
    monkeypatch.setattr(window_sieve, "SIEVE_WINDOWS", sieve_windows)
    words = LONG_ITEM.split()
    contaminated_texts = [
        f"{generate_text(start, 9)} {' '.join(words[start : start + 13])}"
        for start in range(3, 58)
    ] + ["has no id"]
    clean_texts = [
        " ".join(words[:12]),
        " ".join(words[12:24]),
        "no",
        "id",
        generate_text(99, 150_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(
        spark, enumerate(contaminated_texts + clean_texts)
    ).coalesce(1)
    candidates_df = window_sieve.find_candidate_documents(
        docs_df, make_benchmark_df(spark), 13, bytes.split
    )
    assert collect_sorted_rows(candidates_df.distinct()) == list(
        enumerate(contaminated_texts)
    )
    assert window_sieve.find_candidate_documents(
        make_documents_df(spark, [(1, None)]), make_benchmark_df(spark), 13, bytes.split
    ).isEmpty()


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [(0,)]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark), automaton_words=100
        ).count()
        == 0
    )


def test_sample_corpus_matches_reference_sql_without_shuffle(spark, data_dir):
    result_df = benchmark_overlap(spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_corpus_sql("benchmark_overlap", data_dir))
    assert "Exchange" not in get_executed_plan(result_df)
