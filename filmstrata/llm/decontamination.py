"""Remove benchmark contamination from training data.

Documents stream through a suffix automaton of the benchmark items, which tracks the longest match at every word.
Matches that reach a length threshold are removed, and documents that reach a coverage threshold are dropped.

Each automaton is broadcast, so its word count is capped. A benchmark that fits in one automaton needs a single
pass and no shuffle. Additional automata scan only prefiltered candidate documents, and their hits are joined back.
"""

import string
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import evaluate_once
from filmstrata.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    columns_except,
    unique_column_name,
    utf8,
    with_text,
)
from filmstrata.llm.spans import (
    SPANS_TYPE,
    as_spans,
    count_covered,
    remove_spans,
    merge_spans,
    word_bounds,
)
from filmstrata.llm.suffix_automaton import Item, WindowFinder
from filmstrata.llm.tasks import make_row_udf
from filmstrata.llm.window_sieve import find_candidate_documents
from filmstrata.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 13
COVERAGE_PERCENT = 5

# An automaton uses up to 1 KB of memory per word in each Python worker.
MAX_AUTOMATON_WORDS = 400_000

# Words consist of ASCII alphanumerics and any non-ASCII characters. Only A-Z are lowercased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_OVERLAP_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {SPANS_TYPE}, rest: binary>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _batch_benchmark_items(
    benchmark_df: DataFrame, window: int, max_words: int
) -> Iterator[list[Item]]:
    """Yield one or more item batches of at most `max_words` words. Longer items are split into overlapping chunks."""
    batch, word_count = [], 0
    for item_id, text in benchmark_df.select(
        F.col("item_id").cast("string"), utf8("text")
    ).toLocalIterator():
        words = _words(bytes(text))
        for start in range(
            0, max(len(words) - window + 1, bool(words)), max_words - window + 1
        ):
            chunk = words[start : start + max_words]
            if word_count + len(chunk) > max_words:
                yield batch
                batch, word_count = [], 0
            batch.append((item_id, chunk))
            word_count += len(chunk)
    yield batch


def _compute_overlap(
    docs: DataFrame,
    items: list[Item],
    window: int,
    prior_hits_col: Column | None = None,
) -> Column:
    """Match `items` and merge in prior hits, returning an `_OVERLAP_SCHEMA` struct. `rest` is null without hits."""
    broadcast_finder = docs.sparkSession.sparkContext.broadcast(
        WindowFinder(items, window)
    )

    def measure_overlap(text: bytes, prior_hits: list[dict] | None) -> tuple:
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        spans, item_ids = broadcast_finder.value.find(words)
        for hits in prior_hits or ():
            spans += as_spans(hits["spans"])
            item_ids.update(hits["item_ids"])
        spans = merge_spans(spans)
        cleaned_text = (
            remove_spans(text, word_bounds(normalised)[0], spans) if spans else None
        )
        return len(words), count_covered(spans), sorted(item_ids), spans, cleaned_text

    prior_hits_col = (
        F.lit(None).cast("string") if prior_hits_col is None else prior_hits_col
    )
    return evaluate_once(
        make_row_udf(measure_overlap, _OVERLAP_SCHEMA)(
            utf8(docs["text"]), prior_hits_col
        )
    )


def _compute_hits(
    docs: DataFrame, benchmark_df: DataFrame, batches: Iterable[list[Item]], window: int
) -> DataFrame:
    """Materialize the `hits` for the given benchmark item batches, with one row per matched document key."""
    with scratch_scope() as retain:
        candidates_df = find_candidate_documents(
            docs.select("doc_id", "text"), benchmark_df, window, _words
        )

        def find_batch_hits(items: list[Item]) -> DataFrame:
            overlap_df = candidates_df.select(
                *document_key(candidates_df),
                _compute_overlap(candidates_df, items, window).alias("overlap"),
            )
            hits_df = overlap_df.filter("overlap.n_hit > 0").select(
                *DOCUMENT_KEY, "overlap.spans", "overlap.item_ids"
            )
            return materialize(hits_df, "benchmark_hits")

        grouped_hits = reduce(DataFrame.union, map(find_batch_hits, batches)).groupBy(
            *DOCUMENT_KEY
        )
        return retain(
            materialize(
                grouped_hits.agg(
                    F.collect_set(F.struct("spans", "item_ids")).alias("hits")
                ),
                "benchmark_hits",
            )
        )


def _with_overlap(
    docs: DataFrame, benchmark_df: DataFrame, window: int, max_words: int
) -> tuple[DataFrame, Column]:
    """Add an `_OVERLAP_SCHEMA` column computed against the full benchmark. Return the DataFrame and the new column."""
    if not 1 <= window <= max_words:
        raise ValueError(
            "a window needs at least one word, and must fit into an automaton"
        )
    batches = _batch_benchmark_items(benchmark_df, window, max_words)
    first_batch = next(batches)
    df = docs
    prior_hits_col = None
    if second_batch := next(batches, None):
        hits_df = _compute_hits(
            docs, benchmark_df, chain([second_batch], batches), window
        )
        df = join_by_document(docs, hits_df, "left")
        prior_hits_col = hits_df["hits"]
    name = unique_column_name(docs, "overlap")
    return df.select(
        *columns_except(docs),
        _compute_overlap(docs, first_batch, window, prior_hits_col).alias(name),
    ), F.col(name)


def _is_contaminated(overlap: Column, coverage_percent: float) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= coverage_percent * overlap["n_words"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans, contaminated, text) for each input row (doc_id, text).

    A word is a hit if it is part of a sequence matching `window` consecutive words of a benchmark item
    (item_id, text), or all of a shorter item. Matched spans are removed from `text`, and `item_ids` are
    sorted as strings. A document is contaminated if at least `coverage_percent` of its words are hits.

    Null and empty texts have no words and are returned unchanged; null and empty items match nothing. Long texts
    are not truncated. Duplicate documents each get a result row, regardless of id. Items sharing an id count as
    one; items with a null id still match but are omitted from `item_ids`. An empty benchmark produces no hits,
    empty input produces no rows, and extra columns are ignored.
    """
    overlap_df, overlap = _with_overlap(
        docs.select("doc_id", "text"), benchmark_df, window, automaton_words
    )
    return overlap_df.select(
        "doc_id",
        *(
            overlap[name].alias(name)
            for name in ("n_words", "n_hit", "item_ids", "spans")
        ),
        _is_contaminated(overlap, coverage_percent).alias("contaminated"),
        F.coalesce(overlap["rest"].cast("string"), "text").alias("text"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: float = COVERAGE_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving all columns.

    Documents below the threshold have their matched spans removed and `n_chars` updated, if that column exists.
    Rows without hits are unchanged, including duplicates and null texts.
    """
    overlap_df, overlap = _with_overlap(docs, benchmark_df, window, automaton_words)
    clean_df = overlap_df.filter(~_is_contaminated(overlap, coverage_percent))
    return clean_df.select(*with_text(docs, overlap["rest"].cast("string")))
