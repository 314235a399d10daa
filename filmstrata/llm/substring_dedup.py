"""Removes long word sequences that occur more than once in the corpus, using one FM-index per shard.

Matching every document against every shard would be quadratic in corpus size. Instead, shards are partitioned
by content, and each part of a document is matched only against the one shard that can contain its duplicates:

1. Documents are split into passages, such that identical windows fall in passages with the same anchor.
   A passage whose anchor occurs only once cannot be a duplicate, so its text is not sent to any shard.
2. The remaining passages are deduplicated and partitioned into shards by anchor.
3. Each shard is indexed, and its passages are queried against the index. Their matching statistics
   give the intervals, at least one window long, that occur at least twice in the shard.
4. The intervals are joined back to every occurrence of their passage and removed from the documents.

Passages with a hot anchor (flagged `crowded`) would overload a shard. They go through the same four steps again,
with whole windows as anchors; each anchor then has a single distinct passage, however often it occurs.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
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
from filmstrata.llm.fm_index import FMIndex
from filmstrata.llm.passages import split_passages
from filmstrata.llm.spans import (
    SPANS_TYPE,
    as_spans,
    count_covered,
    remove_spans,
    merge_spans,
    positions_within,
    word_bounds,
)
from filmstrata.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    make_row_udf,
    rebatch_by_group,
)
from filmstrata.operators.skew import (
    hot_keys_from_counts,
    salted_join,
    repartition_evenly,
)
from filmstrata.sources.scratch import freeing_shuffles, materialize, scratch_scope

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

# A shard holds at most SHARD_PASSAGES + CROWDED_ANCHOR passages, each shorter than two windows.
SHARD_PASSAGES = 2_500
CROWDED_ANCHOR = 256

_PASSAGE_KEY = ("anchor", "digest")
_PASSAGES_SCHEMA = "key_id long, key_hash long, copies long, anchor long, digest long, start int, end int, recurs boolean"
_PASSAGE_TEXTS_SCHEMA = (
    "anchor long, digest long, count long, copies long, crowded boolean, text binary"
)
_INTERVALS_SCHEMA = "anchor long, digest long, offset int, length int"
_REMOVAL_SCHEMA = (
    f"struct<n_words: long, n_removed: long, spans: {SPANS_TYPE}, rest: binary>"
)


def _split_into_passages(batches: Batches, window: int, anchor_words: int) -> Batches:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts = batch[chunk]
            text_indices, passages = split_passages(
                texts["text"].to_pylist(), window, anchor_words
            )
            yield pa.record_batch(
                {
                    name: texts[name].take(text_indices)
                    for name in (*DOCUMENT_KEY, "copies")
                }
                | passages
            )


def _extract_passage_texts(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            passage_lists = batch["wanted"][chunk]
            passages = pa.RecordBatch.from_struct_array(passage_lists.flatten())
            split_indices = np.cumsum(passage_lists.value_lengths())[:-1]
            starts, ends = (
                np.split(passages[name].to_numpy(), split_indices)
                for name in ("start", "end")
            )
            passage_texts = []
            for text, start, end in zip(batch["text"][chunk].to_pylist(), starts, ends):
                word_starts, word_ends = word_bounds(text)
                passage_texts += [
                    text[a:b]
                    for a, b in zip(
                        word_starts[start].tolist(), word_ends[end - 1].tolist()
                    )
                ]
            yield passages.drop_columns(["start", "end"]).append_column(
                "text", pa.array(passage_texts, pa.binary())
            )


def _find_repeated_windows(
    batches: Batches, window: int, shard_passages: int
) -> Batches:
    for shard in rebatch_by_group(batches, ["anchor"], shard_passages):
        words = pc.ascii_split_whitespace(shard["text"].cast(pa.string(), safe=False))
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        symbols = (
            words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )

        # Indexing a duplicated passage twice is enough, regardless of how many copies it has.
        is_duplicate = shard["copies"].to_numpy() > 1
        index = FMIndex(
            np.append(symbols, symbols[np.repeat(is_duplicate, lengths)]),
            np.append(lengths, lengths[is_duplicate]),
        )
        match_lengths = index.matching_statistics(symbols, lengths, min_count=2)

        # Skip a match that is one word shorter than the previous match, since it is just a suffix of it.
        match_starts = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) != -1)
        )
        passage_indices = np.repeat(np.arange(len(shard)), lengths)[match_starts]
        intervals = {
            "offset": positions_within(lengths)[match_starts],
            "length": match_lengths[match_starts],
        }
        yield pa.record_batch(
            {name: shard[name].take(passage_indices) for name in _PASSAGE_KEY}
            | {name: values.astype(np.int32) for name, values in intervals.items()}
        )


def _join_passages(
    passages: DataFrame, right: DataFrame, join_keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Join passages to `right`, salting only hot keys. Both sides are materialized, so AQE handles mild skew."""
    hot_keys = hot_keys_from_counts(counts, join_keys, by_share=False)
    return salted_join(passages, right, hot_keys, spread_by=[*DOCUMENT_KEY, "start"])


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the locations of passages whose anchor occurs more than once, flagging hot anchors as `crowded`."""
    with scratch_scope() as keep:
        raw_passages = map_batches(
            texts,
            partial(_split_into_passages, window=window, anchor_words=anchor_words),
            _PASSAGES_SCHEMA,
        )
        passages = materialize(raw_passages, "passages")
        is_shared = (F.sum("copies") > 1) | F.bool_or("recurs")
        anchor_counts = passages.groupBy("anchor").agg(
            F.count("*").alias("count"), is_shared.alias("is_shared")
        )
        shared_anchors = materialize(anchor_counts.filter("is_shared"), "anchors")
        is_hot = (F.col("count") > CROWDED_ANCHOR) & F.lit(anchor_words < window)
        anchors = shared_anchors.select("anchor", is_hot.alias("crowded"))
        shared_passages = _join_passages(
            passages.drop("recurs"), anchors, ["anchor"], counts=shared_anchors
        )
        return keep(materialize(shared_passages, "shared_passages"))


def _deduplicate_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each distinct passage with the text of its first occurrence, its occurrence `count` and total `copies`."""
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY, "start", "end")).alias("first")
    totals = F.count("*").alias("count"), F.sum("copies").alias("copies")
    distinct_passages = passages.groupBy(*_PASSAGE_KEY, "crowded").agg(
        *totals, first_occurrence
    )
    passage = F.struct(*_PASSAGE_KEY, "count", "copies", "crowded", "start", "end")
    passages_by_doc = (
        distinct_passages.select("*", "first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(passage).alias("wanted"))
    )
    source_texts = texts.dropDuplicates(DOCUMENT_KEY).join(
        passages_by_doc, list(DOCUMENT_KEY)
    )
    return map_batches(
        source_texts.select("text", "wanted"),
        _extract_passage_texts,
        _PASSAGE_TEXTS_SCHEMA,
    )


def _merge_adjacent_windows(windows: DataFrame) -> DataFrame:
    """Merge windows with consecutive offsets into one interval, to limit fan-out when joining to passage copies."""
    run_id = F.col("offset") - F.dense_rank().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("offset")
    )
    length = F.max(F.col("offset") + F.col("length")) - F.min("offset")
    runs = windows.withColumn("run", run_id).groupBy(*DOCUMENT_KEY, "run")
    return runs.agg(F.min("offset").alias("offset"), length.alias("length")).drop("run")


def _find_repeated_intervals(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return (key_id, key_hash, offset, length) covering all repeated windows in (key_id, key_hash, text, copies)."""
    passages = _find_shared_passages(texts, window, anchor_words)
    distinct_passages = materialize(
        _deduplicate_passages(texts, passages), "distinct_passages"
    )

    shards = repartition_evenly(
        distinct_passages.filter("NOT crowded"), "anchor"
    ).sortWithinPartitions("anchor")
    intervals = map_batches(
        shards,
        partial(_find_repeated_windows, window=window, shard_passages=SHARD_PASSAGES),
        _INTERVALS_SCHEMA,
    )
    hot_passages = (
        distinct_passages.filter("crowded")
        .select(*_PASSAGE_KEY, "text", "copies")
        .toDF(*texts.columns)
    )
    if not hot_passages.isEmpty():
        windows = _find_repeated_intervals(hot_passages, window, window)
        intervals = intervals.union(
            materialize(_merge_adjacent_windows(windows), "intervals")
        )

    joined = _join_passages(
        passages,
        materialize(intervals, "intervals"),
        _PASSAGE_KEY,
        counts=distinct_passages,
    )
    return joined.select(
        *DOCUMENT_KEY, (F.col("start") + F.col("offset")).alias("offset"), "length"
    )


def _remove_intervals(text: bytes, found: list[dict] | None) -> tuple:
    word_starts, _ = word_bounds(text)
    spans = merge_spans(as_spans(found))
    return (
        len(word_starts),
        count_covered(spans),
        spans,
        remove_spans(text, word_starts, spans) if spans else None,
    )


def _with_removal(docs: DataFrame, window: int) -> tuple[DataFrame, Column]:
    """Add a `_REMOVAL_SCHEMA` column and return (DataFrame, column). Its `rest` is null if nothing is removed."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        *document_key(docs),
        utf8("text").alias("text"),
        F.lit(1).cast("long").alias("copies"),
    )
    span = F.struct(
        F.col("offset").alias("start"), (F.col("offset") + F.col("length")).alias("end")
    )
    with scratch_scope() as keep, freeing_shuffles(docs.sparkSession):
        intervals = _find_repeated_intervals(texts, window, min(ANCHOR_WORDS, window))
        repeats = keep(
            materialize(
                intervals.groupBy(*DOCUMENT_KEY).agg(
                    F.collect_set(span).alias("spans")
                ),
                "repeats",
            )
        )
    removal = make_row_udf(_remove_intervals, _REMOVAL_SCHEMA)(
        utf8(docs["text"]), repeats["spans"]
    )
    col_name = unique_column_name(docs, "removal")
    joined = join_by_document(docs, repeats, "left")
    return joined.select(
        *columns_except(docs), evaluate_once(removal).alias(col_name)
    ), F.col(col_name)


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return (doc_id, n_words, n_removed, spans, text) for each row (doc_id, text), with repeated substrings removed.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a sequence of `window`
    words that also occurs elsewhere in the input, even in the same document. All occurrences are removed.

    Null text has no words and stays null. Text shorter than a window is never changed, and long text is
    searched in full. Duplicate rows count as repeats of each other, and each gets its own result.
    Ids may be null or shared by different texts. Other columns are ignored, and empty input gives empty output.
    """
    annotated, removal = _with_removal(docs.select("doc_id", "text"), window)
    removal_fields = (
        removal[name].alias(name) for name in ("n_words", "n_removed", "spans")
    )
    return annotated.select(
        "doc_id",
        *removal_fields,
        F.coalesce(removal["rest"].cast("string"), "text").alias("text"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the substrings identified by `find_repeats` from the documents, keeping all columns.

    `n_chars`, if present, is updated for modified texts, and documents that lose all their words are
    dropped. All other rows are unchanged, including those whose text was already null or empty.
    """
    annotated, removal = _with_removal(docs, window)
    is_fully_removed = (removal["n_removed"] > 0) & (
        removal["n_removed"] == removal["n_words"]
    )
    return annotated.filter(~is_fully_removed).select(
        *with_text(docs, removal["rest"].cast("string"))
    )
