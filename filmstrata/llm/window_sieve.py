"""Prefilter documents that may overlap a large benchmark, so that only candidates are scanned by all its automata.

The prefilter is a sorted array of the benchmark items' window hashes. It uses about 1% of an automaton's memory
per word and has no false negatives. False positives simply produce no matches downstream.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.columns import utf8
from filmstrata.llm.hashing import RangeHashes, hash_words
from filmstrata.llm.tasks import make_chunk_udf, make_row_udf
from filmstrata.sources.scratch import materialize

# Window hashes per broadcast shard (64 MB). Each additional shard requires another pass over the documents.
SIEVE_WINDOWS = 8_000_000

Splitter = Callable[[bytes], list[bytes]]


def _hash_windows(text: bytes, split: Splitter, window: int) -> tuple[int, np.ndarray]:
    word_hashes = hash_words(split(text))
    size = min(window, max(len(word_hashes), 1))
    starts = np.arange(len(word_hashes) - size + 1)
    return size, RangeHashes(word_hashes).between(starts, starts + size).view(np.int64)


def _filter_by_window_hashes(
    docs: DataFrame, hashes: np.ndarray, sizes: Sequence[int], split: Splitter
) -> DataFrame:
    """Return documents containing a word window whose length is in `sizes` and whose hash is in `hashes`."""
    # Append the maximum int64 as a sentinel so that searchsorted indices stay in bounds.
    sorted_hashes = docs.sparkSession.sparkContext.broadcast(
        np.append(np.sort(hashes), np.iinfo(np.int64).max)
    )

    def is_candidate(texts: pa.Array) -> np.ndarray:
        word_hashes = [hash_words(split(text)) for text in texts.to_pylist()]
        doc_indices = np.repeat(
            np.arange(len(word_hashes)), [len(doc_hashes) for doc_hashes in word_hashes]
        )
        range_hashes = RangeHashes(np.concatenate(word_hashes))
        candidate_mask = np.zeros(len(word_hashes), bool)
        for size in sizes:
            starts = np.arange(len(doc_indices) - size + 1)
            window_hashes = range_hashes.between(starts, starts + size).view(np.int64)
            # Sorted lookups are several times faster than random access into a large array.
            order = np.argsort(window_hashes)
            matches = order[
                sorted_hashes.value[
                    np.searchsorted(sorted_hashes.value, window_hashes[order])
                ]
                == window_hashes[order]
            ]
            candidate_mask[
                doc_indices[matches][
                    doc_indices[matches] == doc_indices[matches + size - 1]
                ]
            ] = True
        return candidate_mask

    return materialize(
        docs.filter(make_chunk_udf(is_candidate, "boolean")(utf8("text"))), "suspects"
    )


def find_candidate_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, split: Splitter
) -> DataFrame:
    """Return materialized rows of `docs` whose `text` may contain a benchmark window or an entire short item.

    The result has no false negatives, but may include false positives and duplicate rows.
    """
    hash_udf = make_row_udf(
        partial(_hash_windows, split=split, window=window),
        "size int, hashes array<long>",
    )
    item_hashes = benchmark.select(F.inline(F.array(hash_udf(utf8("text")))))
    windows = materialize(
        item_hashes.select("size", F.explode("hashes").alias("hash")).distinct(),
        "item_windows",
    )
    window_count, sizes = windows.agg(F.count("*"), F.collect_set("size")).first()
    num_shards = max(math.ceil(window_count / SIEVE_WINDOWS), 1)
    shards = (
        windows.filter(F.pmod("hash", num_shards) == i).select("hash").toArrow()
        for i in range(num_shards)
    )
    return reduce(
        DataFrame.union,
        (
            _filter_by_window_hashes(docs, shard["hash"].to_numpy(), sizes, split)
            for shard in shards
        ),
    )
