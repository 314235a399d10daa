"""Fingerprints for compression-based document similarity, measured by shared phrases.

Each text is parsed as in LZ78: a phrase is the shortest byte sequence not yet in the dictionary. The fingerprint
is a bottom-k sketch of the phrase hashes, used to estimate the Jaccard similarity of two dictionaries.
See Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance" (2017).
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import evaluate_once
from filmstrata.llm.columns import unique_column_name, utf8
from filmstrata.llm.hashing import mix64
from filmstrata.llm.tasks import make_chunk_udf, make_row_udf

# The similarity estimate has a standard error of at most 0.5 / sqrt(SIGNATURE_SIZE).
SIGNATURE_SIZE = 128

# A phrase is hashed by reading its bytes as an integer modulo this prime (2^54 - 33).
_MODULUS = 2**54 - 33


def _hash_phrases(text: bytes) -> set[int]:
    """Return the hashes of a text's LZ78 phrases. Any trailing bytes match an existing phrase and add no hash."""
    hashes, initial_hash = set(), 1
    phrase_hash = initial_hash
    for byte in text:
        phrase_hash = (phrase_hash * 256 + byte) % _MODULUS
        if phrase_hash not in hashes:
            hashes.add(phrase_hash)
            phrase_hash = initial_hash
    return hashes


def _compute_signature(text: bytes, size: int) -> np.ndarray:
    hashes = np.sort(mix64(np.fromiter(_hash_phrases(text), np.uint64)) >> 33).astype(
        np.int32
    )
    return hashes[np.diff(hashes, prepend=-1) != 0][:size]


def phrase_signature(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` lowest 31-bit phrase hashes of the full text, ascending. Empty for null or empty text."""
    return make_row_udf(partial(_compute_signature, size=size), "array<int>")(
        utf8(text)
    )


def signature_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity (0 to 1) as the fraction of the union's `size` lowest hashes in both signatures.

    The result is exact when the union has at most `size` phrases. Two empty texts have a similarity of 1.
    """
    bottom_k = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(F.array_intersect(left, right), bottom_k)
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.size(intersection) / F.size(bottom_k)
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def fingerprint_documents(docs_df: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a `signature` column with the `phrase_signature` of `text`.

    Rows are processed independently without a shuffle, so identical texts get identical signatures and duplicate
    rows are preserved. Existing columns are kept, except that `signature` is overwritten.
    """
    return docs_df.withColumn("signature", phrase_signature("text", size))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and `near_<name>` for each of `other_cols`.

    `near_<name>` is that column's similarity to `text`. Null texts are treated as empty, and each distinct text is
    parsed once per chunk. Duplicate rows are preserved. Existing columns are kept unless an output overwrites them.
    """

    def compute_signatures(*columns: pa.Array) -> list[list[np.ndarray]]:
        get_signature = cache(partial(_compute_signature, size=size))
        return [
            list(map(get_signature, texts))
            for texts in zip(*(column.to_pylist() for column in columns))
        ]

    temp_col = unique_column_name(df, "signatures")
    text_signature, *other_signatures = (
        F.col(temp_col)[index] for index in range(1 + len(other_cols))
    )
    output_cols = {"fingerprint": signature_to_hex(text_signature)}
    for col_name, signature in zip(other_cols, other_signatures):
        output_cols[f"{col_name}_fingerprint"] = signature_to_hex(signature)
        output_cols[f"near_{col_name}"] = signature_similarity(
            text_signature, signature, size
        )
    signatures = make_chunk_udf(compute_signatures, "array<array<int>>")(
        *map(utf8, ["text", *other_cols])
    )
    return (
        df.withColumn(temp_col, evaluate_once(signatures))
        .withColumns(output_cols)
        .drop(temp_col)
    )
