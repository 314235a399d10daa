"""Groups near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmstrata.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    columns_except,
    unique_column_name,
    utf8,
)
from filmstrata.llm.pigeonring import Pigeonring
from filmstrata.llm.tasks import make_row_udf
from filmstrata.operators.components import connected_components
from filmstrata.operators.skew import hot_keys_from_counts, salted_join
from filmstrata.sources.scratch import materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Same seed as Spark's `xxhash64`, so both produce identical shingle hashes.
_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Repeated shingles count each time. Text with
    fewer than `shingle_words` words forms a single shingle, and null or blank text hashes to 0.
    """
    return make_row_udf(partial(_compute_simhash, shingle_words=shingle_words), "long")(
        utf8(text)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, document key, fingerprint and `root`, the fingerprint identifying its component."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with scratch_scope() as keep:
        fingerprints = materialize(
            docs.select("doc_id", *document_key(docs), fingerprint), "fingerprints"
        )
        counts = materialize(
            fingerprints.groupBy("fingerprint").count(), "distinct_fingerprints"
        )
        roots = connected_components(Pigeonring(max_distance).links(counts)).toDF(
            "fingerprint", "root"
        )
        with_roots = salted_join(
            fingerprints,
            roots,
            hot_keys_from_counts(counts, ["fingerprint"]),
            DOCUMENT_KEY,
            "left",
        )
        return keep(
            materialize(
                with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
                "near_duplicates",
            )
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) for each input row (doc_id, text).

    Fingerprints within a Hamming distance of `max_distance` are linked, and each connected component is identified
    by its lowest doc_id. Only distinct fingerprints are searched, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0, which is linked like any other. Long texts are not truncated.
    Duplicate rows each get a result. Rows with a null id are included but do not supply the component id, which
    is null only if all of the component's ids are. Other columns are ignored, and empty input gives empty output.
    """
    with_roots = _assign_components(docs, shingle_words, max_distance)
    aggregates = F.min("doc_id").alias("component_id"), F.count("*").alias("count")
    components = materialize(with_roots.groupBy("root").agg(*aggregates), "components")
    joined = salted_join(
        with_roots, components, hot_keys_from_counts(components, ["root"]), DOCUMENT_KEY
    )
    return joined.select(
        "doc_id", "fingerprint", "component_id", F.col("count").alias("component_size")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component of `group_near_duplicates`.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by hashes of the other columns.
    """
    min_key = F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)).alias("first")
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_key)
        .select("first.*")
    )
    key_cols = [unique_column_name(docs, name) for name in DOCUMENT_KEY]
    keys_to_keep = materialize(
        representatives.select(*DOCUMENT_KEY).toDF(*key_cols), "kept"
    )

    # Duplicate rows are reduced to one before the shuffle, and the join reuses that shuffle.
    tiebreaker = F.xxhash64(F.struct(*columns_except(docs, ["text"])).cast("string"))
    rank_col = unique_column_name(docs, "place")
    ranked = docs.withColumns(dict(zip(key_cols, document_key(docs)))).withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.isnull("doc_id"), tiebreaker)
        ),
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(keys_to_keep, key_cols, "left_semi")
        .select(*columns_except(docs))
    )
