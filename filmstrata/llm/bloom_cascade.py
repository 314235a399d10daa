"""A cascade of Bloom filters, which tells the members of a set from all other keys of a known universe exactly.

The first filter holds the members. The second holds the other keys that pass the first, the third the members
that pass the second, and so on until no key passes wrongly. A key is a member if it passes an odd number of
filters in a row. See Larisch et al., "CRLite" (2017).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from filmstrata.llm.hashing import GOLDEN_GAMMA, mix64
from filmstrata.llm.tasks import Batches, map_batches
from filmstrata.sources.scratch import materialize, scratch_scope

# With this many bits per key, each further hash function halves the share of other keys that pass.
_BITS_PER_KEY_AND_HASH = 1 / math.log(2)

# A level costs a few jobs, so one with no more keys than this is made sharp enough to be the last.
FEW_KEYS = 2**16


@dataclass(frozen=True)
class _FilterLayout:
    level: int
    hashes: int
    words: int

    def places(self, keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The word, and the bit in it, for each hash function and key."""
        hashed = np.fromiter(
            map(xxh3_64_intdigest, keys, repeat(self.level)), np.uint64
        )
        bits = mix64(
            hashed + np.arange(self.hashes, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        ) % (64 * self.words)
        return (bits >> 6).view(np.int64), (1 << (bits & 63)).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade."""

    layout: _FilterLayout
    words: np.ndarray

    def passes(self, keys: Sequence[bytes]) -> np.ndarray:
        """Whether each key may be in the filter."""
        word, bit = self.layout.places(keys)
        return (self.words[word] & bit).all(axis=0)


@dataclass(frozen=True)
class BloomCascade:
    """The filters, from the first to the last."""

    filters: Sequence[BloomFilter]

    def contains(self, keys: Sequence[bytes]) -> np.ndarray:
        """Whether each key is a member. For a key from outside the universe, a yes may be wrong."""
        passed = np.zeros(len(keys), np.int64)
        remaining = np.arange(len(keys))
        for level in self.filters:
            passes = level.passes(keys)
            keys = list(compress(keys, passes.tolist()))
            remaining = remaining[passes]
            passed[remaining] += 1
        return passed % 2 == 1


def _build_filter(keys: DataFrame, layout: _FilterLayout) -> BloomFilter:
    """Tasks set the bits, and only the filter's words come back."""

    def set_bits(batches: Batches) -> Batches:
        for batch in batches:
            word, bit = layout.places(batch["key"].to_pylist())
            yield pa.record_batch({"word": word.ravel(), "bit": bit.ravel()})

    filled = (
        map_batches(keys, set_bits, "word long, bit long")
        .groupBy("word")
        .agg(F.bit_or("bit"))
        .toArrow()
    )
    words = np.zeros(layout.words, np.int64)
    words[filled[0].to_numpy()] = filled[1].to_numpy()
    return BloomFilter(layout, words)


def _filter_keys(keys: DataFrame, level: BloomFilter) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def sift(batches: Batches) -> Batches:
        return (
            batch.filter(shared.value.passes(batch["key"].to_pylist()))
            for batch in batches
        )

    return map_batches(keys, sift, "key binary")


def _without(keys: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The different keys that are not unwanted, by one aggregation in which a frequent key does no harm."""
    marked = keys.withColumn("wanted", F.lit(True)).union(
        unwanted.withColumn("wanted", F.lit(False))
    )
    return (
        marked.groupBy("key")
        .agg(F.bool_and("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """The cascade that is exact for all binary values of `key` in either table.

    The universe may repeat keys and hold members. It is read once, and only what passes the first filter is
    shuffled. `universe_size` is a rough count that sizes this filter. The cascade takes about
    1.44 * log2(universe_size / members) + 8 bits per member.
    """
    filters: list[BloomFilter] = []
    inside = members
    inside_count = members.count()
    outside = universe
    outside_count = universe_size
    with scratch_scope():
        while inside_count:
            sharpness = 2 if inside_count > FEW_KEYS else 2**20
            hashes = math.ceil(
                math.log2(sharpness * max(outside_count / inside_count, 2))
            )
            words = math.ceil(inside_count * hashes * _BITS_PER_KEY_AND_HASH / 64)
            filters.append(
                _build_filter(inside, _FilterLayout(len(filters), hashes, words))
            )
            mistaken = materialize(
                _without(_filter_keys(outside, filters[-1]), inside), "false_positives"
            )
            inside, inside_count, outside, outside_count = (
                mistaken,
                mistaken.count(),
                inside,
                inside_count,
            )
    return BloomCascade(filters)
