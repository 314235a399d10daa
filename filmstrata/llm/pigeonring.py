"""Finds 64-bit fingerprints within a small Hamming distance of each other, using the pigeonring principle.

Treat a fingerprint's m segments as a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of n consecutive segments differs in at most n * d / m bits (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

These thresholds allow only a few placements of a chain's differing segments, and each placement is one probe.
Fingerprints share a probe's bucket if they match on the rest of its chain. At distance 2 that is six of
the eight segments, so a bucket holds at most 2^16 distinct fingerprints regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.tasks import Batches, group_starts, map_batches, rebatch_by_group
from filmstrata.operators.skew import repartition_evenly

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
CHAIN_LENGTH = SEGMENTS - 1

_SEGMENT_MASK = 2**SEGMENT_BITS - 1
_BATCH_ROWS = 2**14


def _spanning_forest(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield only the edges that connect two previously separate components, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for a, b in edges:
        root_a, root_b = find_root(a), find_root(b)
        if root_a != root_b:
            parents[root_a] = root_b
            yield a, b


@dataclass(frozen=True)
class Pigeonring:
    """Similarity search for fingerprints within a Hamming distance of `max_distance`."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < SEGMENTS:
            raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")

    @cached_property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits allowed in each prefix of a chain."""
        return [
            length * self.max_distance // SEGMENTS
            for length in range(1, CHAIN_LENGTH + 1)
        ]

    @cached_property
    def probes(self) -> list[tuple[int, int]]:
        """Each probe's starting segment and a bitmask of the segments in its chain that must match."""
        placements = [
            positions
            for positions in combinations(range(CHAIN_LENGTH), self.budgets[-1])
            if all(
                distance <= self.budgets[pos]
                for distance, pos in enumerate(positions, 1)
            )
        ]
        probes = []
        for start in range(SEGMENTS):
            for differing in placements:
                matching = (
                    (start + pos) % SEGMENTS
                    for pos in range(CHAIN_LENGTH)
                    if pos not in differing
                )
                probes.append(
                    (
                        start,
                        sum(
                            _SEGMENT_MASK << segment * SEGMENT_BITS
                            for segment in matching
                        ),
                    )
                )
        return probes

    def viable(self, xors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the XORed pairs whose chain is within the threshold at every prefix."""
        indices = np.arange(len(xors))
        distances = np.zeros(len(xors), np.uint8)
        for pos, threshold in enumerate(self.budgets):
            shifts = (starts[indices] + pos) % SEGMENTS * SEGMENT_BITS
            distances = distances + np.bitwise_count(
                (xors[indices] >> shifts) & _SEGMENT_MASK
            )
            indices = indices[distances <= threshold]
            distances = distances[distances <= threshold]
        return indices

    def _close_pairs(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield near-duplicate pairs by comparing the rows of each bucket at offset 1, then 2, and so on."""
        fingerprints = batch["fingerprint"].to_numpy()
        starts = np.array([start for start, _ in self.probes], np.uint64)[
            batch["probe"].to_numpy()
        ]
        is_boundary = np.append(group_starts(batch, ["probe", "bucket"]), True)
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[~is_boundary[rows + offset]]):
            xors = (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            candidates = self.viable(xors, starts[rows])
            matches = rows[
                candidates[np.bitwise_count(xors[candidates]) <= self.max_distance]
            ]
            yield from zip(
                fingerprints[matches].tolist(), fingerprints[matches + offset].tolist()
            )
            offset += 1

    def _link(self, batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, ["probe", "bucket"], _BATCH_ROWS):
            edges = np.array(
                list(_spanning_forest(self._close_pairs(batch))), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (a, b) spanning each near-duplicate component of the given distinct `fingerprint` values.

        Every edge is within `max_distance`, but a bucket emits fewer edges than it has rows instead of all pairs.
        """
        masks = F.lit(
            np.array([mask for _, mask in self.probes], np.uint64)
            .view(np.int64)
            .tolist()
        )
        exploded = fingerprints.select(
            "fingerprint",
            F.explode(F.lit(list(range(len(self.probes))))).alias("probe"),
        )
        bucket = F.col("fingerprint").bitwiseAND(masks[F.col("probe")])
        buckets = repartition_evenly(exploded, "probe", bucket).withColumn(
            "bucket", bucket
        )
        return map_batches(
            buckets.sortWithinPartitions("bucket", "probe", "fingerprint"),
            self._link,
            "a long, b long",
        )
