"""An FM-index over one shard of word sequences, with matching statistics computed by backward search.

The index is from Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and
the search from Ohlebusch et al., "Computing Matching Statistics and Maximal Exact Matches on
Compressed Full-Text Indexes" (2010). All methods are vectorised to run many searches at once.
"""

from typing import NamedTuple

import numpy as np

_SEPARATOR = 0
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before_word = np.cumsum(popcounts) - popcounts

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position (its rank)."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones_before_word.take(word_indices) + rank_in_word


class _WaveletLevel(NamedTuple):
    """The concatenated nodes of one wavelet tree level. Each bit routes a symbol to the left or right child."""

    shift: int
    bits: BitVector
    child_offsets: np.ndarray

    def descend(
        self, symbols: np.ndarray, positions: np.ndarray, ones_before: np.ndarray
    ) -> np.ndarray:
        child = symbols >> self.shift
        zeros_before = positions - ones_before
        return (
            self.child_offsets.take(child)
            + zeros_before
            + (child & 1) * (ones_before - zeros_before)
        )


class WaveletTree:
    """A balanced wavelet tree that stores each symbol using the minimum bit width for the alphabet."""

    def __init__(self, symbols: np.ndarray):
        depth = int(symbols.max()).bit_length()
        counts = np.bincount(symbols, minlength=1 << depth)
        offsets = np.cumsum(counts) - counts
        positions = np.arange(len(symbols), dtype=np.int32)
        symbols = symbols.astype(np.int32)
        self._levels = []
        for shift in reversed(range(depth)):
            branch_bits = (symbols >> shift) & 1
            bits = BitVector(branch_bits)
            node_starts = offsets[:: 2 << shift]
            ranks = bits.ones_before(node_starts)
            level = _WaveletLevel(
                shift,
                bits,
                offsets[:: 1 << shift]
                - np.column_stack((node_starts - ranks, ranks)).ravel(),
            )
            self._levels.append(level)
            reordered = np.empty_like(symbols)
            reordered[
                level.descend(
                    symbols,
                    positions,
                    np.cumsum(branch_bits, dtype=np.int32) - branch_bits,
                )
            ] = symbols
            symbols = reordered

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus equal symbols before each position."""
        for level in self._levels:
            positions = level.descend(
                symbols, positions, level.bits.ones_before(positions)
            )
        return positions


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the longest common prefix (LCP) array.

    The text must end in a separator. Each separator is treated as unique, so matches never span one.
    """
    is_separator = text == _SEPARATOR
    rank = np.where(is_separator, np.cumsum(is_separator), text + is_separator.sum())
    ranks, n_distinct = [], 0
    while n_distinct < len(text):
        rank_pairs = (rank << 32) | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank.astype(np.int32))
        suffix_array = np.argsort(rank_pairs)
        rank[suffix_array] = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=0) != 0
        )
        n_distinct = rank[suffix_array[-1]]
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) * (1 << level)
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value. Both endpoints must hold the minimum and map to 0."""
    nearest = np.arange(-1, len(values) - 1)
    nearest[[0, -1]] = 0
    pending = np.arange(1, len(values) - 1)
    while len(pending):
        pending = pending[values.take(nearest.take(pending)) >= values.take(pending)]
        nearest[pending] = nearest.take(nearest.take(pending))
    return nearest


class FMIndex:
    """An FM-index over non-empty sequences of positive symbols, passed as a concatenated array and their lengths.

    It stores neither the text nor the suffix array, only the Burrows-Wheeler transform in a wavelet
    tree and the LCP intervals used to shorten a match that cannot be extended.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        text = np.insert(symbols.astype(np.int64), np.cumsum(lengths), _SEPARATOR)
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = np.pad(lcp, 1, constant_values=-1).astype(
            np.min_scalar_type(-lengths.max() - 1)
        )
        next_smaller = self._size - _previous_smaller(self._shared[::-1].copy())[::-1]
        self._enclosing = np.stack(
            (_previous_smaller(self._shared), next_smaller)
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that is indexed at least `min_count` times.

        Sequences are scanned right to left. Each step prepends one symbol to the match; if too few suffixes
        would remain, the match first falls back to its parent LCP interval. Query symbols must not
        exceed the largest indexed symbol.
        """
        statistics = np.zeros(len(symbols), np.int64)
        positions = np.cumsum(lengths) - 1
        starts = positions - lengths + 1
        match_lengths = np.zeros(len(lengths), np.int64)
        intervals = np.stack((match_lengths, match_lengths + self._size))
        while len(positions):
            next_intervals = self._transform.sorted_positions(
                symbols[positions], intervals
            )
            can_extend = next_intervals[1] - next_intervals[0] >= min_count
            should_advance = can_extend | (match_lengths == 0)
            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(
                can_extend, next_intervals, self._enclosing.take(boundary, axis=1)
            )
            match_lengths = np.where(
                can_extend, match_lengths + 1, np.maximum(self._shared[boundary], 0)
            )
            statistics[positions] = match_lengths
            positions = positions - should_advance
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)
        return statistics
