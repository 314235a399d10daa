"""Byte-pair merges with seeded dropout (Provilkov, Emelianenko and Voita, "BPE-Dropout", 2020).

A text starts as one symbol per character. The agenda is a priority queue of adjacent pairs that form a vocabulary
piece, ordered by piece rank and then by position. A keyed hash decides whether each popped candidate is dropped.
Otherwise the pair is merged, and the new symbol's left and right pairs are enqueued.

Text is split into runs that no piece can span, usually words, each with its own agenda. Short runs are
vectorized as columns of a matrix. That would be quadratic for long runs, which use a heap with identical results.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from filmstrata.llm.hashing import GOLDEN_GAMMA, mix64
from filmstrata.llm.vocabulary import Vocabulary

# Bucket boundaries for run lengths. Runs in the same bucket are batched into one matrix.
MATRIX_HEIGHTS = (1, 4, 8, 12, 20, 64)

# An agenda entry bit-packs (piece rank, offset in run, piece id) and sorts in that order.
_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_NO_ENTRY = 2**63 - 1


def _pack_pair(left, right):
    return left << _FIELD_BITS | right


class MergeTable:
    """Lookup table from each mergeable pair of vocabulary pieces to its agenda entry."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {
            piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces) if piece
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(vocabulary.scores), reverse=True))
        }
        self.widths = np.array([len(piece) or 1 for piece in vocabulary.pieces])
        self.entry_of = {
            _pack_pair(ids[piece[:split]], ids[piece[split:]]): ranks[
                vocabulary.scores[piece_id]
            ]
            << 2 * _FIELD_BITS
            | piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(self.entry_of), dtype=np.int64)
        self._entries = np.array([*self.entry_of.values(), _NO_ENTRY])
        bigrams = {
            _pack_pair(ids[a], ids[b])
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        self._inner_pairs = pd.Index(list(bigrams), dtype=np.int64)

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the agenda entry for each pair, with the offset field set to 0."""
        return self._entries.take(self._pairs.get_indexer(_pack_pair(left, right)))

    def run_starts(self, char_ids: np.ndarray) -> np.ndarray:
        """Return the start index of each run, splitting at character bigrams that occur in no piece."""
        is_boundary = (
            self._inner_pairs.get_indexer(_pack_pair(char_ids[:-1], char_ids[1:])) < 0
        )
        return np.flatnonzero(np.append(True, is_boundary))


class Segmentation:
    """Applies BPE merges in place. The last symbol must be a sentinel that never merges.

    `symbols` stores each symbol's id at its first and last character positions, and `is_start` flags the first.
    `keys` holds one hash per character, which determines dropout for the candidates starting there.
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.symbols = symbols
        self.is_start = np.ones(len(symbols), bool)
        self._table = table
        self._keys = keys
        self._threshold = int(dropout * 2**32)
        initial_entries = table.entries(symbols, np.roll(symbols, -1))
        starts = table.run_starts(symbols)
        lengths = np.diff(starts, append=len(symbols))
        for prev_height, height in pairwise(MATRIX_HEIGHTS):
            runs = np.flatnonzero((lengths > prev_height) & (lengths <= height))
            offsets = np.minimum(np.arange(height)[:, None], lengths[runs] - 1)
            self._merge_side_by_side(
                initial_entries.take(starts[runs] + offsets) | offsets << _FIELD_BITS,
                starts[runs],
            )
        for run in np.flatnonzero(lengths > MATRIX_HEIGHTS[-1]):
            self._merge_by_heap(int(starts[run]), int(starts[run] + lengths[run]))

    def _is_taken(self, position, left, piece):
        candidate = np.uint64(_pack_pair(left, piece))
        return (
            mix64(self._keys[position] ^ candidate * GOLDEN_GAMMA) >> 32
            >= self._threshold
        )

    def _merge_side_by_side(self, agenda: np.ndarray, starts: np.ndarray) -> None:
        """Merge a batch of runs, popping one candidate per agenda column each step. The last row is always empty."""
        symbols = self.symbols
        widths = self._table.widths
        cells = agenda.ravel()
        n_columns = len(starts)
        while len(runs := np.flatnonzero((best := agenda.min(axis=0)) != _NO_ENTRY)):
            best = best.take(runs)
            offset, piece = best >> _FIELD_BITS & _FIELD_MASK, best & _FIELD_MASK
            position = starts.take(runs) + offset
            cells[offset * n_columns + runs] = _NO_ENTRY
            left = symbols.take(position)
            accepted = np.flatnonzero(self._is_taken(position, left, piece))
            runs, offset, piece, position, left = (
                a.take(accepted) for a in (runs, offset, piece, position, left)
            )

            left_width = widths.take(left)
            end = position + widths.take(piece)
            cells[(offset + left_width) * n_columns + runs] = _NO_ENTRY
            self.is_start[position + left_width] = False
            symbols[position] = symbols[end - 1] = piece

            prev_symbol = symbols.take(position - 1)
            prev_offset = np.maximum(offset - widths.take(prev_symbol), -1) % len(
                agenda
            )
            cells[prev_offset * n_columns + runs] = (
                self._table.entries(prev_symbol, piece) | prev_offset << _FIELD_BITS
            )
            cells[offset * n_columns + runs] = (
                self._table.entries(piece, symbols.take(end)) | offset << _FIELD_BITS
            )

    @np.errstate(over="ignore")
    def _merge_by_heap(self, start: int, end: int) -> None:
        symbols = self.symbols
        widths = self._table.widths
        agenda = []

        def push_candidate(position: int) -> None:
            left = symbols.item(position)
            right = symbols.item(position + widths.item(left))
            if (entry := self._table.entry_of.get(_pack_pair(left, right))) is not None:
                heapq.heappush(
                    agenda,
                    (entry >> _FIELD_BITS, position, left, right, entry & _FIELD_MASK),
                )

        for position in range(start, end):
            push_candidate(position)
        while agenda:
            _, position, left, right, piece = heapq.heappop(agenda)
            right_start = position + widths.item(left)
            is_current = self.is_start[position] and (
                symbols.item(position),
                symbols.item(right_start),
            ) == (left, right)
            if is_current and self._is_taken(position, left, piece):
                self.is_start[right_start] = False
                symbols[position] = symbols[position + widths.item(piece) - 1] = piece
                push_candidate(position)
                if position > start:
                    push_candidate(position - widths.item(symbols.item(position - 1)))
