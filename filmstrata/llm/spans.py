"""Utilities for word spans in UTF-8 text. Words are delimited by ASCII whitespace, as in `bytes.split`."""

from collections.abc import Iterable

import numpy as np

# A half-open range [start, end) of zero-based word indices.
Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: int, end: int>>"

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text + b" ", np.uint8))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def as_spans(structs: list[dict] | None) -> list[Span]:
    """Convert a `SPANS_TYPE` value to a list of spans, treating null as empty."""
    return [(struct["start"], struct["end"]) for struct in structs or ()]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans, and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def count_covered(spans: Iterable[Span]) -> int:
    """Count the words covered by the spans, which must already be merged."""
    return sum(end - start for start, end in spans)


def remove_spans(text: bytes, word_starts: np.ndarray, spans: Iterable[Span]) -> bytes:
    """Remove already merged spans and their trailing whitespace from a text, preserving the rest."""
    parts, offset = [], 0
    for start, end in spans:
        parts.append(text[offset : word_starts[start]])
        if end == len(word_starts):
            return b"".join(parts).rstrip()
        offset = word_starts[end]
    return b"".join(parts) + text[offset:]


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the lengths of consecutive groups."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
