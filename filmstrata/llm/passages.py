"""Content-defined chunking of texts into overlapping passages, so identical word windows get the same anchor.

A window's anchor is the lowest hash among its word n-grams, known as its minimizer (Roberts et al., 2004).
Consecutive windows usually share an anchor, and those that do are grouped into a passage.
"""

import numpy as np

from filmstrata.llm.hashing import RangeHashes, hash_words
from filmstrata.llm.spans import positions_within

_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits. Ties go to the first."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def split_passages(
    texts: list[bytes], window: int, anchor_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into passages and return each passage's text index, anchor, content digest, start and end.

    Every window falls in exactly one passage, and every passage is shorter than twice the window size.
    `recurs` flags passages that contain their anchor more than once and so may have internal duplicates.
    """
    word_hashes = [hash_words(text.split()) for text in texts]
    lengths = np.array([len(hashes) for hashes in word_hashes])
    range_hashes = RangeHashes(np.concatenate(word_hashes))
    ngram_starts = np.arange(lengths.sum() - anchor_words + 1)
    ngrams_per_window = window - anchor_words + 1

    window_counts = np.maximum(lengths - window + 1, 0)
    text_index = np.repeat(np.arange(len(texts)), window_counts)
    start = positions_within(window_counts)
    offset = (np.cumsum(lengths) - lengths)[text_index]
    ngram_hashes = range_hashes.between(ngram_starts, ngram_starts + anchor_words)
    minimizer_index = _sliding_argmin(ngram_hashes, ngrams_per_window)[offset + start]
    anchor = ngram_hashes[minimizer_index]

    boundaries = np.flatnonzero((start == 0) | (anchor != np.roll(anchor, 1)))
    first_window = np.flatnonzero(
        positions_within(np.diff(boundaries, append=len(anchor))) % ngrams_per_window
        == 0
    )
    last_window = first_window + np.diff(first_window, append=len(anchor)) - 1
    start, end, offset = (
        start[first_window],
        start[last_window] + window,
        offset[first_window],
    )
    return text_index[first_window], {
        "anchor": anchor[first_window].view(np.int64),
        "digest": range_hashes.between(offset + start, offset + end).view(np.int64),
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
        "recurs": minimizer_index[first_window] != minimizer_index[last_window],
    }
