"""64-bit hash functions over NumPy arrays. All arithmetic is modulo 2**64."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Hash each word to a uint64 with XXH3."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


class RangeHashes:
    """Constant-time polynomial hashes for arbitrary ranges of a sequence of well-mixed uint64 values."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range [start, end). The result depends on the values in the range, not on its offset."""
        inverse = np.uint64(pow(int(self._powers[-1]), -1, 2**64))
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse
        )
