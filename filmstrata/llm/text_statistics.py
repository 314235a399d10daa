"""Language-independent text statistics for distinguishing prose from low-quality text."""

import sys
import unicodedata
from collections import Counter
from functools import cache
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from filmstrata.llm.columns import utf8
from filmstrata.llm.tasks import make_row_udf

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_CLASS_BY_CATEGORY = {"L": _LOWER, "M": _LOWER, "N": _DIGIT}

# Distinct words are counted per segment of this size, since their ratio over a whole text falls as it gets longer.
_SEGMENT_WORDS = 200

# Standard sentence punctuation. All other punctuation is classified as symbols.
_SENTENCE_PUNCTUATION = ".,;:?'\"()-‘’“”„«»–—…¿、。，"


class TextStatistics(NamedTuple):
    """Quality features of a text. Words are split on whitespace, and blank lines are ignored."""

    words: float
    mean_word_length: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    words_per_line: float
    repeated_line_share: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _UPPER
    if character in _SENTENCE_PUNCTUATION:
        return _PUNCTUATION
    return _CLASS_BY_CATEGORY.get(unicodedata.category(character)[0], _SYMBOL)


@cache
def _character_classes() -> np.ndarray:
    return np.fromiter(
        (
            _classify_character(chr(code_point))
            for code_point in range(sys.maxunicode + 1)
        ),
        np.uint8,
    )


def _compute_statistics(encoded: bytes) -> TextStatistics:
    text = encoded.decode(errors="replace")
    class_counts = np.bincount(
        _character_classes().take(np.frombuffer(text.encode("utf-32-le"), "<u4")),
        minlength=6,
    )
    lower, upper, digits, spaces, punctuation, symbols = class_counts.tolist()
    words = text.split()
    lines = list(filter(None, map(str.strip, text.splitlines())))
    frequencies = Counter(words)
    segments = (
        words[start : start + _SEGMENT_WORDS]
        for start in range(0, len(words), _SEGMENT_WORDS)
    )
    non_space_count, word_count, line_count = (
        max(count, 1) for count in (len(text) - spaces, len(words), len(lines))
    )
    return TextStatistics(
        words=len(words),
        mean_word_length=(len(text) - spaces) / word_count,
        short_word_share=sum(
            count for word, count in frequencies.items() if len(word) <= 3
        )
        / word_count,
        distinct_word_share=sum(map(len, map(set, segments))) / word_count,
        top_word_share=(max(frequencies.values(), default=1) - 1) / word_count,
        doubled_word_share=sum(map(eq, words, words[1:])) / word_count,
        words_per_line=len(words) / line_count,
        repeated_line_share=(len(lines) - len(set(lines))) / line_count,
        letter_share=(lower + upper) / non_space_count,
        upper_case_share=upper / non_space_count,
        digit_share=digits / non_space_count,
        punctuation_share=punctuation / non_space_count,
        symbol_share=symbols / non_space_count,
    )


def text_statistics(text: Column | str) -> Column:
    """Compute `TextStatistics` over the full text, as a struct of doubles. All fields are 0 for null or empty text."""
    return make_row_udf(
        _compute_statistics,
        ", ".join(f"{name} double" for name in TextStatistics._fields),
    )(utf8(text))
