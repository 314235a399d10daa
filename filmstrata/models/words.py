"""Tokenization of plot summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter overviews are treated as placeholders.
MIN_OVERVIEW_LENGTH = 20

# A token is a run of letters and digits, or a single Han character, as Han text is written without spaces.
_WORD = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&\P{IsHan}]+"


def has_min_overview_length() -> Column:
    """Return whether a film's overview is long enough to use as model input."""
    return F.length("overview") >= MIN_OVERVIEW_LENGTH


def tokenize_overview() -> Column:
    """Split the full overview into lower-case tokens. Upper-casing first also case-folds pairs such as 'ß' and 'SS'."""
    return F.regexp_extract_all(F.lower(F.upper("overview")), F.lit(_WORD), 0)
