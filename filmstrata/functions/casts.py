"""Safe casts that return null instead of raising on invalid or out-of-range values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept forms such as '2019-1-5', '2019' and '1.5f', so validate the format first.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_flag(text: Column) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0 as a boolean, ignoring case and surrounding whitespace."""
    return text.try_cast("boolean")


def to_int(number: Column) -> Column:
    """Cast a number to a 32-bit integer."""
    return number.try_cast("int")


def to_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts a trailing '.0', which many tools write for integer columns containing nulls."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def to_score(text: Column) -> Column:
    """Parse a decimal string as a finite 32-bit float."""
    score = text.try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(score), score)


def normalise_text(text: Column) -> Column:
    """Lowercase text and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def positive_or_null(col_name: str) -> Column:
    """Cast a column to double, nulling values that are not finite and positive. The catalogue uses 0 for 'unknown'."""
    value = F.col(col_name).cast("double")
    return F.when((value > 0) & is_finite(value), value)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, to reduce shuffle size when only equality matters."""
    return F.unhex(F.sha2(text, 256))
