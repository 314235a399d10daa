"""Date and time expressions. Timestamp helpers use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_name(date: Column) -> Column:
    """Return the full English month name for a date."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date))


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - F.pmod(year, F.lit(10))


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(instant)
    return ((micros - F.pmod(micros, F.lit(period_micros))) / period_micros).cast(
        "bigint"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(period_number(instant, HOUR_MICROS) * HOUR_MICROS)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY_MICROS).cast("int"))


def utc_week_start(instant: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing a timestamp."""
    return F.date_sub(F.next_day(utc_date(instant), "Mon"), 7)
