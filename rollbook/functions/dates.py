"""Date and timestamp parsing, and calendar arithmetic in UTC.

All parsers return null for invalid input.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from rollbook.functions.numbers import DECIMAL_NUMBER
from rollbook.functions.text import matches

# Each date format is a regex with the named groups ``year``, ``month`` and ``day``.
DAY_FIRST = r"(?<day>\d{2})/(?<month>\d{2})/(?<year>\d{4})"
DAY_FIRST_UNPADDED = r"(?<day>\d{1,2})/(?<month>\d{1,2})/(?<year>\d{4})"
DAY_FIRST_DASHED = r"(?<day>\d{2})-(?<month>\d{2})-(?<year>\d{4})"
ISO_DATE = r"(?<year>\d{4})-(?<month>\d{2})-(?<day>\d{2})"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"

# Exclusive epoch millisecond bounds for years 1 to 9999, after truncating toward zero to seconds.
_BEFORE_YEAR_1 = -62_135_596_801_000
_AFTER_YEAR_9999 = 253_402_300_800_000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def read_date(text: Column, formats: Sequence[str] = (DAY_FIRST,)) -> Column:
    """Parse a string that fully matches one of the formats and is a valid calendar date."""

    def parse_format(pattern: str) -> Column:
        iso = regexp_replace(text, pattern, "${year}-${month}-${day}")
        return when(
            matches(text, pattern) & ~text.contains("0000"), iso.try_cast("date")
        )

    return coalesce(*(parse_format(pattern) for pattern in formats))


def read_instant(text: Column) -> Column:
    """Parse an ISO date with optional time and offset as a timestamp, defaulting to UTC."""
    with_offset = (
        when(matches(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN), text)
        .when(matches(text, _DATE_PATTERN + _TIME_PATTERN), concat(text, lit("Z")))
        .when(matches(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds in years 1 to 9999 as an exact decimal. Accepts ``1.7E+12``."""
    # Cast to double first: a decimal cast would compute the huge power of ten in '1E-999999999'.
    approx = text.try_cast("double")
    is_valid = (
        matches(text, DECIMAL_NUMBER)
        & (approx > _BEFORE_YEAR_1)
        & (approx < _AFTER_YEAR_9999)
    )
    decimal_text = when(F.abs(approx) < 1e-23, "0").otherwise(text)
    return when(is_valid, decimal_text.try_cast("decimal(38,23)"))


def read_epoch_date(text: Column) -> Column:
    """Parse epoch milliseconds as a UTC date, truncating toward zero to whole seconds first."""
    seconds = (parse_epoch_millis(text).cast("bigint") / 1000).cast("bigint")
    return date_from_unix_date(floor(seconds / 86_400).cast("int"))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing the timestamp."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, to_micros(width)), lit(to_micros(width))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_period(timestamp: Column | str, grain: str = "month") -> Column:
    """Return the start date of the UTC ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return utc_day(timestamp) if grain == "day" else trunc(utc_day(timestamp), grain)


def utc_month_label(timestamp: Column | str) -> Column:
    """Format the UTC month of a timestamp as ``YYYY-MM``."""
    return substring_index(utc_day(timestamp).cast("string"), "-", 2)


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""

    def month_day(date: Column) -> Column:
        return month(date) * 100 + dayofmonth(date)

    return (
        year(as_of)
        - year(birth_date)
        - (month_day(as_of) < month_day(birth_date)).cast("int")
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(timedelta(hours=1))
