"""Strict casts that accept exactly one format and return null for anything else.

Spark's built-in casts are more lenient (they accept "1d", "NaN" and "2001-7") and depend on ANSI mode and
the session time zone. These casts depend on neither.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Unix timestamps of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(text.rlike(rf"\A *{pattern} *\z"), text).try_cast(sql_type)


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def read_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring surrounding spaces."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def read_decimal(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent, ignoring surrounding spaces."""
    return finite_or_null(_cast_if_matches(text, DECIMAL_PATTERN, "double"))


def read_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format, ignoring surrounding spaces."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def read_as(text: Column, sql_type: str) -> Column:
    """Parse a string as a `bigint`, `double` or `date`."""
    return {"bigint": read_integer, "double": read_decimal, "date": read_date}[
        sql_type
    ](text)


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    valid_seconds = F.when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds
    )
    return F.date_from_unix_date(F.floor(valid_seconds / SECONDS_PER_DAY).cast("int"))


def epoch_time(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a `timestamp_ntz` in UTC, or null outside the years 1 to 9999."""
    time_of_day = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return epoch_to_date(epoch_seconds).cast("timestamp_ntz") + time_of_day
