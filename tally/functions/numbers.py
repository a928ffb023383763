"""Strict text-to-number checks and time helpers.

Spark's casts are lenient (they trim whitespace, and some accept '12.0' for an integer
in non-ANSI mode), so each field is first matched against an exact pattern and only
then cast with ``try_cast``, which gives null on 64-bit overflow instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A plain decimal: digits with an optional fraction, or a bare fraction; optional sign.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NAN_TEXT = "NaN"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str, chars: str = " \t") -> Column:
    """Strip the given characters (by default spaces and tabs) from both ends."""
    return F.trim(_col(c), F.lit(chars))


def is_long_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer that fits in 64 bits."""
    col = _col(c)
    return col.rlike(INTEGER_PATTERN) & col.try_cast("long").isNotNull()


def is_decimal_or_nan(c: Column | str) -> Column:
    """True when the text is a plain decimal number or exactly 'NaN'."""
    col = _col(c)
    return col.rlike(DECIMAL_PATTERN) | (col == F.lit(NAN_TEXT))


def utc_hour(ts: Column | str) -> Column:
    """The start of a timestamp's UTC hour, whatever the session time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)).cast("long"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
