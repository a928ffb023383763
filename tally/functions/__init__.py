"""Column expressions shared by the parsers and operators. All are built-in Spark expressions."""

from tally.functions.text import (
    TOKEN_PATTERN,
    is_ascii_digits,
    is_signed_digits,
    tokens,
)
from tally.functions.numbers import (
    is_decimal_or_nan,
    is_long_text,
    trim_blanks,
    utc_day,
)

__all__ = [
    "TOKEN_PATTERN",
    "is_ascii_digits",
    "is_signed_digits",
    "tokens",
    "is_decimal_or_nan",
    "is_long_text",
    "trim_blanks",
    "utc_day",
]
