"""Whitespace tokenization and token classes.

A token is a maximal run of characters other than space, tab, LF, CR and form feed.
Vertical tab, no-break space and zero-width space are ordinary token characters, so
``\\s`` (which also matches vertical tab) must not be used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five delimiter characters: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# \z, unlike $, does not match before a final line terminator.
# A reading is ASCII digits only; the signed form also takes one leading '-' or '+'.
DIGITS_PATTERN = r"\A[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"


def tokens(line: Column | str) -> Column:
    """The line's tokens in order, as an array; an empty or blank line gives []."""
    return F.regexp_extract_all(F.coalesce(F.col(line) if isinstance(line, str) else line, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def is_ascii_digits(token: Column | str) -> Column:
    """True when the token consists of ASCII 0-9 only ('007' yes, '٤٢' and '-5' no)."""
    col = F.col(token) if isinstance(token, str) else token
    return col.rlike(DIGITS_PATTERN)


def is_signed_digits(token: Column | str) -> Column:
    """ASCII digits after at most one leading sign."""
    col = F.col(token) if isinstance(token, str) else token
    return col.rlike(SIGNED_DIGITS_PATTERN)
