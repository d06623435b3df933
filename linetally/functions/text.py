"""Whitespace tokens and byte lengths as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than the five delimiters
# space, tab, line feed, carriage return and form feed. Vertical tab, no-break
# space and other Unicode spaces are token characters.
TOKEN_REGEX = r"[^ \t\n\r\f]+"


def tokens(line: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``line``; never empty strings.

    A NULL line gives NULL, which ``explode`` turns into no rows.
    """
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_REGEX), 0)


def byte_length(text: Column | str) -> Column:
    """Length of ``text`` in UTF-8 bytes (``été`` is 5)."""
    return F.octet_length(_col(text))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
