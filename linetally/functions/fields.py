"""Comma-separated fields addressed by position.

The rule is the one of a plain comma split that drops trailing empty fields:
``"1990,5,,"`` has the two fields ``1990`` and ``5``, ``"1990,,x"`` has three,
an empty line has one empty field and a line of only commas has none. There is
no quoting, trimming or header handling. With ``keep_trailing=True`` every
comma separates two fields, so ``"1,Title,"`` has an empty third field.

Fields are cut out with ``substring_index`` instead of splitting the whole
line into an array, so a long review text after the id costs one scan to the
first comma and no allocation per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","

# An integer is an optional ASCII sign followed by ASCII digits, nothing else.
INT32_TEXT_REGEX = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _kept(line: Column, keep_trailing: bool = False) -> Column:
    """The line without its trailing separators, i.e. without trailing empty fields."""
    return line if keep_trailing else F.rtrim(line, F.lit(SEPARATOR))


def has_fields(line: Column | str, n: int, keep_trailing: bool = False) -> Column:
    """True when ``line`` has at least ``n`` fields under the split rule."""
    line = _col(line)
    if n <= 0:
        return line.isNotNull()
    if keep_trailing and n == 1:
        return line.isNotNull()
    kept = _kept(line, keep_trailing)
    if n == 1:
        return (line == "") | (kept != "")
    # At least n - 1 separators remain once trailing ones are gone.
    return F.octet_length(F.substring_index(kept, SEPARATOR, n - 1)) < F.octet_length(kept)


def field_count(line: Column | str, keep_trailing: bool = False) -> Column:
    """Number of fields of ``line`` under the split rule."""
    line = _col(line)
    kept = _kept(line, keep_trailing)
    separators = F.octet_length(kept) - F.octet_length(F.replace(kept, F.lit(SEPARATOR), F.lit("")))
    if keep_trailing:
        return separators + 1
    return F.when(line == "", F.lit(1)).when(kept == "", F.lit(0)).otherwise(separators + 1)


def field(line: Column | str, i: int, keep_trailing: bool = False) -> Column:
    """Field ``i`` (0-based) of ``line``; meaningful only where ``has_fields(line, i + 1)``."""
    kept = _kept(_col(line), keep_trailing)
    head = F.substring_index(kept, SEPARATOR, i + 1)
    return head if i == 0 else F.substring_index(head, SEPARATOR, -1)


def split_fields(line: Column | str, keep_trailing: bool = False) -> Column:
    """All fields of ``line`` as an array, following the split rule."""
    line = _col(line)
    if keep_trailing:
        return F.split(line, SEPARATOR, -1)
    kept = _kept(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, SEPARATOR, -1))
    )


def is_int32_text(text: Column | str) -> Column:
    """True when ``text`` is an optional ASCII sign and digits within the signed 32-bit range."""
    text = _col(text)
    return F.coalesce(text.rlike(INT32_TEXT_REGEX) & text.try_cast("int").isNotNull(), F.lit(False))


def int32_or_null(text: Column | str) -> Column:
    """``text`` as a 32-bit integer, or NULL when it is not a valid integer text.

    ``+7`` is 7 and ``-0042`` is -42; `` 5``, ``5.0``, ``NA``, non-ASCII digits and
    values beyond 32 bits are NULL.
    """
    text = _col(text)
    return F.when(text.rlike(INT32_TEXT_REGEX), text.try_cast("int"))
