"""Row-level operators: tokens, fields, typed values, filters and tags.

Each takes a DataFrame and returns a lazy DataFrame; none shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import byte_length, field, has_fields, int32_or_null, tokens


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(
    df: DataFrame,
    col: str = "line",
    keep: Sequence[str] = ("file_path", "byte_offset"),
    with_position: bool = True,
    token_col: str = "token",
) -> DataFrame:
    """One row per whitespace token of ``col``, with the ``keep`` columns.

    With ``with_position`` a 1-based ``token_no`` gives the token's place in
    its line. Blank lines and NULLs give no rows.
    """
    if with_position:
        exploded = F.posexplode(tokens(col)).alias("_pos", token_col)
        return df.select(*keep, exploded).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("token_no"), token_col
        )
    return df.select(*keep, F.explode(tokens(col)).alias(token_col))


def extract_fields(
    df: DataFrame,
    positions: Mapping[str, int],
    min_fields: int | None = None,
    col: str = "line",
    keep: Sequence[str] = ("file_path", "byte_offset"),
    keep_trailing: bool = False,
) -> DataFrame:
    """Named columns cut from the comma fields of ``col`` by position.

    Lines with fewer than ``min_fields`` fields (default: one more than the
    highest position) are left out; ``quarantine`` lists them. By default
    trailing empty fields do not count, so ``1,Title,`` has two fields; with
    ``keep_trailing`` it has three and its last field is empty.
    """
    need = max(positions.values()) + 1 if min_fields is None else min_fields
    line = F.col(col)
    return df.where(has_fields(line, need, keep_trailing)).select(
        *keep, *[field(line, i, keep_trailing).alias(name) for name, i in positions.items()]
    )


def require_int(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """``col`` typed as a 32-bit integer; text that is not a valid integer becomes NULL."""
    return df.withColumn(name or col, int32_or_null(col))


def filter_min_bytes(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose ``col`` has at least ``n`` UTF-8 bytes."""
    return df.where(byte_length(col) >= n)


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(col) == F.lit(value))


def contains_all(text: Column | str, terms: Sequence[str]) -> Column:
    """True when ``text`` contains every term as a case-sensitive substring."""
    text = _col(text)
    cond = F.lit(True)
    for term in terms:
        cond = cond & text.contains(term)
    return cond


def filter_contains(df: DataFrame, conditions: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows meeting every ``(column, substring)`` condition."""
    cond = F.lit(True)
    for col, term in conditions:
        cond = cond & F.col(col).contains(term)
    return df.where(cond)


def filter_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is the empty string; NULL is not empty."""
    return df.where(F.col(col) == "")


def composite_key(df: DataFrame, cols: Sequence[str], sep: str = " : ", name: str = "key") -> DataFrame:
    """Adds ``name``: the ``cols`` joined by ``sep``, each part verbatim."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c))
    return df.withColumn(name, F.concat(*parts))


def tag_rows(
    df: DataFrame,
    rules: Sequence[tuple[Column, Column]],
    keep: Sequence[str] = ("file_path", "byte_offset"),
    name: str = "tag",
) -> DataFrame:
    """Applies independent ``(predicate, key)`` rules in one pass.

    A row gives one output row per rule it meets, so several questions are
    answered from a single scan and a single shuffle of their keys.
    """
    candidates = F.array(*[F.when(pred, key) for pred, key in rules])
    return df.select(*keep, F.explode(candidates).alias(name)).where(F.col(name).isNotNull())


def exclude_contains_all(df: DataFrame, col: str, terms: Sequence[str]) -> DataFrame:
    """Drops a row only if ``col`` contains every one of ``terms``."""
    return df.where(~contains_all(col, terms))
