"""Grouped and global aggregates over named columns.

Grouped aggregates return ``key`` and ``value`` and run as partial and final
hash aggregates, so a hot key costs one row per map task in the shuffle.
Global aggregates return one row, also on empty input, and need no keyed
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, key: Column | str, name: str = "value") -> DataFrame:
    """Rows per key, as ``key`` and ``name``; NULL keys are left out."""
    key = _col(key)
    return df.where(key.isNotNull()).groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias(name))


def min_by_key(df: DataFrame, key: Column | str, col: Column | str, name: str = "value") -> DataFrame:
    """Least non-NULL ``col`` per key."""
    key, col = _col(key), _col(col)
    return (
        df.where(key.isNotNull() & col.isNotNull())
        .groupBy(key.alias("key"))
        .agg(F.min(col).alias(name))
    )


def total(col: Column | str) -> Column:
    """Sum of ``col`` as an aggregate expression; 0 on empty input."""
    return F.coalesce(F.sum(_col(col)), F.lit(0)).cast("long")


def grand_total(df: DataFrame, col: Column | str, name: str = "value") -> DataFrame:
    """One row: the sum of ``col``, 0 on empty input."""
    return df.agg(total(col).alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "value") -> DataFrame:
    """One row: the number of rows meeting ``predicate``; 0 if none."""
    return df.agg(F.count_if(predicate).cast("long").alias(name))


def distinct_key_count(df: DataFrame, key: Column | str, name: str = "value") -> DataFrame:
    """One row: exact number of distinct non-NULL keys."""
    return df.agg(F.count_distinct(_col(key)).cast("long").alias(name))


def divided_total(df: DataFrame, col: Column | str, divisor: int = 2, name: str = "value") -> DataFrame:
    """One row: the sum of ``col`` divided by ``divisor``, rounded down; 0 on empty input."""
    return df.agg(divided(total(col), divisor).alias(name))


def divided(amount: Column, divisor: int) -> Column:
    """Integer division of a non-negative ``amount``, rounded down."""
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    return F.call_function("div", amount.cast("long"), F.lit(divisor).cast("long"))


def last_matching(key: Column | str, value: Column | str, term: str) -> Column:
    """Aggregate: ``value`` of the byte-greatest key containing ``term``; 0 if none."""
    key, value = _col(key), _col(value)
    return F.coalesce(F.max_by(value, F.when(key.contains(term), key)), F.lit(0)).cast("long")


def last_matching_value(report: DataFrame, term: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row: the value of the byte-greatest key containing ``term``; 0 if none."""
    return report.agg(last_matching(key, value, term).alias("value"))
