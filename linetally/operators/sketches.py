"""Approximate aggregates with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size: 2^16 buckets, a relative standard error near 0.4%.
HLL_LG_K = 16


def approx_distinct(df: DataFrame, col: Column | str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row, ``estimate``: HyperLogLog estimate of the distinct non-NULL values.

    Each task keeps one fixed-size sketch and the sketches are merged, so the
    cost does not grow with the number of distinct values, and the same input
    gives the same estimate.
    """
    col = F.col(col) if isinstance(col, str) else col
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias("estimate"))


def frequent_items(counts: DataFrame, share: float, key: str = "key", value: str = "value") -> DataFrame:
    """Keys whose count is at least ``share`` of the total count, with ``estimate``.

    ``counts`` is a grouped count; the total is a scalar subquery over the
    same counts, so Spark reuses their shuffle instead of scanning twice.
    """
    total = counts.select(F.sum(value)).scalar()
    return counts.where(F.col(value) >= F.lit(share) * total).select(
        F.col(key).alias("key"), F.col(value).cast("double").alias("estimate")
    )
