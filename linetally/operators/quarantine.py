"""Quarantine tables: the lines a strict job would fail on, each with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ("file_path", "byte_offset", "line", "reason")


def quarantine(lines: DataFrame, reason: Column) -> DataFrame:
    """Lines for which ``reason`` is not NULL, with that reason.

    ``reason`` is a CASE expression naming the first rule a line breaks.
    """
    return lines.select("file_path", "byte_offset", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
