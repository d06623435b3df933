"""Key/value reports as tab-separated text files.

A report is a DataFrame with ``section``, ``key`` and ``value``: detail rows
in section 0 and summary rows in sections 1, 2, ... Its order is
``(section, key)``, keys comparing as UTF-8 bytes. The written form is one
``key TAB value`` line per row, the key verbatim (trailing spaces kept, an
empty key gives a line starting with the tab), with no header, quoting or
escaping. Part files read in name order give the report order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.joins import broadcast_if_small
from linetally.operators.reports import is_marker
from linetally.sources.paths import refuse_overlap

REPORT_ORDER = ("section", "key")


def report_text(key: Column | str = "key", value: Column | str = "value") -> Column:
    """``key TAB value``; a NULL key or value fails the job instead of being dropped."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    text = F.concat(key, F.lit("\t"), value.cast("string"))
    return F.when(key.isNull() | value.isNull(), F.raise_error(F.lit("report rows may not be NULL"))).otherwise(text)


def write_report(
    report: DataFrame, path: str, single_file: bool = False, presorted: bool = False, inputs: Sequence[str] = ()
) -> None:
    """Write ``report`` to the folder ``path`` in report order, replacing earlier output.

    Refuses a path that overlaps any of ``inputs``, the paths the report was made from.

    The malformed-line marker is not a report line and is left out. The rows
    are range-partitioned by their order, so every part file holds a
    consecutive slice and the writing stays parallel. ``presorted`` says the
    report already is in that shape (``sorted_checkpoint``), so it is written
    partition by partition without sorting again. ``single_file`` gathers the
    sorted rows into one file and suits small reports only.
    """
    refuse_overlap(report.sparkSession, list(inputs), path)
    lines = report.where(~is_marker())
    ordered = (lines if presorted else lines.orderBy(*REPORT_ORDER)).select(report_text().alias("value"))
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report in report order: ``pos`` (1-based) and ``text``.

    Files are split at LF only, so a CR inside a key survives, and large ones are read in
    several blocks. Lines are numbered by file name, block and place in the block; the table of blocks
    is broadcast unless there are very many.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"),
    )
    blocks = lines.groupBy("file", "start").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "start", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return lines.join(broadcast_if_small(offsets, lines.rdd.getNumPartitions()), ["file", "start"]).select(
        (F.col("offset") + F.col("place") - F.col("first") + 1).cast("long").alias("pos"), "text"
    )
