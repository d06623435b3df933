"""Reports: key-ordered detail rows followed by labelled summary rows.

A report is a DataFrame of ``section``, ``key`` and ``value``. Details sit in
section 0 and summary rows (footers) in sections 1, 2, ... in their fixed
order, so ``(section, key)`` is the report order even when a footer repeats a
detail key. Keys compare as UTF-8 bytes, Spark's default string order.

A report built from lines that may be malformed also carries one marker row
in ``MALFORMED_SECTION``: NULL key, value the number of malformed lines. It is
counted in the same aggregation as the report itself, so a strict job learns
whether it must fail without a second pass over its input. The marker sorts
after every other row and never reaches the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.joins import broadcast_if_small
from linetally.session import checkpoint_dir

REPORT_COLUMNS = ("section", "key", "value")

# Section of the malformed-line marker; it sorts after every footer.
MALFORMED_SECTION = 1_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def details(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Grouped rows as section 0 of a report; a NULL key becomes the malformed marker."""
    k = F.col(key)
    return df.select(
        F.when(k.isNull(), F.lit(MALFORMED_SECTION)).otherwise(F.lit(0)).alias("section"),
        k.alias("key"),
        F.col(value).cast("long").alias("value"),
    )


def footer(label: str, one_row: DataFrame, value: str = "value") -> DataFrame:
    """A one-row aggregate as a labelled summary row (its section is set by ``append_summary``)."""
    return one_row.select(F.lit(label).alias("key"), F.col(value).cast("long").alias("value"))


def append_summary(detail_rows: DataFrame | None, footers: Sequence[DataFrame]) -> DataFrame:
    """Details, then the footers in the given order, duplicates kept."""
    parts: list[DataFrame] = [] if detail_rows is None else [detail_rows.select(*REPORT_COLUMNS)]
    for i, row in enumerate(footers, start=1):
        parts.append(row.select(F.lit(i).alias("section"), "key", "value"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def summary_rows(one_row: DataFrame, labelled: Sequence[tuple[str, str]], malformed: str | None = None) -> DataFrame:
    """Footer rows from columns of one aggregate row, plus the marker from ``malformed``.

    ``labelled`` pairs each footer label with the column holding its value,
    in report order. All rows come from the same row, so one aggregation
    answers every footer and the malformed count.
    """
    rows = [
        F.struct(F.lit(i).alias("section"), F.lit(label).alias("key"), F.col(col).cast("long").alias("value"))
        for i, (label, col) in enumerate(labelled, start=1)
    ]
    if malformed is not None:
        rows.append(
            F.struct(
                F.lit(MALFORMED_SECTION).alias("section"),
                F.lit(None).cast("string").alias("key"),
                F.col(malformed).cast("long").alias("value"),
            )
        )
    return one_row.select(F.inline(F.array(*rows)))


def is_marker(section: Column | str = "section") -> Column:
    section = F.col(section) if isinstance(section, str) else section
    return section == MALFORMED_SECTION


def malformed_count(report: DataFrame) -> int:
    """The malformed lines counted in a materialized ``report``; 0 if it has no marker.

    One aggregate row comes back to the driver.
    """
    return int(report.where(is_marker()).agg(F.sum("value")).first()[0] or 0)


def sorted_checkpoint(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, tagged with ``_row_id`` and checkpointed.

    Each partition of the result is a consecutive slice of the order, and the
    partitions follow each other in it.
    """
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)


def _positions(tagged: DataFrame, columns: Sequence[str], pos: str) -> DataFrame:
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    offsets = broadcast_if_small(offsets, tagged.rdd.getNumPartitions())
    numbered = tagged.withColumn("_part", part).join(offsets, "_part")
    return numbered.select((F.col("_offset") + local + 1).cast("long").alias(pos), *columns)


def number_rows(df: DataFrame, order: Sequence[str], pos: str = "pos") -> DataFrame:
    """Adds the 1-based position of each row in ``order``, without one big partition.

    The rows are range-partitioned and sorted, tagged with their partition and
    place in it, and checkpointed to the shared folder so both uses below see
    the same partitioning. Per-partition counts give the offsets: one row per
    partition, a number the driver knows without running a job, so they are
    broadcast unless there are very many partitions.
    """
    return _positions(sorted_checkpoint(df, order), df.columns, pos)


def numbered_report(report: DataFrame, strict: bool = False) -> DataFrame:
    """``pos``, ``key``, ``value`` of a report, ``pos`` being the written line number.

    The report is computed once, into the checkpoint that numbering needs.
    A strict report has no rows when its marker counts malformed lines: the job
    has failed. That count is read from the checkpoint, not the input, and a
    failed report is an empty relation that runs nothing more.
    """
    tagged = sorted_checkpoint(report, ["section", "key"])
    rows = _positions(tagged, report.columns, "pos").where(~is_marker())
    if strict and malformed_count(tagged):
        rows = rows.where(F.lit(False))
    return rows.select("pos", "key", "value")


def footer_only_report(report: DataFrame, strict: bool = False) -> DataFrame:
    """``numbered_report`` for a report without details, where ``pos`` is the section.

    A strict report goes through the checkpoint so that the malformed check
    does not compute the report a second time.
    """
    if strict:
        return numbered_report(report, strict=True)
    return report.where(~is_marker()).select(F.col("section").cast("long").alias("pos"), "key", "value")


def order_by_key(report: DataFrame) -> DataFrame:
    """Any ``key``/``value`` table as a numbered report ordered by the key's bytes."""
    return numbered_report(details(report))
