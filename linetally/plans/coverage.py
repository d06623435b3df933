"""Which bytes of the landed files no line covers, so that lost lines can be landed again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.sources.landed import TABLES, read_landed, visible_file

FILE = ("table", "file_path")

# Bytes of a file that one task looks at in order, so that a very long file is split over tasks.
STRETCH_BYTES = 64 << 20


def uncovered_ranges(landed: DataFrame) -> DataFrame:
    """The longest unbroken runs of uncovered bytes of each file, with the lost lines in them.

    ``landed`` has landed rows with the name of their ``table``. A line covers its
    UTF-8 bytes and its LF. A file ends with its last covered byte; lost lines
    after it get a row of their own, whose ``range_end`` is NULL. Complete files
    give no row.

    A run begins where all earlier lines have ended. That end is worked out within
    stretches of a file first; the ends of whole stretches, a row for each, are
    then joined to the few rows that nothing in their own stretch reaches.
    """
    rows = landed.where(visible_file()).groupBy(*FILE, "byte_offset").agg(F.max(F.octet_length("line")).alias("bytes"))
    placed = rows.select(
        *FILE, "byte_offset", F.col("bytes").isNull().alias("lost"), (F.col("byte_offset") + F.col("bytes") + 1).alias("end"),
        F.floor(F.col("byte_offset") / STRETCH_BYTES).alias("stretch"))
    before = (Window.unboundedPreceding, -1)
    in_stretch = Window.partitionBy(*FILE, "stretch").orderBy("byte_offset").rowsBetween(*before)
    reached = F.coalesce(F.max("end").over(in_stretch), F.lit(0))
    open_rows = placed.withColumn("reached", reached).where("byte_offset > reached OR lost AND byte_offset = reached")
    stretches = placed.groupBy(*FILE, "stretch").agg(F.max("end").alias("end"))
    in_file = Window.partitionBy(*FILE).orderBy("stretch").rowsBetween(*before)
    earlier = stretches.select(*FILE, "stretch", F.coalesce(F.max("end").over(in_file), F.lit(0)).alias("earlier"))
    found = open_rows.join(earlier, [*FILE, "stretch"]).withColumn("range_start", F.greatest("reached", "earlier"))
    return found.where("byte_offset > range_start OR lost AND byte_offset = range_start").groupBy(*FILE, "range_start").agg(
        F.max(F.when(~F.col("lost"), F.col("byte_offset"))).alias("range_end"), F.count_if("lost").alias("lost_lines"))


def missing_byte_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uncovered bytes of all files in the five landed tables."""
    parts = [read_landed(spark, tables_dir, table).withColumn("table", F.lit(table)) for table in TABLES]
    return uncovered_ranges(reduce(DataFrame.unionByName, parts))


_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS "table", file_path, byte_offset AS start, max(strlen(line)) + 1 AS bytes FROM {table}
    WHERE left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_') GROUP BY ALL""" for table in TABLES)

MISSING_BYTE_RANGES_SQL = f"""WITH landed AS ({_ROWS}), reached AS (
    SELECT *, coalesce(max(start + bytes) OVER (
        PARTITION BY "table", file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS upto
    FROM landed
)
SELECT "table", file_path, upto::BIGINT AS range_start, max(start) FILTER (WHERE bytes IS NOT NULL)::BIGINT AS range_end,
       count(*) FILTER (WHERE bytes IS NULL)::BIGINT AS lost_lines
FROM reached WHERE start > upto OR bytes IS NULL AND start = upto GROUP BY "table", file_path, upto"""
