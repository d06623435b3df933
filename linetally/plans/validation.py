"""Pre-flight check of the five landed inputs.

For each table: the number of input lines under the reading rules and the
number of those lines its strict job fails on (0 for the corpus, whose jobs
accept any line). Each table costs one scan; its lines are shuffled as key and verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import field, has_fields, is_int32_text
from linetally.plans import movies, readings, reviews, voters
from linetally.plans.sql import fields_cte, int32_ok, lines_cte
from linetally.sources.landed import line_values, read_landed


def malformed_rules() -> dict[str, Column]:
    """Per table, the condition under which its strict job fails on a line."""
    line = F.col("line")
    return {
        "corpus_lines": F.lit(False),
        readings.TABLE: ~has_fields(line, readings.MIN_FIELDS) | ~is_int32_text(field(line, 1)),
        voters.TABLE: ~has_fields(line, voters.MIN_FIELDS),
        reviews.TABLE: ~has_fields(line, 1),
        movies.TABLE: ~has_fields(line, movies.MIN_FIELDS),
    }


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``table``, ``lines``, ``malformed``: always one row per table."""
    parts = [
        line_values(read_landed(spark, tables_dir, table), bad=bad).agg(
            F.lit(table).alias("table"),
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_if("bad").cast("long").alias("malformed"),
        )
        for table, bad in malformed_rules().items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def validation_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``table``, ``file_path``, ``lines``, ``malformed``: the summary per source file.

    It points at the files whose lines the strict jobs fail on. A hot file is
    one group, counted map-side first, so it adds one row per task to the
    shuffle.
    """
    parts = [
        line_values(read_landed(spark, tables_dir, table), bad=bad)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_if("bad").cast("long").alias("malformed"),
        )
        .select(F.lit(table).alias("table"), "file_path", "lines", "malformed")
        for table, bad in malformed_rules().items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _table_sql(table: str, malformed: str) -> str:
    return f"""(WITH {fields_cte(table)}
    SELECT '{table}' AS "table", count(*)::BIGINT AS lines, count(*) FILTER (WHERE {malformed})::BIGINT AS malformed
    FROM fields)"""


VALIDATION_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        f"""(WITH {lines_cte('corpus_lines')}
    SELECT 'corpus_lines' AS "table", count(*)::BIGINT AS lines, 0::BIGINT AS malformed FROM lines)""",
        _table_sql(readings.TABLE, f"nf < 2 OR NOT coalesce({int32_ok('f[2]')}, false)"),
        _table_sql(voters.TABLE, "nf < 3"),
        _table_sql(reviews.TABLE, "nf = 0"),
        _table_sql(movies.TABLE, "nf < 3"),
    ]
)


def _by_file_sql(table: str, malformed: str) -> str:
    return f"""(WITH {fields_cte(table)}
    SELECT '{table}' AS "table", file_path, count(*)::BIGINT AS lines,
           count(*) FILTER (WHERE {malformed})::BIGINT AS malformed
    FROM fields GROUP BY file_path)"""


VALIDATION_BY_FILE_SQL = "\nUNION ALL\n".join(
    [
        _by_file_sql("corpus_lines", "false"),
        _by_file_sql(readings.TABLE, f"nf < 2 OR NOT coalesce({int32_ok('f[2]')}, false)"),
        _by_file_sql(voters.TABLE, "nf < 3"),
        _by_file_sql(reviews.TABLE, "nf = 0"),
        _by_file_sql(movies.TABLE, "nf < 3"),
    ]
)
