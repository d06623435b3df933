"""Review counts over ``review_id,item_id,score,text`` lines.

The id is field 0 as exact text: an empty line or a leading comma gives the
empty id, header lines count as ids, and ``r0..`` or `` R0..`` differ from
``R0..``. Only a non-empty line of commas has no id; the strict job fails on
it. The id is cut out before the first comma, so long review texts are never
split into fields.

The hot id is counted map-side first, so it adds one row per task to the
shuffle; the distinct-id footer is counted from the grouped rows of the same
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import field, has_fields, int32_or_null
from linetally.operators.aggregates import count_by_key, distinct_key_count
from linetally.operators.quarantine import quarantine
from linetally.operators.sketches import approx_distinct
from linetally.operators.reports import append_summary, details, footer, numbered_report, sorted_checkpoint
from linetally.plans.sql import fields_cte, int32_ok
from linetally.sources.landed import input_lines, landed_table, line_values, read_landed
from linetally.sources.reports import REPORT_ORDER, read_report_lines, write_report
from linetally.session import scratch_path

TABLE = "review_lines"

UNIQUE_LABEL = "Total unique reviews : "
NO_FIELDS = "no_fields"


def review_input(spark: SparkSession, tables_dir: str, fields: int | None = None) -> DataFrame:
    return input_lines(read_landed(spark, tables_dir, TABLE), fields)


def review_ids(lines: DataFrame) -> DataFrame:
    """``file_path``, ``byte_offset``, ``review_id`` of lines that have an id field."""
    line = F.col("line")
    return lines.where(has_fields(line, 1)).select("file_path", "byte_offset", field(line, 0).alias("review_id"))


def fault() -> Column:
    """Why ``line`` is malformed; NULL if it is not."""
    return F.when(~has_fields("line", 1), F.lit(NO_FIELDS))


def rejects(lines: DataFrame) -> DataFrame:
    return quarantine(lines, fault())


def id_count_report(rows: DataFrame, review_id: str = "review_id") -> DataFrame:
    """Rows per id, then the number of ids, from typed rows of any source.

    Rows without an id are malformed and grouped under a NULL id, so one
    aggregation gives the details, the footer and the malformed count. The
    footer counts groups with ``count_if(key IS NOT NULL AND value > 0)``: it
    reads the same columns as the details, so both share one shuffle and one
    scan.
    """
    counts = rows.groupBy(F.col(review_id).alias("key")).agg(F.count(F.lit(1)).alias("value"))
    unique = counts.agg(F.count_if(F.col("key").isNotNull() & (F.col("value") > 0)).cast("long").alias("value"))
    return append_summary(details(counts), [footer(UNIQUE_LABEL, unique)])


def review_count_report(lines: DataFrame) -> DataFrame:
    """``id_count_report`` of review lines; a line of only commas has no id and is malformed."""
    line = F.col("line")
    return id_count_report(lines.select(F.when(has_fields(line, 1), field(line, 0)).alias("review_id")))


# Queries over a folder of landed tables.


def review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict job: no rows at all when any line has no id field."""
    return numbered_report(review_count_report(review_input(spark, tables_dir, fields=1)), strict=True)


def review_counts_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_report(review_count_report(review_input(spark, tables_dir, fields=1)))


def review_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(review_input(spark, tables_dir))


def distinct_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct ids."""
    return distinct_key_count(review_ids(review_input(spark, tables_dir, fields=1)), "review_id")


def repeated_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more lines, with their line counts."""
    counts = count_by_key(review_ids(review_input(spark, tables_dir, fields=1)), "review_id")
    return counts.where(F.col("value") >= 2)


def approx_distinct_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct ids, within about 1% and deterministic."""
    return approx_distinct(review_ids(review_input(spark, tables_dir, fields=1)), "review_id")


def review_report_round_trip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the lenient review report as text and reads back its lines with line numbers.

    ``output`` defaults to a new folder under the shared checkpoint folder.
    """
    target = output or scratch_path(spark, "review-report")
    report = sorted_checkpoint(review_count_report(review_input(spark, tables_dir, fields=1)), REPORT_ORDER)
    write_report(report, target, presorted=True, inputs=[landed_table(tables_dir, TABLE)])
    return read_report_lines(spark, target)


def item_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and mean score of each item's reviews; a review posted again counts only as it was last posted.

    The last posting of an id is an aggregate that combines map-side, so a much-posted id costs one row per task.
    """
    line = F.col("line")
    score = F.when(has_fields(line, 3), int32_or_null(field(line, 2)))
    posted = line_values(
        read_landed(spark, tables_dir, TABLE), posted=F.col("ingested_at"), review_id=field(line, 0), item_id=field(line, 1), score=score)
    last = F.max(F.struct("posted", "file_path", "byte_offset", "item_id", "score")).alias("last")
    reviews = posted.where("score IS NOT NULL").groupBy("review_id").agg(last).select("last.item_id", "last.score")
    return reviews.groupBy("item_id").agg(F.count("*").alias("reviews"), F.avg("score").alias("mean_score"))


# DuckDB reference SQL.

_IDS = f"""{fields_cte(TABLE)}, ids AS (SELECT f[1] AS review_id FROM fields WHERE nf >= 1)"""

_REPORT = """counts AS (SELECT review_id AS key, count(*)::BIGINT AS value FROM ids GROUP BY review_id),
report AS (
    SELECT 0 AS section, key, value FROM counts
    UNION ALL SELECT 1, '""" + UNIQUE_LABEL + """', (SELECT count(*) FROM counts)::BIGINT
)"""

REVIEW_COUNTS_LENIENT_SQL = f"""WITH {_IDS}, {_REPORT}
SELECT row_number() OVER (ORDER BY section, key)::BIGINT AS pos, key, value FROM report"""

REVIEW_COUNTS_STRICT_SQL = (
    REVIEW_COUNTS_LENIENT_SQL + " WHERE NOT EXISTS (SELECT 1 FROM fields WHERE nf = 0)"
)

REVIEW_REJECTS_SQL = f"""WITH {fields_cte(TABLE)}
SELECT file_path, byte_offset, line, '{NO_FIELDS}' AS reason FROM fields WHERE nf = 0"""

DISTINCT_REVIEW_IDS_SQL = f"WITH {_IDS} SELECT count(DISTINCT review_id)::BIGINT AS value FROM ids"

REPEATED_REVIEW_IDS_SQL = f"""WITH {_IDS}
SELECT review_id AS key, count(*)::BIGINT AS value FROM ids GROUP BY review_id HAVING count(*) >= 2"""

REVIEW_REPORT_LINES_SQL = f"""WITH {_IDS}, {_REPORT}
SELECT row_number() OVER (ORDER BY section, key)::BIGINT AS pos, key || chr(9) || value::VARCHAR AS text
FROM report"""

ITEM_RATINGS_SQL = f"""WITH {fields_cte(TABLE)}, kept AS (
    SELECT fields.*, ingested_at FROM fields JOIN (SELECT DISTINCT file_path, byte_offset, ingested_at FROM {TABLE}) USING (file_path, byte_offset)
    WHERE nf >= 3 AND {int32_ok('f[3]')}
), last AS (
    SELECT f[2] AS item_id, f[3]::INTEGER AS score FROM kept
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY ingested_at DESC NULLS LAST, file_path DESC, byte_offset DESC) = 1
)
SELECT item_id, count(*)::BIGINT AS reviews, avg(score) AS mean_score FROM last GROUP BY item_id"""
