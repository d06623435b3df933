"""Keep stored tables current by merging each day's newly landed lines.

Landed rows are batched by the UTC date of ``ingested_at``; rows without a
landing time form one last batch named ``undated``. A batch is due while more rows
of it have landed than its last merge saw, and is then totalled anew, so rows that land late
on a merged date count. A line counts once, in the first batch that brings it, however
many batches have a copy of it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans import corpus, readings, reviews, sql, voters
from linetally.session import scratch_path
from linetally.sources.landed import LINE_KEY, clean_line, read_landed, visible_file
from linetally.streaming.incremental import (
    Incremental,
    female_voters,
    min_temperatures,
    review_counts,
    save_batches,
    word_counts,
)
from linetally.streaming.store import KeyValueStore

UNDATED = "undated"


def batch_name(ingested_at: Column | str = "ingested_at") -> Column:
    """``yyyy-MM-dd`` of the UTC landing date, independent of the session time zone."""
    ts = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.coalesce(day.cast("string"), F.lit(UNDATED))


def pending_batches(landed: DataFrame, store: KeyValueStore) -> dict[str, int]:
    """Landed rows of each batch that has grown since its last merge, in date order with ``undated`` last.

    Reads only ``ingested_at``; one row per landing day reaches the driver.
    """
    seen = store.merged()
    now = landed.groupBy(batch_name().alias("batch")).agg(F.count("*").alias("rows")).collect()
    return {row.batch: row.rows for row in sorted(now) if row.rows != seen.get(row.batch)}


def rows_of_batches(landed: DataFrame, names: list[str]) -> DataFrame:
    """Rows of the named batches, by a range of landing times that the Parquet scan can use."""
    time, days = F.col("ingested_at"), [date.fromisoformat(name) for name in names if name != UNDATED]
    inside = time.isNull() if UNDATED in names else F.lit(False)
    if days:
        first = datetime(days[0].year, days[0].month, days[0].day, tzinfo=timezone.utc)
        end = datetime(days[-1].year, days[-1].month, days[-1].day, tzinfo=timezone.utc) + timedelta(days=1)
        inside = inside | ((time >= F.lit(first)) & (time < F.lit(end)))
    return landed.where(inside).where(batch_name().isin(names))


def merge_new_batches(landed: DataFrame, store: KeyValueStore, job: Incremental) -> list[str]:
    """Merges all due batches of ``landed`` into ``store`` and returns their names.

    They are totalled together, but each keeps a partition of its own. ``undated`` sorts after every date.
    """
    due = pending_batches(landed, store)
    if due:
        rows = rows_of_batches(landed, list(due))
        kept = rows.where(F.col("line").isNotNull() & visible_file())
        lines = kept.groupBy(*LINE_KEY, clean_line().alias("line")).agg(F.min(batch_name()).alias("batch"))
        lines = store.not_in_others(lines, rows, due).persist()
        try:
            store.replace("files", lines.select("file_path", "batch").distinct(), due)
            store.replace("lines", lines.select(*LINE_KEY, "batch"), due)
            save_batches(store, job, lines, due)
        finally:
            lines.unpersist()
    return list(due)


def run_merge(spark: SparkSession, tables_dir: str, job: Incremental, store_path: str | None = None) -> DataFrame:
    store = KeyValueStore(spark, store_path or scratch_path(spark, f"{job.table}-merge"), job.combine)
    merge_new_batches(read_landed(spark, tables_dir, job.table), store, job)
    return store.read()


# Queries over a folder of landed tables; each starts a fresh store.


def word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_merge(spark, tables_dir, word_counts())


def min_temperature_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_merge(spark, tables_dir, min_temperatures())


def female_voter_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = run_merge(spark, tables_dir, female_voters())
    zero = spark.createDataFrame([(voters.FEMALE_LABEL, 0)], "key STRING, value BIGINT")
    return table.unionByName(zero).groupBy("key").agg(F.sum("value").cast("long").alias("value"))


def review_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_merge(spark, tables_dir, review_counts())


# DuckDB reference SQL: after every batch is merged the stored tables equal the batch jobs.

WORD_COUNT_MERGE_SQL = f"""WITH {sql.tokens_cte(corpus.TABLE)}
SELECT token AS key, count(*)::BIGINT AS value FROM toks GROUP BY token"""

MIN_TEMPERATURE_MERGE_SQL = f"""WITH {sql.fields_cte(readings.TABLE)}
SELECT f[1] AS key, min(f[2]::INTEGER)::BIGINT AS value FROM fields
WHERE nf >= 2 AND {sql.int32_ok('f[2]')} GROUP BY f[1]"""

FEMALE_VOTER_COUNT_MERGE_SQL = f"""WITH {sql.fields_cte(voters.TABLE)}
SELECT '{voters.FEMALE_LABEL}' AS key, count(*) FILTER (WHERE nf >= 3 AND f[3] = 'Female')::BIGINT AS value
FROM fields"""

REVIEW_COUNTS_MERGE_SQL = f"""WITH {sql.fields_cte(reviews.TABLE)}
SELECT f[1] AS key, count(*)::BIGINT AS value FROM fields WHERE nf >= 1 GROUP BY f[1]"""
