"""Structured Streaming versions of the jobs.

A landed table is read as a stream of rows in storage order, as new files
arrive. Each line is kept once with streaming deduplication on
``(file_path, byte_offset)``, whose state remembers every line key, so a
copy landing much later still counts once, and no row is dropped for being
late. Each micro-batch then totals its new lines and writes them as a partition
of a stored table through ``foreachBatch``; malformed lines go to the store's
quarantine. A micro-batch that runs again after a restart replaces its own
partition, so no row is lost or counted twice. Reading combines all partitions:
choose the trigger so that a stream makes dozens of them a day, not thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linetally.plans import movies, sql, voters
from linetally.session import scratch_path
from linetally.streaming import daily_merge
from linetally.sources.landed import LANDED_SCHEMA, clean_line, table_file, visible_file
from linetally.streaming.incremental import (
    Incremental,
    female_voters,
    min_temperatures,
    movie_tallies,
    review_counts,
    save_batches,
    tally_row,
    word_counts,
)
from linetally.streaming.store import KeyValueStore


def line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Clean, deduplicated lines of a landed table read as a stream.

    ``source`` is the folder where the table's Parquet files arrive;
    ``file_glob`` picks the table's files when the folder holds others too.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    kept = rows.where(F.col("line").isNotNull() & visible_file()).select("file_path", "byte_offset", "line")
    return kept.dropDuplicates(["file_path", "byte_offset"]).select(
        "file_path", "byte_offset", clean_line().alias("line")
    )


def _writer(
    spark: SparkSession,
    source: str,
    job: Incremental,
    store_path: str,
    max_files_per_trigger: int | None,
    file_glob: str | None,
) -> tuple[KeyValueStore, DataStreamWriter]:
    store = KeyValueStore(spark, store_path, job.combine)

    def merge_micro_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"micro-batch-{batch_id:012d}"
        lines = batch.withColumn("batch", F.lit(name)).persist()
        try:
            save_batches(store, job, lines, {name: None})
        finally:
            lines.unpersist()

    writer = (
        line_stream(spark, source, max_files_per_trigger, file_glob)
        .writeStream.foreachBatch(merge_micro_batch)
        .option("checkpointLocation", f"{store_path.rstrip('/')}/_checkpoint")
    )
    return store, writer


def run_stream(
    spark: SparkSession,
    source: str,
    job: Incremental,
    store_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> KeyValueStore:
    """Processes every row available in ``source`` and returns the updated store.

    Runs with the available-now trigger; a scheduler calling it again picks up
    where the checkpoint left off.
    """
    store, writer = _writer(spark, source, job, store_path, max_files_per_trigger, file_glob)
    writer.trigger(availableNow=True).start().awaitTermination()
    return store


def start_stream(
    spark: SparkSession,
    source: str,
    job: Incremental,
    store_path: str,
    processing_time: str = "1 hour",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> tuple[StreamingQuery, KeyValueStore]:
    """Starts a long-running stream that merges new files every ``processing_time``.

    Returns the running query, to stop or await, and the store it keeps
    current; ``store.read()`` is the table as of the last merged micro-batch.
    """
    store, writer = _writer(spark, source, job, store_path, max_files_per_trigger, file_glob)
    return writer.trigger(processingTime=processing_time).start(), store


def _stream_table(spark: SparkSession, tables_dir: str, job: Incremental) -> DataFrame:
    store = run_stream(
        spark,
        tables_dir,
        job,
        scratch_path(spark, f"{job.table}-stream"),
        file_glob=table_file(job.table),
    )
    return store.read()


# Queries over a folder of landed tables; each starts a fresh stream and store.


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_table(spark, tables_dir, word_counts())


def min_temperature_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_table(spark, tables_dir, min_temperatures())


def review_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_table(spark, tables_dir, review_counts())


def female_voter_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _stream_table(spark, tables_dir, female_voters())
    return table.agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"))


def movie_tally_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally_row(_stream_table(spark, tables_dir, movie_tallies()))


# DuckDB reference SQL: once the stream has read every row its tables equal the batch jobs.

WORD_COUNT_STREAM_SQL = daily_merge.WORD_COUNT_MERGE_SQL

MIN_TEMPERATURE_STREAM_SQL = daily_merge.MIN_TEMPERATURE_MERGE_SQL

REVIEW_COUNTS_STREAM_SQL = daily_merge.REVIEW_COUNTS_MERGE_SQL

FEMALE_VOTER_COUNT_STREAM_SQL = f"""WITH {sql.fields_cte(voters.TABLE)}
SELECT count(*) FILTER (WHERE nf >= 3 AND f[3] = 'Female')::BIGINT AS value FROM fields"""

MOVIE_TALLY_STREAM_SQL = movies.MOVIE_TALLY_SUMMARY_SQL
