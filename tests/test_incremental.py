"""Stored tables: merging twice changes nothing, a stopped merge leaves no
half-merged batch, and a restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from linetally.plans import corpus
from linetally.sources.landed import input_lines
from linetally.streaming.daily_merge import batch_name, merge_new_batches
from linetally.streaming.incremental import min_temperatures, word_counts
from linetally.streaming.store import KeyValueStore
from linetally.streaming.streams import run_stream, start_stream
from tests.conftest import LANDED_SCHEMA, landed_rows, rows_of

DAY1 = datetime(2026, 1, 1, 23, 59, 59, tzinfo=timezone.utc)
DAY2 = datetime(2026, 1, 2, 0, 0, 0, tzinfo=timezone.utc)


def text_rows():
    rows = landed_rows(["a b", "b c"], "corpus/one.txt", DAY1)
    rows += landed_rows(["c c", "late a"], "corpus/two.txt", DAY2)
    rows += landed_rows(["d"], "corpus/three.txt", None)
    rows.append(rows[0])  # landed again
    return rows


def expected_counts(spark, df):
    return sorted(rows_of(corpus.token_counts(input_lines(df))))


def test_batches_are_utc_days(spark):
    df = spark.createDataFrame(text_rows(), LANDED_SCHEMA)
    names = sorted({r[0] for r in df.select(batch_name()).collect()})
    assert names == ["2026-01-01", "2026-01-02", "undated"]


def test_merge_is_idempotent_and_matches_the_batch_job(spark, scratch):
    df = spark.createDataFrame(text_rows(), LANDED_SCHEMA)
    store = KeyValueStore(spark, f"{scratch}/store", "sum")
    assert merge_new_batches(df.where(batch_name() == "2026-01-01"), store, word_counts()) == ["2026-01-01"]
    assert sorted(rows_of(store.read())) == [("a", 1), ("b", 2), ("c", 1)]
    assert merge_new_batches(df, store, word_counts()) == ["2026-01-02", "undated"]
    assert sorted(rows_of(store.read())) == expected_counts(spark, df)
    assert merge_new_batches(df, store, word_counts()) == []
    assert store.merged() == {"2026-01-01": 3, "2026-01-02": 2, "undated": 1}


@pytest.mark.parametrize("job,lines,late,expected", [
    (word_counts, ["a", "b"], ["a", "later"], [("a", 3), ("b", 1), ("later", 2)]),
    (min_temperatures, ["1990,5", "1991,3"], ["1990,-2", "1992,8"], [("1990", -2), ("1991", 3), ("1992", 8)]),
])
def test_rows_that_land_late_on_a_merged_date_count(spark, scratch, job, lines, late, expected):
    store = KeyValueStore(spark, f"{scratch}/store", job().combine)
    rows = landed_rows(lines, "d/one.txt", DAY1)
    merge_new_batches(spark.createDataFrame(rows, LANDED_SCHEMA), store, job())
    rows += landed_rows(late, "d/late.txt", DAY1) + landed_rows(late, "d/undated.txt", None)
    rows.append((*rows[0][:3], DAY2))  # a copy of a merged line in another batch
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    merge_new_batches(df, store, job())
    assert sorted(rows_of(store.read())) == expected
    assert merge_new_batches(df, store, job()) == []
    rows += landed_rows(late[:1], "d/undated-too.txt", None)
    merge_new_batches(spark.createDataFrame(rows, LANDED_SCHEMA), store, job())
    grown = [(k, v + (job is word_counts and k == late[0])) for k, v in expected]
    assert sorted(rows_of(store.read())) == grown


def test_a_line_moves_to_an_earlier_batch_only_with_its_own(spark, scratch):
    store = KeyValueStore(spark, f"{scratch}/store", "sum")
    second = landed_rows(["only"], "d/two.txt", DAY2)
    rows = landed_rows(["a"], "d/one.txt", DAY1) + second
    # A copy lands late on the first day: alone it changes nothing, with more rows of the second day it takes the line over.
    for more in ([], [(*second[0][:3], DAY1)], [second[0], (*second[0][:3], DAY1)], landed_rows(["b"], "d/three.txt", DAY1)):
        rows += more
        merge_new_batches(spark.createDataFrame(rows, LANDED_SCHEMA), store, word_counts())
        assert sorted(r for r in rows_of(store.read()) if r[0] != "b") == [("a", 1), ("only", 1)]


def test_a_merge_reads_each_text_once(spark, scratch):
    store = KeyValueStore(spark, f"{scratch}/store", "sum")
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    first, second = landed_rows(["a b", "b c"], "corpus/one.txt", DAY1), landed_rows(["c", None, "c"], "corpus/two.txt", DAY2)
    for rows in (first, second + second[:1]):
        before, landed = read.value, spark.createDataFrame(rows, LANDED_SCHEMA)
        merge_new_batches(landed.withColumn("line", F.udf(counted, "string").asNondeterministic()("line")), store, word_counts())
        assert read.value - before == len(rows)
    assert sorted(rows_of(store.read())) == [("a", 1), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("written", [["files"], ["files", "lines"]])
def test_a_stopped_merge_is_redone(spark, scratch, written):
    df = spark.createDataFrame(text_rows(), LANDED_SCHEMA)
    store = KeyValueStore(spark, f"{scratch}/store", "sum")
    # A run stopped before it wrote the totals of the first day.
    first = df.select("file_path", "byte_offset", batch_name().alias("batch")).where("batch = '2026-01-01'")
    for part in written:
        store.replace(part, first.drop("byte_offset") if part == "files" else first, {"2026-01-01": 3})
    assert store.merged() == {} and store.read().count() == 0
    merge_new_batches(df, store, word_counts())
    assert sorted(rows_of(store.read())) == expected_counts(spark, df)


def test_min_merge_lowers_old_years(spark, scratch):
    rows = landed_rows(["1990,5", "1991,3", "bad"], "r/a.csv", DAY1) + landed_rows(["1990,-2"], "r/b.csv", DAY2)
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    store = KeyValueStore(spark, f"{scratch}/store", "min")
    merge_new_batches(df, store, min_temperatures())
    assert sorted(rows_of(store.read())) == [("1990", -2), ("1991", 3)]
    assert [r.line for r in store.rejects().collect()] == ["bad"]


def test_stream_restart_counts_each_line_once(spark, scratch):
    source = f"{scratch}/landing"
    rows = text_rows()
    spark.createDataFrame(rows[:3], LANDED_SCHEMA).coalesce(1).write.parquet(f"{source}/batch1")
    store_path = f"{scratch}/store"
    run_stream(spark, f"{source}/*", word_counts(), store_path)
    # More files arrive, including a copy of an already counted line, and the stream restarts.
    spark.createDataFrame(rows[3:], LANDED_SCHEMA).coalesce(1).write.parquet(f"{source}/batch2")
    store = run_stream(spark, f"{source}/*", word_counts(), store_path)
    everything = spark.createDataFrame(rows, LANDED_SCHEMA)
    assert sorted(rows_of(store.read())) == expected_counts(spark, everything)
    # Running again with nothing new changes nothing.
    merged = store.merged()
    run_stream(spark, f"{source}/*", word_counts(), store_path)
    assert store.merged() == merged
    assert sorted(rows_of(store.read())) == expected_counts(spark, everything)


def test_stream_replays_an_uncommitted_micro_batch(spark, scratch):
    source = f"{scratch}/landing"
    spark.createDataFrame(text_rows(), LANDED_SCHEMA).coalesce(1).write.parquet(f"{source}/batch1")
    store_path = f"{scratch}/store"
    store = run_stream(spark, f"{source}/*", word_counts(), store_path)
    expected = sorted(rows_of(store.read()))
    # Forget the stream's record of the last micro-batch, as after a crash before its commit.
    commits = f"{store_path}/_checkpoint/commits"
    for name in os.listdir(commits):
        os.remove(f"{commits}/{name}")
    shutil.rmtree(f"{store_path}/_checkpoint/state", ignore_errors=True)
    store = run_stream(spark, f"{source}/*", word_counts(), store_path)
    assert sorted(rows_of(store.read())) == expected


def test_day_by_day_merges_end_in_the_same_table(spark, scratch):
    df = spark.createDataFrame(text_rows(), LANDED_SCHEMA)
    daily = KeyValueStore(spark, f"{scratch}/daily", "sum")
    for last in ("2026-01-01", "2026-01-02", "undated"):
        assert merge_new_batches(df.where(batch_name() <= last), daily, word_counts()) == [last]
    at_once = KeyValueStore(spark, f"{scratch}/at-once", "sum")
    assert merge_new_batches(df, at_once, word_counts()) == ["2026-01-01", "2026-01-02", "undated"]
    assert sorted(rows_of(daily.read())) == sorted(rows_of(at_once.read())) == expected_counts(spark, df)
    assert daily.merged() == at_once.merged()


def test_a_running_stream_keeps_the_table_current(spark, scratch):
    source = f"{scratch}/landing"
    rows = text_rows()
    spark.createDataFrame(rows[:2], LANDED_SCHEMA).coalesce(1).write.parquet(f"{source}/batch1")
    query, store = start_stream(spark, f"{source}/*", word_counts(), f"{scratch}/store", processing_time="1 second")
    try:
        query.processAllAvailable()
        assert sorted(rows_of(store.read())) == [("a", 1), ("b", 2), ("c", 1)]
        spark.createDataFrame(rows[2:], LANDED_SCHEMA).coalesce(1).write.parquet(f"{source}/batch2")
        query.processAllAvailable()
        everything = spark.createDataFrame(rows, LANDED_SCHEMA)
        assert sorted(rows_of(store.read())) == expected_counts(spark, everything)
    finally:
        query.stop()
