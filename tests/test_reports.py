"""Report order, row numbering, the text round trip and the runner."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from linetally.operators.reports import append_summary, details, footer, number_rows, numbered_report
from linetally.plans.reviews import review_report_round_trip
from linetally.plans.runner import JobFailed, run_report
from linetally.sources.paths import overlaps
from linetally.sources.reports import read_report_lines, write_report
from tests.conftest import LANDED_SCHEMA, landed_rows, rows_of


def test_number_rows_matches_a_sorted_list_across_partitions(spark):
    keys = [f"k{(i * 7919) % 5000:05d}" for i in range(5000)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key STRING, value BIGINT").repartition(13)
    got = sorted(rows_of(number_rows(df, ["key"])))
    expected = [(pos, k, v) for pos, (k, v) in enumerate(sorted(zip(keys, range(5000))), start=1)]
    assert got == expected


def test_footers_follow_details_even_when_their_keys_sort_first(spark):
    counts = spark.createDataFrame([("b", 1), ("a", 2)], "key STRING, value BIGINT")
    one = spark.createDataFrame([(9,)], "value BIGINT")
    report = append_summary(details(counts), [footer("Z", one), footer("a", one)])
    assert sorted(rows_of(numbered_report(report))) == [(1, "a", 2), (2, "b", 1), (3, "Z", 9), (4, "a", 9)]


def test_round_trip_is_exact(spark, scratch):
    keys = ["", "trailing space ", "tab\tinside", "cr\rinside", "ünïcode", "Total : "]
    counts = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key STRING, value BIGINT")
    report = append_summary(details(counts), [footer("Total : ", spark.createDataFrame([(-3,)], "value BIGINT"))])
    path = f"{scratch}/report"
    write_report(report.repartition(3), path)
    got = sorted(rows_of(read_report_lines(spark, path)))
    ordered = sorted(zip(keys, range(len(keys))))
    expected = [f"{k}\t{v}" for k, v in ordered] + ["Total : \t-3"]
    assert [t for _, t in got] == expected
    assert [p for p, _ in got] == list(range(1, len(expected) + 1))
    raw = b"".join(open(f"{path}/{n}", "rb").read() for n in sorted(os.listdir(path)) if n.startswith("part-"))
    assert raw.decode("utf-8") == "".join(line + "\n" for line in expected)


def test_write_report_rejects_null_keys(spark, scratch):
    bad = spark.createDataFrame([(0, None, 1)], "section INT, key STRING, value BIGINT")
    with pytest.raises(Exception):
        write_report(bad, f"{scratch}/bad")


def test_overlap_detection(spark, scratch):
    os.makedirs(f"{scratch}/in/old")
    for source, output in [
        ("in", "in"), ("in", "in/out"), ("in/x.parquet", "in"), ("in/*", "in/old"), ("i*", "in/new"), ("in/*", "in/new"),
    ]:
        assert overlaps(spark, f"{scratch}/{source}", f"{scratch}/{output}")
        assert overlaps(spark, f"file://{scratch}/{source}", f"{scratch}/{output}")
    assert not overlaps(spark, f"{scratch}/in", f"{scratch}/input")


def test_review_round_trip_refuses_its_input(spark, scratch):
    path = f"{scratch}/review_lines.parquet"
    spark.createDataFrame(landed_rows(["R1,I1,5,fine"], "reviews/a.csv"), LANDED_SCHEMA).write.parquet(path)
    with pytest.raises(ValueError):
        review_report_round_trip(spark, scratch, path)
    assert spark.read.parquet(path).count() == 1


def _table(spark, folder, lines):
    path = f"{folder}/movie_lines.parquet"
    spark.createDataFrame(landed_rows(lines, "movies/a.csv"), LANDED_SCHEMA).write.parquet(path)
    return path


def test_runner_writes_replaces_and_refuses(spark, scratch):
    # Movie lines made up for this test.
    good = _table(spark, f"{scratch}/good", ["1,Gold Rush (1995),Comedy", "2,Gold Rush (1995),Comedy"])
    out = f"{scratch}/out"
    assert run_report(spark, "movie_report", good, out) == 5
    first = open([f"{out}/{n}" for n in sorted(os.listdir(out)) if n.startswith("part-")][0]).read()
    assert first.startswith("Gold Rush (1995)\t2\nGold Rush (1995) : Comedy\t2\n")
    assert run_report(spark, "movie_report", good, out) == 5  # a rerun replaces the output
    bad = _table(spark, f"{scratch}/bad", ["1,Gold Rush (1995),"])
    with pytest.raises(JobFailed):
        run_report(spark, "movie_report", bad, f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")
    earlier = rows_of(read_report_lines(spark, out))
    with pytest.raises(JobFailed):
        run_report(spark, "movie_report", bad, out)
    assert len(earlier) == 5 and rows_of(read_report_lines(spark, out)) == earlier  # the earlier report is as it was
    assert run_report(spark, "movie_report_lenient", bad, f"{scratch}/lenient") == 3
    assert spark.read.parquet(f"{scratch}/lenient_rejects").count() == 1
    with pytest.raises(JobFailed):
        run_report(spark, "word_count", good, f"{good}/inside")
    with pytest.raises(JobFailed):
        run_report(spark, "no_such_job", good, f"{scratch}/x")


def test_runner_reads_text_files(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as f:
        f.write("b a\r\na\n")
    with open(f"{folder}/_hidden.txt", "w", encoding="utf-8") as f:
        f.write("hidden\n")
    assert run_report(spark, "word_count", folder, f"{scratch}/wc", input_format="text") == 2
    got = sorted(rows_of(spark.read.text(f"{scratch}/wc")))
    assert got == [("a\t2",), ("b\t1",)]


def test_number_rows_without_broadcast_gives_the_same_positions(spark, monkeypatch):
    import linetally.operators.reports as reports
    from linetally.operators.joins import broadcast_if_small

    keys = [f"k{(i * 31) % 997:04d}" for i in range(997)]
    df = spark.createDataFrame([(k, 1) for k in keys], "key STRING, value BIGINT").repartition(5)
    monkeypatch.setattr(reports, "broadcast_if_small", lambda side, rows: broadcast_if_small(side, rows, limit=0))
    got = sorted(rows_of(reports.number_rows(df, ["key"])))
    assert got == [(i, k, 1) for i, k in enumerate(sorted(keys), start=1)]


def test_an_empty_report_writes_no_lines(spark, scratch):
    empty = spark.createDataFrame([], "section INT, key STRING, value BIGINT")
    write_report(empty, f"{scratch}/empty")
    assert rows_of(read_report_lines(spark, f"{scratch}/empty")) == []
    assert rows_of(numbered_report(empty)) == []


def test_runner_output_is_in_byte_order_across_part_files(spark, data_dir, scratch):
    out = f"{scratch}/wc"
    table = f"{data_dir}/sf0.001/corpus_lines.parquet"
    # Keep every range partition so that the report spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = run_report(spark, "word_count_with_average", table, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [n for n in sorted(os.listdir(out)) if n.startswith("part-")]
    assert len(parts) > 1
    text = b"".join(open(f"{out}/{n}", "rb").read() for n in parts).decode("utf-8")
    lines = text.split("\n")[:-1]
    assert len(lines) == written
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines[:-1]]
    assert keys == sorted(keys)
    assert lines[-1].startswith("Average\t")


def test_runner_can_write_one_file(spark, data_dir, scratch):
    out = f"{scratch}/one"
    table = f"{data_dir}/sf0.001/corpus_lines.parquet"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = run_report(spark, "word_count", table, out, single_file=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    lines = open(f"{out}/{parts[0]}", encoding="utf-8").read().split("\n")[:-1]
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert len(lines) == written and keys == sorted(keys)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.text(alphabet="ab\u00e9Z9", max_size=3)), max_size=60),
    st.integers(1, 9),
)
def test_number_rows_follows_a_sort_of_the_rows(spark, rows, partitions):
    df = spark.createDataFrame(rows, "section INT, key STRING").repartition(partitions)
    got = sorted(rows_of(number_rows(df, ["section", "key"])))
    ordered = sorted(rows, key=lambda r: (r[0], r[1].encode("utf-8")))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(s, k) for _, s, k in got] == ordered
