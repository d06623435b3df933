"""Totals by landing day and late lines, on hand-made tables and against the jobs' own results."""

from __future__ import annotations

from datetime import date, datetime, timezone

from linetally.plans import corpus, landing_days, movies, reviews, voters
from tests.conftest import landed_rows, write_tables


def at(day: int) -> datetime:
    return datetime(2026, 3, day, 23, 59, tzinfo=timezone.utc)


def test_totals_grow_by_day(spark, scratch):
    # Lines made up for this test; one row landed twice and one without a time.
    first = landed_rows(["a long word", "x"], "corpus/a.txt", at(2))
    tables = {
        "corpus_lines": first + first[:1] + landed_rows(["late words"], "corpus/b.txt", None),
        "voter_lines": landed_rows(["1,A,Female", "2"], "voters/a.csv", at(3)),
        "review_lines": landed_rows(["R1,a", "R2,b"], "reviews/a.csv", at(3)) + landed_rows(["R1,a", ",,"], "reviews/b.csv", at(5)),
        "movie_lines": landed_rows(["1,A (1995),Documentary", "2,B,,x"], "movies/a.csv", at(2)),
    }
    rows = [tuple(r) for r in landing_days.daily_totals(spark, write_tables(spark, scratch, tables)).collect()]
    assert rows == [
        (date(2026, 3, 2), 4, 2, 0, 0, 1, 1, 0), (date(2026, 3, 3), 4, 2, 1, 2, 1, 1, 0),
        (date(2026, 3, 5), 4, 2, 1, 2, 1, 1, 0), (None, 6, 4, 1, 2, 1, 1, 0)]


def test_last_totals_equal_the_jobs(spark, data_dir):
    tables = f"{data_dir}/odd"
    rows = landing_days.daily_totals(spark, tables).collect()
    tallies = movies.movie_tally_summary(spark, tables).first()
    assert tuple(rows[-1])[1:] == (
        corpus.token_grand_total(spark, tables).first().value, corpus.long_word_count(spark, tables).first().value,
        voters.female_voter_count_lenient(spark, tables).first().value, reviews.distinct_review_ids(spark, tables).first().value, *tallies)
    assert all(a[k] <= b[k] for a, b in zip(rows, rows[1:]) for k in range(1, 8))


def test_late_lines(spark, scratch):
    rows = landed_rows(["a", "b"], "x/a", at(4)) + [("x/a", 90 + k, "c", at(day)) for k, day in enumerate([2, 2, 5, 9, 9])] + [("x/a", 99, "c", None)]
    tables = {table: [] for table in landing_days.TABLES} | {"corpus_lines": rows + rows[-3:], "movie_lines": landed_rows(["m"], "m/a", at(1))}
    found = landing_days.late_landed_lines(spark, write_tables(spark, scratch, tables))
    # Three days have two lines each; the earliest of them, the second, is the main one.
    assert sorted(map(tuple, found.collect())) == [("corpus", 2, 2), ("corpus", 3, 1), ("corpus", 7, 2)]
