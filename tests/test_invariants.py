"""Properties that hold whatever the data: results do not depend on how the
input is partitioned, and related queries agree with each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.operators.aggregates import count_where
from linetally.operators.reports import numbered_report
from linetally.plans import corpus, movies, readings, reviews, voters
from linetally.sources.landed import input_lines, read_landed
from linetally.plans.runner import write_validation_summary
from tests.conftest import rows_of


@pytest.fixture()
def tables(data_dir):
    return f"{data_dir}/odd"


def lines_in(spark, tables, table, partitions=None):
    landed = read_landed(spark, tables, table)
    if partitions:
        landed = landed.repartition(partitions)
    return input_lines(landed)


@pytest.mark.parametrize(
    "table,build",
    [
        (corpus.TABLE, corpus.word_count_with_average_report),
        (readings.TABLE, readings.min_temperature_report),
        (reviews.TABLE, reviews.review_count_report),
        (movies.TABLE, movies.movie_report),
    ],
)
def test_reports_do_not_depend_on_partitioning(spark, tables, table, build):
    one = sorted(rows_of(numbered_report(build(lines_in(spark, tables, table, 1)))))
    many = sorted(rows_of(numbered_report(build(lines_in(spark, tables, table, 7)))))
    assert one == many


def test_token_counts_add_up(spark, tables):
    lines = lines_in(spark, tables, corpus.TABLE)
    counts = corpus.token_counts(lines)
    total = corpus.token_total(lines).first().value
    assert counts.agg(F.sum("value")).first()[0] == total
    every_token = count_where(corpus.words(lines), F.octet_length("token") >= 1).first().value
    assert every_token == total
    long_total = corpus.long_word_count_report(lines).where("section = 1").first().value
    assert corpus.token_counts(lines, corpus.LONG_WORD_BYTES).agg(F.sum("value")).first()[0] == long_total


def test_review_footer_counts_the_detail_rows(spark, tables):
    report = rows_of(numbered_report(reviews.review_count_report(lines_in(spark, tables, reviews.TABLE))))
    detail_rows = [r for r in report if r[1] != reviews.UNIQUE_LABEL]
    footer = [r for r in report if r[1] == reviews.UNIQUE_LABEL]
    assert footer == [(len(report), reviews.UNIQUE_LABEL, len(detail_rows))]


def test_validation_counts_match_quarantines(spark, tables, scratch):
    summary = {r.table: (r.lines, r.malformed) for r in write_validation_summary(spark, tables, f"{scratch}/v").collect()}
    for table, rejects in [
        (readings.TABLE, readings.rejects),
        (voters.TABLE, voters.rejects),
        (reviews.TABLE, reviews.rejects),
        (movies.TABLE, movies.rejects),
    ]:
        lines = lines_in(spark, tables, table)
        assert summary[table] == (lines.count(), rejects(lines).count())
    assert summary[corpus.TABLE][1] == 0


def test_tallies_agree_with_their_single_queries(spark, tables):
    rows = movies.movies(lines_in(spark, tables, movies.TABLE))
    t = movies.tallies(rows).first()
    assert t.drama_romance == rows.where(F.col("genres").contains("Drama|Romance")).count()
    assert t.missing_genres == rows.where(F.col("genres") == "").count()
    assert t.documentaries_1995 == movies.documentaries_1995(spark, tables).first().value
