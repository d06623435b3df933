"""Physical plans: everything stays in the JVM, global counts need no keyed
shuffle, and each report scans its input once."""

from __future__ import annotations

import re

import pytest

from linetally.operators.reports import numbered_report
from linetally.plans import corpus, movies, phrases, readings, reviews, validation, voters
from linetally.sources.landed import input_lines, read_landed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning, without the initial plan."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


@pytest.fixture()
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def lines(spark, tables, table):
    return input_lines(read_landed(spark, tables, table))


def scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_no_python_evaluation(spark, tables):
    for df in [
        corpus.word_count_report(lines(spark, tables, corpus.TABLE)),
        movies.movie_report(lines(spark, tables, movies.TABLE)),
        readings.min_temperature_report(lines(spark, tables, readings.TABLE)),
    ]:
        plan = final_plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_global_counts_shuffle_no_keys_but_the_line_key(spark, tables):
    for df in [
        corpus.long_word_count_report(lines(spark, tables, corpus.TABLE)),
        voters.female_voter_report(lines(spark, tables, voters.TABLE)),
    ]:
        plan = final_plan(df)
        keyed = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
        assert all("file_path" in k for k in keyed), keyed


def test_counts_shuffle_values_and_not_lines(spark, tables):
    for df in [
        corpus.long_word_count(spark, tables), corpus.token_grand_total(spark, tables), corpus.halved_token_total(spark, tables),
        movies.documentaries_1995(spark, tables), movies.drama_romance_count(spark, tables), movies.missing_genres_count(spark, tables),
        movies.movie_tally_summary(spark, tables), validation.validation_summary(spark, tables), validation.validation_by_file(spark, tables),
    ]:
        keys = [k for k in re.findall(r"hashpartitioning\(([^)]*)\)", plan_text(df)) if "file_path" in k]
        assert keys and all("line#" not in k for k in keys), keys


def test_reports_scan_their_input_once(spark, tables):
    for df in [
        corpus.word_count_with_average_report(lines(spark, tables, corpus.TABLE)),
        reviews.review_count_report(lines(spark, tables, reviews.TABLE)),
        movies.movie_report(lines(spark, tables, movies.TABLE)),
    ]:
        assert scans(final_plan(df)) == 1


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = plan_text(lines(spark, tables, movies.TABLE))
    assert "IsNotNull(line)" in re.search(r"PushedFilters: \[[^]]*\]", plan).group(0)
    assert "ReadSchema: struct<file_path:string,byte_offset:bigint,line:string>" in plan


def test_strict_check_reads_the_checkpoint_not_the_input(spark, tables):
    for report in [
        movies.movie_report(lines(spark, tables, movies.TABLE)),
        voters.female_voter_report(lines(spark, tables, voters.TABLE)),
        readings.min_temperature_report(lines(spark, tables, readings.TABLE)),
    ]:
        assert scans(final_plan(report)) == 1
        assert scans(final_plan(numbered_report(report, strict=True))) == 0


def _below_first_exchange(plan: str) -> str:
    """The part of a plan tree printed after its first hash exchange on the line key."""
    at = plan.index("Exchange hashpartitioning(file_path")
    return plan[at:]


def test_copies_collapse_before_the_shuffle(spark, tables):
    plan = final_plan(lines(spark, tables, corpus.TABLE))
    below = _below_first_exchange(plan)
    assert "HashAggregate(keys=[file_path" in below


def test_quarantine_filters_run_before_the_shuffle(spark, tables):
    plan = final_plan(readings.rejects(lines(spark, tables, readings.TABLE)))
    below = _below_first_exchange(plan)
    assert "RLIKE" in below.upper()


def test_token_counts_combine_before_their_shuffle(spark, tables):
    plan = final_plan(corpus.token_counts(lines(spark, tables, corpus.TABLE)))
    below = plan[plan.index("Exchange hashpartitioning(token") :]
    assert "partial_count" in below.split("Exchange hashpartitioning(file_path")[0]


def test_pairs_of_words_are_shuffled_for_counting_once(spark, tables):
    df = phrases.word_collocations(spark, tables)
    df.collect()
    stages = re.findall(r"ShuffleQueryStage \d+\W+(\w+) .*hashpartitioning\(first_token#\d+, second_token", plan_text(df))
    assert stages == ["Exchange"]
