"""Every query against its DuckDB reference SQL on the landed test tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from linetally.plans import catalogue, corpus, coverage, movies, phrases, readings, reviews, search_index, validation, voters
from linetally.sources.landed import TABLES
from linetally.streaming import daily_merge, streams

PAIRS = [
    (corpus.read_lines, corpus.READ_LINES_SQL),
    (corpus.token_occurrences, corpus.TOKEN_OCCURRENCES_SQL),
    (corpus.long_token_occurrences, corpus.LONG_TOKEN_OCCURRENCES_SQL),
    (corpus.word_count, corpus.WORD_COUNT_SQL),
    (corpus.word_count_with_average, corpus.WORD_COUNT_WITH_AVERAGE_SQL),
    (corpus.long_word_count, corpus.LONG_WORD_COUNT_SQL),
    (corpus.long_word_frequencies, corpus.LONG_WORD_FREQUENCIES_SQL),
    (corpus.append_long_word_summary, corpus.LONG_WORD_SUMMARY_SQL),
    (corpus.distinct_token_count, corpus.DISTINCT_TOKEN_COUNT_SQL),
    (corpus.token_grand_total, corpus.TOKEN_GRAND_TOTAL_SQL),
    (corpus.halved_token_total, corpus.HALVED_TOKEN_TOTAL_SQL),
    (corpus.frequent_tokens, corpus.FREQUENT_TOKENS_SQL),
    (readings.typed_temperatures, readings.TYPED_TEMPERATURES_SQL),
    (readings.min_temperature_by_year, readings.MIN_TEMPERATURE_STRICT_SQL),
    (readings.min_temperature_by_year_lenient, readings.MIN_TEMPERATURE_LENIENT_SQL),
    (readings.reading_rejects, readings.READING_REJECTS_SQL),
    (readings.reading_counts_by_year, readings.READING_COUNTS_SQL),
    (readings.reading_rejects_by_reason, readings.READING_REJECTS_BY_REASON_SQL),
    (readings.min_temperature_table, readings.MIN_TEMPERATURE_TABLE_SQL),
    (voters.female_voter_count, voters.FEMALE_STRICT_SQL),
    (voters.female_voter_count_lenient, voters.FEMALE_LENIENT_SQL),
    (voters.voter_rejects, voters.VOTER_REJECTS_SQL),
    (voters.gender_counts, voters.GENDER_COUNTS_SQL),
    (voters.male_voter_count, voters.MALE_COUNT_SQL),
    (voters.gender_report, voters.GENDER_REPORT_SQL),
    (voters.female_voter_lines, voters.FEMALE_LINES_SQL),
    (voters.repeated_voter_records, voters.REPEATED_VOTER_RECORDS_SQL),
    (reviews.review_counts, reviews.REVIEW_COUNTS_STRICT_SQL),
    (reviews.review_counts_lenient, reviews.REVIEW_COUNTS_LENIENT_SQL),
    (reviews.review_rejects, reviews.REVIEW_REJECTS_SQL),
    (reviews.distinct_review_ids, reviews.DISTINCT_REVIEW_IDS_SQL),
    (reviews.repeated_review_ids, reviews.REPEATED_REVIEW_IDS_SQL),
    (reviews.review_report_round_trip, reviews.REVIEW_REPORT_LINES_SQL),
    (movies.movie_report_strict, movies.MOVIE_REPORT_STRICT_SQL),
    (movies.movie_report_lenient, movies.MOVIE_REPORT_LENIENT_SQL),
    (movies.movie_rejects, movies.MOVIE_REJECTS_SQL),
    (movies.movie_fields, movies.MOVIE_FIELDS_SQL),
    (movies.comedy_movies, movies.COMEDY_MOVIES_SQL),
    (movies.documentaries_1995, movies.DOCUMENTARIES_1995_SQL),
    (movies.documentary_titles_1995, movies.DOCUMENTARY_TITLES_1995_SQL),
    (movies.gold_titles, movies.GOLD_TITLES_SQL),
    (movies.drama_romance_count, movies.DRAMA_ROMANCE_COUNT_SQL),
    (movies.missing_genres_count, movies.MISSING_GENRES_COUNT_SQL),
    (movies.movie_tally_summary, movies.MOVIE_TALLY_SUMMARY_SQL),
    (movies.title_listing_counts, movies.TITLE_LISTING_COUNTS_SQL),
    (movies.genre_string_counts, movies.GENRE_STRING_COUNTS_SQL),
    (movies.genre_pair_counts, movies.GENRE_PAIR_COUNTS_SQL),
    (search_index.corpus_search_index, search_index.SEARCH_INDEX_SQL),
    (movies.visible_tag_counts, movies.VISIBLE_TAG_COUNTS_SQL),
    (movies.missing_footer_value, movies.MISSING_FOOTER_SQL),
    (movies.movie_tags, movies.MOVIE_TAGS_SQL),
    (movies.movie_tags_by_year, movies.MOVIE_TAGS_BY_YEAR_SQL),
    (movies.movie_keys, movies.MOVIE_KEYS_SQL),
    (movies.documentaries_1995_lines, movies.DOCUMENTARIES_1995_LINES_SQL),
    (movies.missing_genres_lines, movies.MISSING_GENRES_LINES_SQL),
    (validation.validation_summary, validation.VALIDATION_SUMMARY_SQL),
    (validation.validation_by_file, validation.VALIDATION_BY_FILE_SQL),
    (readings.implausible_readings, readings.IMPLAUSIBLE_READINGS_SQL),
    (reviews.item_ratings, reviews.ITEM_RATINGS_SQL),
    (catalogue.movie_catalogue, catalogue.MOVIE_CATALOGUE_SQL),
    (phrases.word_collocations, phrases.WORD_COLLOCATIONS_SQL),
    (coverage.missing_byte_ranges, coverage.MISSING_BYTE_RANGES_SQL),
]

INCREMENTAL_PAIRS = [
    (daily_merge.word_count_merge, daily_merge.WORD_COUNT_MERGE_SQL),
    (daily_merge.min_temperature_merge, daily_merge.MIN_TEMPERATURE_MERGE_SQL),
    (daily_merge.female_voter_count_merge, daily_merge.FEMALE_VOTER_COUNT_MERGE_SQL),
    (daily_merge.review_counts_merge, daily_merge.REVIEW_COUNTS_MERGE_SQL),
    (streams.word_count_stream, streams.WORD_COUNT_STREAM_SQL),
    (streams.min_temperature_stream, streams.MIN_TEMPERATURE_STREAM_SQL),
    (streams.review_counts_stream, streams.REVIEW_COUNTS_STREAM_SQL),
    (streams.female_voter_count_stream, streams.FEMALE_VOTER_COUNT_STREAM_SQL),
    (streams.movie_tally_stream, streams.MOVIE_TALLY_STREAM_SQL),
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return con


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted(got, key=repr) == sorted(expected, key=repr)


def check(spark, tables_dir, query, sql):
    df = query(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    expected = [tuple(r) for r in duck(tables_dir).execute(sql).fetchall()]
    assert len(got) == len(expected)
    assert same_rows(got, expected)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, data_dir, sf, query, sql):
    check(spark, f"{data_dir}/{sf}", query, sql)


@pytest.mark.parametrize("query,sql", INCREMENTAL_PAIRS, ids=[q.__name__ for q, _ in INCREMENTAL_PAIRS])
def test_incremental_result_matches_sql(spark, data_dir, query, sql):
    check(spark, f"{data_dir}/odd", query, sql)


@pytest.mark.parametrize("query,column,sql", [
    (reviews.approx_distinct_review_ids, "review_id", reviews.DISTINCT_REVIEW_IDS_SQL),
    (corpus.approx_distinct_tokens, "token", corpus.DISTINCT_TOKEN_COUNT_SQL),
])
def test_distinct_estimates_within_two_percent(spark, data_dir, query, column, sql):
    tables_dir = f"{data_dir}/sf0.01"
    estimate = query(spark, tables_dir).first().estimate
    exact = duck(tables_dir).execute(sql).fetchall()[0][0]
    assert math.isclose(estimate, exact, rel_tol=0.02)
    assert query(spark, tables_dir).first().estimate == estimate
