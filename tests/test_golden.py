"""Hand-worked cases: input lines to exact report rows, in report order.

All lines are invented for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.operators.reports import footer_only_report, numbered_report
from linetally.plans import corpus, movies, readings, reviews, voters
from linetally.sources.landed import input_lines
from tests.conftest import landed, rows_of

TEXT = ["the cat  the", "\tThe cat, sat", "", "été né\fword", "a\u000bb x\u00a0y", "Average the"]
TEXT_COUNTS = [
    ("Average", 1), ("The", 1), ("a\u000bb", 1), ("cat", 1), ("cat,", 1), ("né", 1), ("sat", 1),
    ("the", 3), ("word", 1), ("x\u00a0y", 1), ("été", 1),
]

READINGS = ["1990,12", "1990,-5", "1991,+7,ignored", "1991,008", "999,0", "01990,3", ",4",
            "2000,2147483647", "2001,-2147483648"]
READING_REJECTS = ["year,temp", "1990, 5", "1990,5.0", "1990,2147483648", "1990,,x", "1990,", "1990", ""]

VOTERS = ["id,name,gender,age", "1,A,Female,30", "2,B,Male,41", "3,C,female,22", "4,D, Female,35",
          "5,E,Female", "5,E,Female", "6,F,,50"]
VOTER_REJECTS = ["1,A", "1,A,", "1,A,,,", ""]

REVIEWS = ["reviewID,item,score", "r2,x,5", "r1,y,4", "r2,z,1", "r10", "", ",x"]
REVIEW_REJECTS = [",", ",,,"]

MOVIES = [
    "movieId,title,genres",
    "1,Paper Kites (1995),Comedy|Drama|Romance",
    "2,Salt Roads (1995),Documentary",
    "3,Summer of 1995 (2004),Documentary|War",
    "4,Golden Hour (1999),Drama|Mystery|Romance",
    "5,Marigold (2001),Romance|Drama",
    '6,"Long Wait, The (1995)",Comedy',
    "7,Untitled (2010),,x",
    "8,Blank Reel (2011),(no genres listed)",
    "9,Paper Kites (1995),Comedy|Drama|Romance",
    "10,Gold Dust (1988),Comedy",
]
MOVIE_REJECTS = ["1,Untitled (2010),", "1,Untitled (2010)", "", "1,Gold Dust (1988)"]

COLLISIONS = [
    "1,Salt Roads (1995),Documentary",
    "2,Tide Lines (1995),Documentary",
    "3,Abe Live (2003),Comedy|Documentary",
    "4,Abe Live (2003),Comedy|Documentary",
    "5,Abe Live (2003),Comedy|Documentary",
    "6,Zed Live (2005),Comedy|Documentary",
    "7,The Missing Gold (1990),Western",
    "8,A,,x",
    "9,B,,x",
    "10,Missing Drama_Romance (2000),Comedy|Documentary",
]

FOOTERS = [label for label, _ in movies.FOOTERS]


def lines_of(spark, text):
    return input_lines(landed(spark, text))


def report(spark, build, text, numbered=numbered_report):
    rows = sorted(rows_of(numbered(build(lines_of(spark, text)))))
    assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
    return [(k, v) for _, k, v in rows]


def strict_numbered(report):
    return numbered_report(report, strict=True)


def strict_footers(report):
    return footer_only_report(report, strict=True)


def test_word_count(spark):
    assert report(spark, corpus.word_count_report, TEXT) == TEXT_COUNTS


def test_word_count_orders_by_utf8_bytes(spark):
    got = report(spark, corpus.word_count_report, ["😀 ～ 9 10 a Z"])
    assert got == [("10", 1), ("9", 1), ("Z", 1), ("a", 1), ("～", 1), ("😀", 1)]


def test_word_count_with_average_keeps_a_repeated_label(spark):
    got = report(spark, corpus.word_count_with_average_report, TEXT)
    assert got == TEXT_COUNTS + [("Average", 6)]


def test_long_word_count_counts_bytes(spark):
    got = report(spark, corpus.long_word_count_report, TEXT, footer_only_report)
    assert got == [("no of Count : ", 5)]


def test_min_temperature(spark):
    expected = [("", 4), ("01990", 3), ("1990", -5), ("1991", 7), ("2000", 2147483647),
                ("2001", -2147483648), ("999", 0)]
    assert report(spark, readings.min_temperature_report, READINGS, strict_numbered) == expected
    assert report(spark, readings.min_temperature_report, READINGS + READING_REJECTS) == expected


@pytest.mark.parametrize("bad", READING_REJECTS)
def test_min_temperature_fails_on_each_malformed_line(spark, bad):
    assert report(spark, readings.min_temperature_report, READINGS + [bad], strict_numbered) == []


def test_reading_reject_reasons(spark):
    got = sorted((r.line, r.reason) for r in readings.rejects(lines_of(spark, READINGS + READING_REJECTS)).collect())
    too_few = {"1990,", "1990", ""}
    assert got == sorted((b, "too_few_fields" if b in too_few else "bad_integer") for b in READING_REJECTS)


def test_female_voter_count(spark):
    got = report(spark, voters.female_voter_report, VOTERS, strict_footers)
    assert got == [("Total female voters : ", 3)]


@pytest.mark.parametrize("bad", VOTER_REJECTS)
def test_female_voter_count_fails_on_short_records(spark, bad):
    assert report(spark, voters.female_voter_report, VOTERS + [bad], strict_footers) == []
    lenient = report(spark, voters.female_voter_report, VOTERS + [bad], footer_only_report)
    assert lenient == [("Total female voters : ", 3)]


def test_review_counts(spark):
    expected = [("", 2), ("r1", 1), ("r10", 1), ("r2", 2), ("reviewID", 1), ("Total unique reviews : ", 5)]
    assert report(spark, reviews.review_count_report, REVIEWS, strict_numbered) == expected
    assert report(spark, reviews.review_count_report, REVIEWS + REVIEW_REJECTS) == expected
    assert report(spark, reviews.review_count_report, REVIEWS + [","], strict_numbered) == []


def movie_rows(spark, text):
    return movies.movies(lines_of(spark, text))


def test_movie_questions(spark):
    rows = movie_rows(spark, MOVIES)
    comedy = rows.where(movies.is_comedy(F.col("genres")))
    keys = sorted((r.title + " : " + r.genres) for r in comedy.collect())
    assert keys == ["Gold Dust (1988) : Comedy", "Paper Kites (1995) : Comedy|Drama|Romance",
                    "Paper Kites (1995) : Comedy|Drama|Romance"]
    tallies = movies.tallies(rows).first()
    assert (tallies.documentaries_1995, tallies.missing_genres, tallies.drama_romance) == (2, 1, 2)
    gold = sorted(r.title for r in rows.where(movies.is_gold(F.col("title"))).collect())
    assert gold == ["Gold Dust (1988)", "Golden Hour (1999)"]


def test_movie_report(spark):
    expected = [
        ("Documentry", 2), ("Drama_Romance", 2), ("Gold Dust (1988)", 1), ("Gold Dust (1988) : Comedy", 1),
        ("Golden Hour (1999)", 1), ("Missing", 1), ("Paper Kites (1995) : Comedy|Drama|Romance", 2),
        (FOOTERS[0], 0), (FOOTERS[1], 1), (FOOTERS[2], 2),
    ]
    assert report(spark, movies.movie_report, MOVIES, strict_numbered) == expected
    assert report(spark, movies.movie_report, MOVIES + MOVIE_REJECTS) == expected
    for bad in MOVIE_REJECTS:
        assert report(spark, movies.movie_report, MOVIES + [bad], strict_numbered) == []


def test_movie_report_titles_take_over_footers(spark):
    expected = [
        ("Abe Live (2003) : Comedy|Documentary", 3), ("Documentry", 2), ("Missing", 2),
        ("The Missing Gold (1990)", 1), ("Zed Live (2005) : Comedy|Documentary", 1),
        (FOOTERS[0], 1), (FOOTERS[1], 1), (FOOTERS[2], 1),
    ]
    assert report(spark, movies.movie_report, COLLISIONS) == expected
    tallies = movies.tallies(movie_rows(spark, COLLISIONS)).first()
    assert (tallies.documentaries_1995, tallies.missing_genres, tallies.drama_romance) == (2, 2, 0)


def test_movie_rejects(spark):
    got = sorted(r.line for r in movies.rejects(lines_of(spark, MOVIES + MOVIE_REJECTS)).collect())
    assert got == sorted(MOVIE_REJECTS)


def test_empty_input_still_writes_footers(spark):
    assert report(spark, corpus.word_count_report, []) == []
    assert report(spark, readings.min_temperature_report, []) == []
    assert report(spark, corpus.word_count_with_average_report, []) == [("Average", 0)]
    assert report(spark, corpus.long_word_count_report, [], footer_only_report) == [("no of Count : ", 0)]
    assert report(spark, voters.female_voter_report, [], footer_only_report) == [("Total female voters : ", 0)]
    assert report(spark, reviews.review_count_report, []) == [("Total unique reviews : ", 0)]
    assert report(spark, movies.movie_report, []) == [(FOOTERS[0], 0), (FOOTERS[1], 0), (FOOTERS[2], 0)]
