"""Registered queries on small tables with rows worked out by hand."""

from __future__ import annotations

import math

import pytest

from linetally.plans import catalogue, coverage, movies, phrases, reviews, search_index, voters
from linetally.sources.landed import TABLES
from tests.conftest import landed_rows, rows_of, write_tables

# Movie, voter and review lines made up for these tests.
MOVIES = [
    "1,Gold Rush (1995),Comedy|Documentary", "2,Plain,Drama|Romance", "3,Empty (2001),,x", "4,Golden (1995),Comedy", "5,Short",
]


def test_movie_tags_by_year_counts_rules(spark, scratch):
    write_tables(spark, scratch, {"movie_lines": landed_rows(MOVIES, "movies/a.csv")})
    assert sorted(rows_of(movies.movie_tags_by_year(spark, scratch))) == [
        ("", "drama and romance", 1), ("1995", "comedy", 2), ("1995", "documentary in 1995", 1), ("1995", "gold", 2),
        ("2001", "missing genres", 1),
    ]


def test_counts_need_only_leading_fields(spark, scratch):
    rows = landed_rows(["1,Ann,Female,30,p", "2,Bo,Male", "3,Cy,,,7", "4,Di,,,", "5"], "voters/a.csv")
    write_tables(spark, scratch, {"voter_lines": rows + rows[:2]})
    assert sorted(rows_of(voters.gender_counts(spark, scratch))) == [("", 1), ("Female", 1), ("Male", 1)]
    rows = landed_rows(["R1,i,5,long text, with commas", "R1", ",i,5", ",,,", ""], "reviews/a.csv")
    write_tables(spark, scratch, {"review_lines": rows})
    assert sorted(rows_of(reviews.repeated_review_ids(spark, scratch))) == [("", 2), ("R1", 2)]
    plan = voters.gender_counts(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "substring_index" in plan[plan.rindex("Aggregate"):]


def test_genre_pairs_ignore_order_and_repeats(spark, scratch):
    lines = ["1,A,Drama|Mystery|Romance", "2,B,Romance|Drama", "3,C,|Drama||Drama|", "4,D,drama|Drama", "5,E"]
    write_tables(spark, scratch, {"movie_lines": landed_rows(lines, "movies/a.csv")})
    assert sorted(rows_of(movies.genre_pair_counts(spark, scratch))) == [
        ("Drama", "Mystery", 1), ("Drama", "Romance", 2), ("Drama", "drama", 1), ("Mystery", "Romance", 1)]


def test_collocations_of_repeated_lost_and_short_lines(spark, scratch):
    rows = landed_rows(["a a a", None, "", "b", "a b"], "corpus/a.txt")
    write_tables(spark, scratch, {"corpus_lines": rows + rows[:2]})
    assert sorted(rows_of(phrases.word_collocations(spark, scratch))) == [("a", "a", 2, 1.0), ("a", "b", 1, 1.0)]
    write_tables(spark, scratch, {"corpus_lines": rows[1:4]})
    assert rows_of(phrases.word_collocations(spark, scratch)) == []


def test_search_index_weights_and_search(spark, scratch):
    rows = landed_rows(["cat dog", "cat cat"], "corpus/a.txt") + landed_rows(["cat"], "corpus/b.txt") + landed_rows([" "], "corpus/c.txt")
    write_tables(spark, scratch, {"corpus_lines": rows})
    entries = search_index.corpus_search_index(spark, scratch)
    assert sorted(rows_of(entries)) == [
        ("cat", "corpus/a.txt", 3, 2, 0.0), ("cat", "corpus/b.txt", 1, 2, 0.0),
        ("dog", "corpus/a.txt", 1, 1, pytest.approx(math.log(2) / 4))]
    search_index.write_index(entries, f"{scratch}/index")
    assert [row.file_path for row in search_index.search(spark, f"{scratch}/index", "dog").collect()] == ["corpus/a.txt"]


def test_catalogue_reads_quoted_titles(spark, scratch):
    lines = [
        '7,"Postman, The (1994)",Drama|Comedy', "8,The Postman (1994),|Drama||War", '7,"Postman, The (1994)"',
        '9,"Say ""Hi"", Ann",(no genres listed)', '10,"Open, half,War', '11,"A"b,War', "x1,Bad id,War", "12,,War", "13", '14,"",War',
        "15,Plain,,War",
    ]
    rows = landed_rows(lines, "movies/a.csv")
    write_tables(spark, scratch, {"movie_lines": rows + rows[:1]})
    assert sorted(rows_of(catalogue.movie_catalogue(spark, scratch))) == [
        ('"A"b', "11", "War", 1), ('"Open', "10", " half", 1), ("Plain", "15", "", 1),
        ('Say "Hi", Ann', "9", "", 1), ("The Postman (1994)", "7|8", "Comedy|Drama|War", 3)]


def test_neighbouring_words_stay_within_lines(spark, scratch):
    write_tables(spark, scratch, {"corpus_lines": landed_rows(["a a a b", "b", "", "b a", "A b"], "corpus/a.txt")})
    assert sorted(rows_of(phrases.word_collocations(spark, scratch))) == [
        ("A", "b", 1, 5 / 2), ("a", "a", 2, 10 / 9), ("a", "b", 1, 5 / 6), ("b", "a", 1, 5 / 3)]


@pytest.mark.parametrize("stretch", [4, coverage.STRETCH_BYTES])
def test_missing_bytes_of_landed_files(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(coverage, "STRETCH_BYTES", stretch)
    def rows(name, *lines):
        return [(f"corpus/{name}", at, line, None) for at, line in lines]
    tables = {name: [] for name in TABLES}
    tables["corpus_lines"] = [
        *rows("whole", (0, "abc"), (4, "é"), (7, "")),
        *rows("gaps", (3, "a"), (5, None), (9, None), (20, "a long line of words"), (24, None), (26, "b"), (45, "c"), (45, "c")),
        *rows("cut", (0, "ab"), (3, None), (8, None)), *rows("lost", (0, None)), *rows("_hidden", (9, "a")),
    ]
    write_tables(spark, scratch, tables)
    assert sorted(rows_of(coverage.missing_byte_ranges(spark, scratch)), key=repr) == [
        ("corpus_lines", "corpus/cut", 3, None, 2), ("corpus_lines", "corpus/gaps", 0, 3, 0),
        ("corpus_lines", "corpus/gaps", 41, 45, 0), ("corpus_lines", "corpus/gaps", 5, 20, 2),
        ("corpus_lines", "corpus/lost", 0, None, 1)]
