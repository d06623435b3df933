"""The report builders on typed columns, e.g. from a real CSV reader with quoting."""

from __future__ import annotations

from linetally.operators.reports import footer_only_report, numbered_report
from linetally.plans import movies, readings, reviews, voters
from tests.conftest import rows_of


def report(df):
    return [(k, v) for _, k, v in sorted(rows_of(df))]


def test_movie_report_from_csv_with_quotes(spark, scratch):
    # Catalogue lines made up for this test.
    path = f"{scratch}/movies.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('movieId,title,genres\n1,"Long Wait, The (1995)",Comedy\n2,Gold Dust (1988),Comedy\n')
    rows = spark.read.csv(path, header=True, schema="movieId INT, title STRING, genres STRING")
    got = report(numbered_report(movies.movie_fields_report(rows), strict=True))
    assert got == [
        ("Gold Dust (1988)", 1),
        ("Gold Dust (1988) : Comedy", 1),
        ("Long Wait, The (1995) : Comedy", 1),
        ("Total documentry movie in 1995 : ", 0),
        ("Total missing genres : ", 0),
        ("Total drama and romance both count : ", 0),
    ]


def test_record_reports_from_typed_rows(spark):
    temps = spark.createDataFrame([("1990", 5), ("1990", -3), ("1991", 0)], "year STRING, temperature INT")
    assert report(numbered_report(readings.yearly_minimums(temps), strict=True)) == [("1990", -3), ("1991", 0)]
    missing = spark.createDataFrame([("1990", None)], "year STRING, temperature INT")
    assert report(numbered_report(readings.yearly_minimums(temps.unionByName(missing)), strict=True)) == []
    genders = spark.createDataFrame([("Female",), ("Male",), ("Female",)], "gender STRING")
    assert report(footer_only_report(voters.female_count_report(genders), strict=True)) == [
        ("Total female voters : ", 2)
    ]
    ids = spark.createDataFrame([("r1",), ("r1",), ("r2",)], "review_id STRING")
    assert report(numbered_report(reviews.id_count_report(ids))) == [
        ("r1", 2),
        ("r2", 1),
        ("Total unique reviews : ", 2),
    ]
