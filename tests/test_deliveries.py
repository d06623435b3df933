"""Delivered text files: cutting them into lines, landing them, counting their words and reporting on each delivery."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from linetally.plans import deliveries
from linetally.sources.delivered import land_files, lay_out, lines_of_files

# Files made up for this test; some hold deliberately broken UTF-8, other line ends and malformed records.
FILES = {
    "corpus/d1/a.txt": "﻿one two\r\nthree\rone\n\nété Average".encode(),
    "corpus/d1/b.txt": b"bad \xff\xe2\x82 byte\x0bx\n",
    "corpus/d1/.a.txt.swp": b"hidden",
    "corpus/d2/c.txt": b"",
    "corpus/d3/_c.txt": b"hidden",
    "corpus/d4/m.txt": "﻿".encode(),
    "readings/d1/a.csv": b"1990,5\n1990,-7,x\r\n01990,+3",
    "readings/d2/a.csv": b"1990,5\n",
    "readings/d2/b.csv": b"1990,NA\n",
    "voters/d1/a.csv": b"1,A,Female\r2,B,female\r1,A,Female",
    "voters/d2/a.csv": b"1,A",
    "reviews/d1/a.csv": b"R1,i,5,a\nR1,i,5,a\n,x\n\n",
    "reviews/d2/a.csv": b",,,\n",
    "movies/d1/a.csv": b"1,Gold (1995),Documentary\n2,X (2000),Drama|Romance\n3,Y,,z\n",
    "movies/d2/a.csv": b"1,Gold (1995),\n",
}
LINES = {
    "corpus/d1/a.txt": [(0, "one two"), (12, "three"), (18, "one"), (22, ""), (23, "été Average")],
    "corpus/d1/b.txt": [(0, "bad �� byte\x0bx")],
}


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([(path, bytearray(content)) for path, content in FILES.items()], "file_path STRING, content BINARY")


def test_lines_have_their_byte_positions(files):
    found = {}
    for r in lines_of_files(files).collect():
        found.setdefault(r.file_path, []).append((r.byte_offset, r.line))
    assert {path: sorted(found[path]) for path in LINES} == LINES
    assert not {"corpus/d2/c.txt", "corpus/d3/_c.txt", "corpus/d4/m.txt", "corpus/d1/.a.txt.swp"} & set(found)


def test_landing_a_file_again_adds_nothing(files, scratch):
    once = land_files(files.where("file_path LIKE 'corpus%'"), f"{scratch}/landed").count()
    both = land_files(files, f"{scratch}/landed")
    n = both.count()
    assert 0 < once < n and land_files(files, f"{scratch}/landed").count() == n
    assert both.where("ingested_at IS NULL").isEmpty() and {r[0] for r in both.select("dataset").distinct().collect()} == {p.split("/")[0] for p in FILES}


def test_files_are_laid_out_byte_for_byte(files, scratch):
    assert lay_out(files, f"{scratch}/out") == len(FILES)
    for path, content in FILES.items():
        with open(f"{scratch}/out/{path}", "rb") as f:
            assert f.read() == content


def test_reports_of_deliveries(files, scratch):
    found = {}
    for r in deliveries.reports_of_deliveries(files, f"{scratch}/reports").collect():
        found.setdefault((r.delivery, r.job), []).append((r.pos, r.key, r.value))
    words = sorted(Counter("one two three one été Average bad �� byte\x0bx".split(" ")).items(), key=lambda x: x[0].encode())
    numbered = [(k, *row) for k, row in enumerate(words, start=1)]
    failed = [(0, None, None)]
    assert {k: sorted(v, key=lambda row: row[0]) for k, v in found.items()} == {
        ("corpus/d1", "word_count"): numbered,
        ("corpus/d1", "word_count_with_average"): [*numbered, (len(words) + 1, "Average", 4)],
        ("corpus/d1", "long_word_count"): [(1, "no of Count : ", 5)],
        **{(d, "word_count_with_average"): [(1, "Average", 0)] for d in ("corpus/d2", "corpus/d4")},
        **{(d, "long_word_count"): [(1, "no of Count : ", 0)] for d in ("corpus/d2", "corpus/d4")},
        ("readings/d1", "min_temperature_by_year"): [(1, "01990", 3), (2, "1990", -7)],
        ("readings/d2", "min_temperature_by_year"): failed,
        ("voters/d1", "female_voter_count"): [(1, "Total female voters : ", 2)],
        ("voters/d2", "female_voter_count"): failed,
        ("reviews/d1", "review_counts"): [(1, "", 2), (2, "R1", 2), (3, "Total unique reviews : ", 2)],
        ("reviews/d2", "review_counts"): failed,
        ("movies/d1", "movie_report"): [
            (1, "Documentry", 1), (2, "Drama_Romance", 1), (3, "Gold (1995)", 1), (4, "Missing", 1),
            (5, "Total documentry movie in 1995 : ", 0), (6, "Total missing genres : ", 1), (7, "Total drama and romance both count : ", 1)],
        ("movies/d2", "movie_report"): failed,
    }


def test_word_count_of_delivered_files(spark, data_dir):
    """The job on the laid-out files counts the same as plain Python does on their bytes."""
    counts = Counter()
    for r in deliveries.read_files(spark, f"{data_dir}/odd").collect():
        if r.file_path.startswith("corpus/") and r.file_path.rsplit("/", 1)[1][0] not in "._":
            text = bytes(r.content).decode("utf-8", "replace").removeprefix("﻿")
            counts.update(re.findall(r"[^ \t\n\r\f]+", text))
    expected = [(k, *row) for k, row in enumerate(sorted(counts.items(), key=lambda x: x[0].encode()), start=1)]
    assert sorted(map(tuple, deliveries.word_count_text_files(spark, f"{data_dir}/odd").collect())) == expected
