"""The movie report against a plain-Python statement of its rules on random catalogues.

All catalogue lines are generated for the test.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.operators.reports import numbered_report
from linetally.plans import movies
from linetally.sources.landed import input_lines
from tests.conftest import landed, rows_of
from tests.test_functions import java_split

TITLE_WORDS = ["Gold", "Golden", "gold", "Missing", "Documentary", "Drama_Romance", "1995", "Zed", "A"]
GENRES = ["Comedy", "Documentary", "Drama|Romance", "Romance|Drama", "Comedy|Documentary", "", "War", "Drama|Mystery"]


def python_report(lines: list[str]) -> list[tuple[str, int]]:
    counts: Counter[str] = Counter()
    for line in lines:
        f = java_split(line)
        if len(f) < 3:
            continue
        title, genres = f[1], f[2]
        if "Comedy" in genres:
            counts[f"{title} : {genres}"] += 1
        if "Documentary" in genres and "1995" in title:
            counts["Documentry"] += 1
        if "Gold" in title:
            counts[title] += 1
        if "Drama|Romance" in genres:
            counts["Drama_Romance"] += 1
        if genres == "":
            counts["Missing"] += 1
    out, footers = [], {"Documentary": 0, "Missing": 0, "Drama_Romance": 0}
    for key in sorted(counts, key=lambda k: k.encode("utf-8")):
        if not all(term in key for term in footers):
            out.append((key, counts[key]))
        for term in footers:
            if term in key:
                footers[term] = counts[key]
    return out + [(label, footers[term]) for label, term in movies.FOOTERS]


line = st.builds(
    lambda i, words, genres, tail: f"{i},{' '.join(words)},{genres}{tail}",
    st.integers(0, 99),
    st.lists(st.sampled_from(TITLE_WORDS), min_size=1, max_size=3),
    st.sampled_from(GENRES),
    st.sampled_from(["", ",x", ","]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, max_size=25))
def test_movie_report_matches_the_rules(spark, lines):
    report = numbered_report(movies.movie_report(input_lines(landed(spark, lines))))
    got = [(k, v) for _, k, v in sorted(rows_of(report))]
    assert got == python_report(lines)
