"""Hand-worked cases run end to end from text files through the runner.

All lines are invented for these tests.
"""

from __future__ import annotations

import os

import pytest

from linetally.plans.runner import JobFailed, run_report
from tests.test_golden import MOVIES, READINGS, REVIEWS, TEXT, TEXT_COUNTS, VOTERS


def write_lines(folder: str, lines: list[str]) -> str:
    os.makedirs(folder)
    with open(f"{folder}/input.txt", "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    return folder


def output_of(folder: str) -> list[str]:
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    text = "".join(open(f"{folder}/{n}", encoding="utf-8", newline="").read() for n in parts)
    return text.split("\n")[:-1]


CASES = [
    ("word_count", TEXT, [f"{k}\t{v}" for k, v in TEXT_COUNTS]),
    ("word_count_with_average", TEXT, [f"{k}\t{v}" for k, v in TEXT_COUNTS] + ["Average\t6"]),
    ("long_word_count", TEXT, ["no of Count : \t5"]),
    (
        "min_temperature_by_year",
        READINGS,
        ["\t4", "01990\t3", "1990\t-5", "1991\t7", "2000\t2147483647", "2001\t-2147483648", "999\t0"],
    ),
    ("female_voter_count_lenient", VOTERS + ["1,A"], ["Total female voters : \t3"]),
    (
        "review_counts",
        REVIEWS,
        ["\t2", "r1\t1", "r10\t1", "r2\t2", "reviewID\t1", "Total unique reviews : \t5"],
    ),
    (
        "movie_report",
        MOVIES,
        [
            "Documentry\t2",
            "Drama_Romance\t2",
            "Gold Dust (1988)\t1",
            "Gold Dust (1988) : Comedy\t1",
            "Golden Hour (1999)\t1",
            "Missing\t1",
            "Paper Kites (1995) : Comedy|Drama|Romance\t2",
            "Total documentry movie in 1995 : \t0",
            "Total missing genres : \t1",
            "Total drama and romance both count : \t2",
        ],
    ),
]


@pytest.mark.parametrize("job,lines,expected", CASES, ids=[c[0] for c in CASES])
def test_job_on_text_files(spark, scratch, job, lines, expected):
    source = write_lines(f"{scratch}/in", lines)
    written = run_report(spark, job, source, f"{scratch}/out", input_format="text")
    assert output_of(f"{scratch}/out") == expected
    assert written == len(expected)


def test_strict_job_on_text_files_fails_and_writes_nothing(spark, scratch):
    source = write_lines(f"{scratch}/in", VOTERS + ["1,A"])
    with pytest.raises(JobFailed):
        run_report(spark, "female_voter_count", source, f"{scratch}/out", input_format="text")
    assert not os.path.exists(f"{scratch}/out")


def test_failed_strict_job_leaves_an_earlier_report_alone(spark, scratch):
    good, bad = write_lines(f"{scratch}/good", VOTERS), write_lines(f"{scratch}/bad", VOTERS + ["1,A"])
    run_report(spark, "female_voter_count", good, f"{scratch}/out", input_format="text")
    before = sorted(os.listdir(f"{scratch}/out")), output_of(f"{scratch}/out")
    with pytest.raises(JobFailed):
        run_report(spark, "female_voter_count", bad, f"{scratch}/out", input_format="text")
    assert (sorted(os.listdir(f"{scratch}/out")), output_of(f"{scratch}/out")) == before
