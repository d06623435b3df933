"""The command line in its own process: exit status and written output."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import LANDED_SCHEMA, landed_rows

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run(
        [sys.executable, "-m", "linetally", *args, "--master", "local[2]"],
        cwd=REPO,
        capture_output=True,
        text=True,
        timeout=600,
    )


def test_exit_status(spark, scratch):
    # Voter lines made up for this test; the second table has a record without a gender field.
    good = f"{scratch}/good.parquet"
    bad = f"{scratch}/bad.parquet"
    spark.createDataFrame(landed_rows(["1,A,Female", "2,B,Male"], "voters/a.csv"), LANDED_SCHEMA).write.parquet(good)
    spark.createDataFrame(landed_rows(["1,A,Female", "2,B"], "voters/a.csv"), LANDED_SCHEMA).write.parquet(bad)
    done = run_cli("female_voter_count", good, f"{scratch}/out")
    assert done.returncode == 0, done.stderr[-2000:]
    part = [n for n in sorted(os.listdir(f"{scratch}/out")) if n.startswith("part-")]
    assert "".join(open(f"{scratch}/out/{n}", encoding="utf-8").read() for n in part) == "Total female voters : \t1\n"
    failed = run_cli("female_voter_count", bad, f"{scratch}/failed")
    assert failed.returncode == 1
    assert not os.path.exists(f"{scratch}/failed")
    assert run_cli("female_voter_count", good, f"{good}/inside").returncode == 1
