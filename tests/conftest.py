"""Shared fixtures: a local Spark session and helpers to build landed tables."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Sequence
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrame, SparkSession

LANDED_SCHEMA = "file_path STRING, byte_offset BIGINT, line STRING, ingested_at TIMESTAMP"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linetally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def landed_rows(
    lines: Sequence[str | None],
    file_path: str = "data/part-000.csv",
    ingested_at: datetime | None = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc),
) -> list[tuple]:
    """Rows of one landed file: byte offsets follow the UTF-8 lengths of the lines and their LF."""
    rows, offset = [], 0
    for line in lines:
        rows.append((file_path, offset, line, ingested_at))
        offset += len((line or "").encode("utf-8")) + 1
    return rows


def landed(spark: SparkSession, lines: Sequence[str | None], **kw) -> DataFrame:
    return spark.createDataFrame(landed_rows(lines, **kw), LANDED_SCHEMA)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Writes landed rows as ``<folder>/<table>.parquet`` folders, the layout the jobs read."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
