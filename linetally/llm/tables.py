"""Reading the document tables, cutting lineage in the shared checkpoint folder, and batches for Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linetally.session import checkpoint_dir

BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs planned in this block send Python at most ``rows`` rows at once, so that whole texts take little memory."""
    before = spark.conf.get(BATCH_ROWS_CONF)
    spark.conf.set(BATCH_ROWS_CONF, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS_CONF, before)
