"""Text files that arrive as rows of their path and exact bytes: cut into lines, landed, or laid out in a folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.landed import BOM, LANDED_SCHEMA, visible_file

FILES_TABLE = "text_files"
LINES_AT_ONCE = 20_000


def read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path`` (``dataset/delivery/name``) and ``content`` of every delivered file."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{FILES_TABLE}.parquet").select("file_path", "content")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mark = BOM.encode()
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, start = content.as_py() or b"", 0
            pieces = data.splitlines(keepends=True) if data != mark else []
            for first in range(0, len(pieces), LINES_AT_ONCE):
                offsets, lines = [], []
                for piece in pieces[first:first + LINES_AT_ONCE]:
                    text = piece.rstrip(b"\r\n")
                    offsets.append(start)
                    lines.append((text if start else text.removeprefix(mark)).decode("utf-8", "replace"))
                    start += len(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(lines), pa.string()), pa.array(offsets, pa.int64()), pa.array(lines, pa.string())],
                    names=["file_path", "byte_offset", "line"])


def lines_of_files(files: DataFrame) -> DataFrame:
    """``file_path``, ``byte_offset`` and ``line`` of all files that aren't hidden.

    Lines end at LF, CR, CRLF or the file's end. A byte order mark at a file's start isn't part of the first line, and
    each broken UTF-8 sequence reads as U+FFFD. A file is one row, so it is cut by one task.
    """
    return files.where(visible_file()).select("file_path", "content").mapInArrow(_lines, "file_path STRING, byte_offset BIGINT, line STRING")


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Appends the lines of files that ``folder`` doesn't have yet, and returns all lines landed there.

    Each dataset is a Parquet partition of its own, and each line keeps the time at which it landed.
    """
    spark = files.sparkSession

    def landed() -> DataFrame:
        try:
            return spark.read.schema(f"{LANDED_SCHEMA}, dataset STRING").parquet(folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], f"{LANDED_SCHEMA}, dataset STRING")

    new = files.join(landed().select("file_path").distinct(), "file_path", "left_anti")
    lines = lines_of_files(new).withColumn("ingested_at", F.current_timestamp())
    lines.withColumn("dataset", F.substring_index("file_path", "/", 1)).write.mode("append").partitionBy("dataset").parquet(folder)
    return landed()


def lay_out(files: DataFrame, folder: str) -> int:
    """Writes each file under ``folder`` byte for byte, from the tasks that hold them; returns the number of files.

    A file appears under its name only when it is whole, so a task that is run again does no harm.
    """
    target = "file://" + folder.removeprefix("file:") if folder.startswith(("/", "file:/")) and not folder.startswith("file://") else folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                parent, name = f"{root}/{path}".rsplit("/", 1)
                store.create_dir(parent, recursive=True)
                unfinished = f"{parent}/.{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(content.as_py())
                store.move(unfinished, f"{parent}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["n"])

    return files.select("file_path", "content").mapInArrow(write, "n BIGINT").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
