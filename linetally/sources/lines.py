"""One entry point for the clean line set, from either kind of input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.landed import input_lines
from linetally.sources.text_files import read_text_lines

INPUT_FORMATS = ("landed", "text")


def read_lines(spark: SparkSession, path: str, input_format: str = "landed") -> DataFrame:
    """``file_path``, ``byte_offset``, ``line`` from a landed Parquet table or text files.

    Landed tables go through ``input_lines``; text files are read as Spark's
    line reader splits them and have no byte offsets (NULL).
    """
    if input_format == "landed":
        return input_lines(spark.read.parquet(path))
    if input_format == "text":
        return read_text_lines(spark, path).select("file_path", F.lit(None).cast("long").alias("byte_offset"), "line")
    raise ValueError(f"input_format must be one of {', '.join(INPUT_FORMATS)}")
