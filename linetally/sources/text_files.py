"""Plain text files as a line dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (a file, folder or glob).

    Lines end at LF, CR or CRLF; files whose names start with ``_`` or ``.`` are
    skipped and compressed files are read by extension, as Hadoop's line reader
    does. Malformed UTF-8 becomes U+FFFD. Partition folders such as ``y=1/``
    would add columns, so only the text column is kept. Columns: ``file_path``,
    ``line``.
    """
    raw = spark.read.text(path)
    return raw.select(F.input_file_name().alias("file_path"), F.make_valid_utf8(F.col("value")).alias("line"))
