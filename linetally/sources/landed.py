"""Landed line tables and the clean line set every job reads.

A landed table has one row per line of a text file as it arrived:
``file_path`` (``dataset/file name``), ``byte_offset`` of the line's first
byte, ``line`` without its LF (NULL if lost) and ``ingested_at``. Rows that
agree on ``(file_path, byte_offset)`` are copies of one landed line.

``input_lines`` gives what a file-based reader would have seen: each line once,
hidden files (names starting with ``.`` or ``_``) left out, lost lines left
out, the byte order mark of a file's first line and one trailing CR removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMA = "file_path STRING, byte_offset BIGINT, line STRING, ingested_at TIMESTAMP"

# The five landed tables, one per input of the report jobs.
TABLES = ("corpus_lines", "reading_lines", "voter_lines", "review_lines", "movie_lines")

LINE_KEY = ("file_path", "byte_offset")

BOM = "\ufeff"


def table_file(table: str) -> str:
    """File name of a landed table inside a folder of tables."""
    return f"{table}.parquet"


def landed_table(tables_dir: str, table: str) -> str:
    """Path of a landed table stored as ``<tables_dir>/<table>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{table_file(table)}"


def read_landed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read a landed table from a folder of Parquet tables."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landed_table(tables_dir, table))


def visible_file(file_path: Column | str = "file_path") -> Column:
    """False for hidden files, whose name after the last ``/`` starts with ``.`` or ``_``."""
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    name = F.substring_index(path, "/", -1)
    return ~(name.startswith(".") | name.startswith("_"))


def clean_line(line: Column | str = "line", byte_offset: Column | str = "byte_offset") -> Column:
    """The line as a reader sees it: no BOM at offset 0 and no single trailing CR."""
    line = F.col(line) if isinstance(line, str) else line
    offset = F.col(byte_offset) if isinstance(byte_offset, str) else byte_offset
    no_bom = F.when((offset == 0) & line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def leading_fields(line: Column, fields: int) -> Column:
    """The line's first comma-separated fields, with one more in place of all others that aren't empty.

    Its first ``fields`` fields, and whether it has that many, are those of the whole line.
    """
    kept = F.substring_index(line, ",", fields)
    rest = F.rtrim(F.substr(line, F.length(kept) + 1), F.lit(","))
    return F.when(rest == "", F.substr(line, F.lit(1), F.length(kept) + 1)).otherwise(F.concat(kept, F.lit(",+")))


def line_values(landed: DataFrame, **values: Column) -> DataFrame:
    """What ``values`` say of each input line, from its clean text, ``line``, and its other columns, with its ``file_path`` and ``byte_offset``.

    Each line counts once, as in ``input_lines``, but copies are removed after the values are
    worked out, so only these are shuffled and not the text.
    """
    kept = landed.where(F.col("line").isNotNull() & visible_file())
    cleaned = kept.withColumn("line", clean_line())
    return cleaned.select(*LINE_KEY, *[value.alias(name) for name, value in values.items()]).distinct()


def input_lines(landed: DataFrame, fields: int | None = None) -> DataFrame:
    """Distinct visible, non-lost lines with their text cleaned.

    Columns: ``file_path``, ``byte_offset``, ``line``. Copies agree in every
    column, so grouping on all three equals grouping on the line key. It runs
    as a hash aggregate with a map-side partial step: copies that share a scan
    task collapse before the shuffle, so even a line landed a million times
    sends at most one row per task to the reducer that owns it. The byte
    offset in the key spreads a hot file evenly over the reducers. Jobs that need only the first
    ``fields`` fields ask for them, so that long lines stay out of the shuffle.
    """
    kept = landed.where(F.col("line").isNotNull() & visible_file())
    line = clean_line() if fields is None else leading_fields(clean_line(), fields)
    return kept.select(*LINE_KEY, line.alias("line")).distinct()
