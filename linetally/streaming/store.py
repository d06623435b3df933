"""A stored key/value table kept as one Parquet partition of partial results per batch.

Under the table folder lie ``values`` (each batch's own totals, and how many
rows of it had landed), ``lines`` and ``files`` (what the batch counted) and
``rejects`` (the lines it set aside), all partitioned by ``batch``. Merging a
batch writes its partitions anew, so merging it again changes nothing; reading
combines the batches' totals per key. ``values`` is written last: a batch whose
merge was stopped is still due, and its next merge replaces what was left.
A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMBINERS = {"sum": F.sum, "min": F.min}

SCHEMAS = {
    "values": "key STRING, value BIGINT, landed BIGINT, batch STRING",
    "lines": "file_path STRING, byte_offset BIGINT, batch STRING",
    "files": "file_path STRING, batch STRING",
    "rejects": "file_path STRING, byte_offset BIGINT, line STRING, reason STRING, batch STRING",
}


class KeyValueStore:
    """A folder holding a ``key``/``value`` table and the batches it is made of."""

    def __init__(self, spark: SparkSession, path: str, combine: str):
        if combine not in COMBINERS:
            raise ValueError(f"combine must be one of {sorted(COMBINERS)}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine

    def stored(self, part: str) -> DataFrame:
        """The rows of ``values``, ``lines``, ``files`` or ``rejects``; none before the first merge.

        Every batch also has a row without a key or file, so that one without lines has partitions too.
        """
        try:
            return self.spark.read.schema(SCHEMAS[part]).parquet(f"{self.path}/{part}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS[part]).where(F.lit(False))  # joins with it are planned away

    def replace(self, part: str, rows: DataFrame, landed: dict[str, int | None]) -> None:
        """Writes the partitions of the batches named in ``landed`` anew from ``rows``; others stay."""
        marks = rows.sparkSession.createDataFrame(list(landed.items()), "batch STRING, landed BIGINT")
        if part != "values":
            marks = marks.select("batch")
        rows = rows.unionByName(marks, allowMissingColumns=True)
        if len(landed) > 1:
            rows = rows.hint("rebalance", "batch")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").parquet(f"{self.path}/{part}")

    def combined(self, value: Column | str) -> Column:
        """Aggregate: the table's value of a key from several ``value``."""
        return COMBINERS[self.combine](value).cast("long").alias("value")

    def read(self) -> DataFrame:
        """The table after all merged batches, one row per key."""
        return self.stored("values").where("key IS NOT NULL").groupBy("key").agg(self.combined("value"))

    def merged(self) -> dict[str, int | None]:
        """The merged batches, each with how many rows of it had landed."""
        return {row.batch: row.landed for row in self.stored("values").where("key IS NULL").select("batch", "landed").collect()}

    def rejects(self) -> DataFrame:
        """The lines that merges set aside, each with its reason."""
        return self.stored("rejects").where("file_path IS NOT NULL")

    def not_in_others(self, lines: DataFrame, files: DataFrame, batches: Iterable[str]) -> DataFrame:
        """``lines`` without those that batches other than ``batches`` have counted.

        Reads the line keys only of batches that share one of ``files``, which name
        every ``file_path`` of ``lines``, so that ``lines`` need not be worked out for it.
        """
        other = ~F.col("batch").isin(list(batches))
        shared = self.stored("files").where(other).join(files.select("file_path").distinct(), "file_path", "left_semi")
        names = [row.batch for row in shared.select("batch").distinct().collect()]
        if not names:
            return lines
        counted = self.stored("lines").where(F.col("batch").isin(names)).select("file_path", "byte_offset")
        return lines.join(counted, ["file_path", "byte_offset"], "left_anti")
