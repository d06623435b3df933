"""Whether an output folder would overwrite the input it is made from."""

from __future__ import annotations

import os
from fnmatch import fnmatch

from pyspark.sql import SparkSession


def _places(spark: SparkSession, path: str) -> list[str]:
    """The path with its file system spelled out, and whatever it matches if it is a glob."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [files.makeQualified(hadoop_path), *(status.getPath() for status in files.globStatus(hadoop_path) or [])]
    return [_resolved(place.toString()) for place in found]


def _resolved(place: str) -> str:
    return "file:" + os.path.realpath(place[5:]) if place.startswith("file:") else place.rstrip("/")


def _parents(place: str) -> list[str]:
    parts = place.split("/")
    return ["/".join(parts[:n]) for n in range(1, len(parts) + 1)]


def overlaps(spark: SparkSession, source: str, output: str) -> bool:
    """True when one path is the other, lies inside it, or is matched by it as a glob."""
    for a in _places(spark, source):
        for b in _places(spark, output):
            if a in _parents(b) or b in _parents(a) or any(fnmatch(parent, a) for parent in _parents(b)):
                return True
    return False


def refuse_overlap(spark: SparkSession, sources: list[str], output: str) -> None:
    if any(overlaps(spark, source, output) for source in sources):
        raise ValueError("the output path overlaps the input path")
