"""Search index of the corpus: which files hold a word, how often, and how characteristic it is of each.

The index is a Parquet table sorted by word, so that a search reads only the
row groups whose range of words holds the one it asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import tokens
from linetally.plans.corpus import corpus_lines
from linetally.plans.sql import tokens_cte
from linetally.session import checkpoint_dir, scratch_path


def index_entries(lines: DataFrame) -> DataFrame:
    """One row per token and file that holds it.

    ``weight`` is the token's share of the file's tokens times the logarithm of
    how many files there are for each that holds it; 0 for a token of all files.
    """
    checkpoint_dir(lines.sparkSession)
    pairs = lines.select("file_path", F.explode(tokens("line")).alias("key"))
    pairs = pairs.groupBy("key", "file_path").agg(F.count("*").alias("occurrences")).checkpoint()
    holders = pairs.groupBy("key").agg(F.count("*").alias("files"))
    sizes = pairs.groupBy("file_path").agg(F.sum("occurrences").alias("size"))
    rarity = F.log(F.lit(float(sizes.count())) / F.col("files"))
    return pairs.join(holders, "key").join(sizes, "file_path").select(
        "key", "file_path", "occurrences", "files", (F.col("occurrences") / F.col("size") * rarity).alias("weight"))


def write_index(entries: DataFrame, path: str) -> None:
    """Writes the entries to a new folder in order of their keys; an existing folder is an error."""
    ordered = entries.repartitionByRange("key", "file_path").sortWithinPartitions("key", "file_path")
    ordered.write.parquet(path)


def search(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index entries of one word, most characteristic files first."""
    return spark.read.parquet(path).where(F.col("key") == word).orderBy(F.desc("weight"), "file_path")


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the index of the whole corpus under the shared checkpoint folder and returns its rows."""
    path = scratch_path(spark, "search-index")
    write_index(index_entries(corpus_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


SEARCH_INDEX_SQL = f"""WITH {tokens_cte("corpus_lines")}, pairs AS (
    SELECT token AS key, file_path, count(*) AS occurrences FROM toks GROUP BY token, file_path
)
SELECT key, file_path, occurrences::BIGINT AS occurrences, count(*) OVER (PARTITION BY key)::BIGINT AS files,
       occurrences / sum(occurrences) OVER (PARTITION BY file_path)
       * ln((SELECT count(DISTINCT file_path) FROM pairs) / count(*) OVER (PARTITION BY key)) AS weight
FROM pairs"""
