"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, tables folder) whose result is written as Parquet and read
again as the next one's documents. All but the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import language_id, line_dedup, mixing, ngram_join, packing
from linetally.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents whose language is recognised; NULL texts go, repeated rows are judged alike."""
    return language_id.in_known_language(spark, docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages that repeat earlier ones; documents that lose all their text go, NULL and empty texts stay."""
    found = line_dedup.without_repeated_lines(docs).where(r"n_removed = 0 OR text RLIKE '\\S'")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; texts without words are no duplicates."""
    return ngram_join.one_of_each(spark, docs).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources until the sources have their target weights; texts without words come once."""
    return mixing.mixed(docs, keep_text=True)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences; a NULL text is an empty one."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table; results between stages go to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
