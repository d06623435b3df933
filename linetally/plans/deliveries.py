"""Jobs on delivered text files: the word count of a folder, and all strict reports of every delivery.

A delivery is a folder ``dataset/delivery`` of text files. Its reports are those its dataset's jobs give for its lines
alone. Instead of running thousands of small jobs, each report is computed for all deliveries at once, grouped by
delivery; a malformed line fails its own delivery's report and no other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import byte_length, field, has_fields
from linetally.operators.aggregates import last_matching
from linetally.operators.reports import number_rows
from linetally.operators.transforms import contains_all, tokenize
from linetally.plans import corpus, movies, readings, reviews, voters
from linetally.plans.runner import run_report
from linetally.session import scratch_path
from linetally.sources.delivered import land_files, lay_out, lines_of_files, read_files
from linetally.sources.landed import visible_file
from linetally.sources.reports import read_report_lines, report_text

ROWS = ("delivery", "job", "section", "key", "value")


def delivery(file_path: str = "file_path") -> Column:
    return F.substring_index(file_path, "/", 2)


def _rows(df: DataFrame, job: str, section: int = 0, key: Column | str = "key", value: str = "value") -> DataFrame:
    key = F.col(key) if isinstance(key, str) else key
    return df.select("delivery", F.lit(job).alias("job"), F.lit(section).alias("section"), key.alias("key"), F.col(value).cast("long").alias("value"))


def _footers(deliveries: DataFrame, found: DataFrame, job: str, labelled: list[tuple[str, str]]) -> list[DataFrame]:
    """A footer row per label for every delivery, 0 for those without a row in ``found``."""
    all_of_them = deliveries.join(found, "delivery", "left").fillna(0)
    return [_rows(all_of_them, job, n, F.lit(label), column) for n, (label, column) in enumerate(labelled, start=1)]


def _corpus(lines: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    counts = tokenize(lines, keep=("delivery",), with_position=False).groupBy("delivery", F.col("token").alias("key")).agg(F.count("*").alias("value"))
    long = F.when(byte_length("key") >= corpus.LONG_WORD_BYTES, F.col("value"))
    sums = counts.groupBy("delivery").agg(F.expr(f"sum(value) div {corpus.AVERAGE_DIVISOR}").alias("half"), F.sum(long).alias("long"))
    return [
        _rows(counts, "word_count"), _rows(counts, "word_count_with_average"),
        *_footers(deliveries, sums, "word_count_with_average", [(corpus.AVERAGE_LABEL, "half")]),
        *_footers(deliveries, sums, "long_word_count", [(corpus.LONG_WORD_LABEL, "long")]),
    ]


def _readings(lines: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    rows = readings.readings(lines).groupBy(delivery().alias("delivery"), F.col("year").alias("key")).agg(F.min("temperature").alias("value"))
    return [_rows(rows, "min_temperature_by_year")]


def _voters(lines: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    women = voters.voters(lines).groupBy(delivery().alias("delivery")).agg(F.count_if(F.col("gender") == voters.FEMALE).alias("value"))
    return _footers(deliveries, women, "female_voter_count", [(voters.FEMALE_LABEL, "value")])


def _reviews(lines: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    counts = reviews.review_ids(lines).groupBy(delivery().alias("delivery"), F.col("review_id").alias("key")).agg(F.count("*").alias("value"))
    ids = counts.groupBy("delivery").agg(F.count("value").alias("ids"))
    return [_rows(counts, "review_counts"), *_footers(deliveries, ids, "review_counts", [(reviews.UNIQUE_LABEL, "ids")])]


def _movies(lines: DataFrame, deliveries: DataFrame) -> list[DataFrame]:
    counts = movies.tags(lines).groupBy(delivery().alias("delivery"), F.col("tag").alias("key")).agg(F.count("*").alias("value"))
    names = [f"footer_{n}" for n in range(len(movies.FOOTERS))]
    values = counts.groupBy("delivery").agg(*[last_matching("key", "value", term).alias(n) for n, (_, term) in zip(names, movies.FOOTERS)])
    labelled = [(label, name) for name, (label, _) in zip(names, movies.FOOTERS)]
    return [_rows(counts.where(~contains_all("key", movies.HIDDEN_TERMS)), "movie_report"), *_footers(deliveries, values, "movie_report", labelled)]


# Per dataset: its reports, and the lines on which its strict job fails.
DATASETS = {
    "corpus": (_corpus, None),
    "readings": (_readings, ("min_temperature_by_year", readings.rejects)),
    "voters": (_voters, ("female_voter_count", voters.rejects)),
    "reviews": (_reviews, ("review_counts", reviews.rejects)),
    "movies": (_movies, ("movie_report", movies.rejects)),
}


def reports_of_deliveries(files: DataFrame, output_root: str) -> DataFrame:
    """``delivery``, ``job``, ``pos``, ``key`` and ``value``: every line of every report; a failed one has a single row with pos 0.

    Good reports are also written as text lines, each to its own folder under ``output_root``. A delivery may be as large as a
    dataset: its lines are counted in parallel, and its report's lines numbered without gathering them.
    """
    lines = lines_of_files(files).withColumn("delivery", delivery()).withColumn("dataset", F.substring_index("file_path", "/", 1))
    seen = files.where(visible_file()).select(delivery().alias("delivery"), F.substring_index("file_path", "/", 1).alias("dataset")).distinct()
    rows, failed = [], []
    for dataset, (reports, strict) in DATASETS.items():
        own = lines.where(F.col("dataset") == dataset)
        rows += reports(own, seen.where(F.col("dataset") == dataset).select("delivery"))
        if strict:
            job, rejects = strict
            failed.append(rejects(own).select(delivery().alias("delivery"), F.lit(job).alias("job")).distinct())
    failures = reduce(DataFrame.unionByName, failed)
    good = reduce(DataFrame.unionByName, rows).join(failures, ["delivery", "job"], "left_anti")
    numbered = number_rows(good, ["delivery", "job", "section", "key"])
    first = numbered.groupBy("delivery", "job").agg(F.min("pos").alias("first"))
    placed = numbered.join(first, ["delivery", "job"]).select("delivery", "job", (F.col("pos") - F.col("first") + 1).alias("pos"), "key", "value")
    written = placed.orderBy("delivery", "job", "pos").select("delivery", "job", report_text().alias("value"))
    written.write.mode("overwrite").partitionBy("delivery", "job").text(output_root)
    return placed.unionByName(failures.select("delivery", "job", F.lit(0).cast("long").alias("pos")), allowMissingColumns=True)


# Queries over a folder of tables.


def delivery_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict reports of every delivered folder, run alone; failed ones are named and hold up no other."""
    return reports_of_deliveries(read_files(spark, tables_dir), scratch_path(spark, "delivery-reports"))


def land_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the delivered files with its byte position, landed as the jobs on landed lines read them."""
    return land_files(read_files(spark, tables_dir), scratch_path(spark, "landed-files")).select("file_path", "byte_offset", "line")


def word_count_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count of all delivered corpus files, run on a folder of the files themselves."""
    folder = scratch_path(spark, "corpus-files")
    lay_out(read_files(spark, tables_dir).where(F.col("file_path").startswith("corpus/")), folder)
    run_report(spark, "word_count", f"{folder}/corpus/*", f"{folder}-report", input_format="text")
    lines = read_report_lines(spark, f"{folder}-report")
    return lines.select("pos", F.substring_index("text", "\t", 1).alias("key"), F.substring_index("text", "\t", -1).cast("long").alias("value"))
