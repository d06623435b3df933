"""How the landed tables grow by day: running totals of the jobs' headline figures, and lines that landed late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import field, has_fields
from linetally.plans import corpus, movies, reviews, voters
from linetally.sources.landed import TABLES, line_values, read_landed

TOTALS = ("tokens", "long_tokens", "female_voters", "review_ids", "documentaries_1995", "missing_genres", "drama_romance")
# The datasets' names, in the order of the landed tables.
DATASETS = ("corpus", "readings", "voters", "reviews", "movies")


def landing_day() -> Column:
    """The UTC date of ``ingested_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals of all lines landed up to each day; lines without a landing time come last, under a NULL day.

    An id counts on the first day on which it appears. Only counts per day meet in one task, a row for each day there is.
    """
    line, day = F.col("line"), landing_day()
    female = has_fields(line, voters.MIN_FIELDS) & (field(line, voters.GENDER_FIELD) == voters.FEMALE)
    tallies = movies.tally_rules(field(line, movies.FIELDS["title"]), field(line, movies.FIELDS["genres"]))
    values = {
        corpus.TABLE: {"tokens": corpus.tokens_in_line(), "long_tokens": corpus.tokens_in_line(corpus.LONG_WORD_BYTES)},
        voters.TABLE: {"female_voters": female.cast("int")},
        movies.TABLE: {name: (has_fields(line, movies.MIN_FIELDS) & rule).cast("int") for name, rule in tallies.items()},
    }
    parts = [
        line_values(read_landed(spark, tables_dir, table), day=day, **some).groupBy("day").agg(*[F.sum(name).alias(name) for name in some])
        for table, some in values.items()
    ]
    ids = line_values(read_landed(spark, tables_dir, reviews.TABLE), day=day, id=F.when(has_fields(line, 1), field(line, 0)))
    firsts = ids.groupBy("id").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("id").alias("review_ids"))
    parts += [firsts, ids.select("day").distinct()]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("day").agg(*[F.sum(name).alias(name) for name in TOTALS])
    upto = Window.orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", *[F.coalesce(F.sum(name).over(upto), F.lit(0)).cast("long").alias(name) for name in TOTALS])


def late_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that landed after the day on which most of their file did, counted by dataset and days of delay."""
    parts = []
    for dataset, table in zip(DATASETS, TABLES):
        lines = line_values(read_landed(spark, tables_dir, table).where("ingested_at IS NOT NULL"), day=landing_day())
        counts = lines.groupBy("file_path", "day").agg(F.count("*").alias("n"))
        main = counts.groupBy("file_path").agg(F.min(F.struct(-F.col("n"), "day")).getField("day").alias("main"))
        delay = F.date_diff("day", "main")
        parts.append(counts.join(main, "file_path").where(delay > 0).groupBy(F.lit(dataset).alias("dataset"), delay.alias("delay")).agg(F.sum("n").alias("lines")))
    return reduce(DataFrame.unionByName, parts)
