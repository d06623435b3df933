"""What each incremental job takes from a line.

A job names the ``key``/``value`` entries of a line and why it sets a line
aside. Entries are combined with ``sum`` or ``min``, both associative and
commutative, so batches can be totalled one by one and combined in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions import field, has_fields, int32_or_null, tokens
from linetally.operators.quarantine import REJECT_COLUMNS
from linetally.plans import corpus, movies, readings, reviews, voters
from linetally.streaming.store import KeyValueStore


@dataclass(frozen=True)
class Incremental:
    """``entries``: array of the key/value pairs of ``line``, or NULL; ``fault``: why it is malformed, or NULL."""

    table: str
    combine: str
    entries: Column
    fault: Column | None = None


def entry(key: Column, value: Column | int = 1) -> Column:
    value = F.lit(value) if isinstance(value, int) else value
    return F.struct(key.alias("key"), value.cast("long").alias("value"))


def save_batches(store: KeyValueStore, job: Incremental, lines: DataFrame, landed: dict[str, int | None]) -> None:
    """Puts the totals and malformed ``lines`` of each ``batch`` into the store, in place of its earlier ones."""
    if job.fault is not None:
        found = lines.withColumn("reason", job.fault).where("reason IS NOT NULL")
        store.replace("rejects", found.select(*REJECT_COLUMNS, "batch"), landed)
    totals = lines.select("batch", F.inline(job.entries)).groupBy("batch", "key").agg(store.combined("value"))
    store.replace("values", totals, landed)


def word_counts() -> Incremental:
    return Incremental(corpus.TABLE, "sum", F.transform(tokens("line"), lambda token: entry(token)))


def min_temperatures() -> Incremental:
    temperature = int32_or_null(field("line", 1))
    valid = has_fields("line", readings.MIN_FIELDS) & temperature.isNotNull()
    return Incremental(readings.TABLE, "min", F.when(valid, F.array(entry(field("line", 0), temperature))), readings.fault())


def female_voters() -> Incremental:
    female = has_fields("line", voters.MIN_FIELDS) & (field("line", voters.GENDER_FIELD) == voters.FEMALE)
    return Incremental(voters.TABLE, "sum", F.when(female, F.array(entry(F.lit(voters.FEMALE_LABEL)))), voters.fault())


def review_counts() -> Incremental:
    return Incremental(reviews.TABLE, "sum", F.when(has_fields("line", 1), F.array(entry(field("line", 0)))), reviews.fault())


def movie_tallies() -> Incremental:
    rules = movies.tally_rules(field("line", movies.FIELDS["title"]), field("line", movies.FIELDS["genres"]))
    met = F.array(*[entry(F.lit(name), rule.cast("int")) for name, rule in rules.items()])
    return Incremental(movies.TABLE, "sum", F.when(has_fields("line", movies.MIN_FIELDS), met), movies.fault())


def tally_row(table: DataFrame) -> DataFrame:
    """The three movie tallies of a stored key/value table as one row, 0 when absent."""
    return table.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("key") == n, F.col("value"))), F.lit(0)).cast("long").alias(n)
            for n in ("documentaries_1995", "missing_genres", "drama_romance")
        ]
    )
