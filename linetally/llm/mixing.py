"""Temperature mixing of sources: flattened source weights, realised as whole and partial passes.

A source's weight is its token share to the power of an exponent between 0 (all
sources alike) and 1 (as they are), found by bisection. The token budget is the
smallest that still takes every document once, so mixing repeats documents of
small sources and drops none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import read_table, settled

BLOCK_TOKENS = 1_000_000
MOST_REPEATS = 1.5
SEED = 17


def _bisect(fits: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that fits, given that larger ones fit as well."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def source_repeats(
    tokens: list[float], most_repeats: float | None = MOST_REPEATS, entropy: float | None = None,
) -> list[float]:
    """How often each source is taken, from its tokens; 1 for the most natural weight, more for smaller sources.

    ``entropy`` (in nats) asks for the weights whose entropy is just that or, out of
    reach, the nearest to it; ``most_repeats`` for the flattest weights that
    repeat no source more often. Both together use the larger exponent. Sources without
    tokens are taken once.
    """
    size = np.array(tokens, dtype=np.float64)
    out = np.ones(len(size))
    real = size > 0
    if not real.any():
        return out.tolist()
    share = size[real] / size[real].sum()
    exponent = 0.0
    if most_repeats is not None:
        exponent = _bisect(lambda a: (share.max() / share.min()) ** (1 - a) <= most_repeats)
    if entropy is not None:
        def entropy_at(a: float) -> float:
            w = share ** a / (share ** a).sum()
            return float(-(w * np.log(w)).sum())
        exponent = max(exponent, _bisect(lambda a: entropy_at(a) <= entropy))
    out[real] = (share.max() / share) ** (1 - exponent)
    return out.tolist()


def _words(text: str) -> F.Column:
    trimmed = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\n\r\t\f\x0B]", " "))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, " +"))).cast("long")


def mixed(
    df: DataFrame, source_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
    most_repeats: float | None = MOST_REPEATS, entropy: float | None = None, seed: int = SEED,
    keep_text: bool = False,
) -> DataFrame:
    """One row per document and pass: the id, source, ``n_tokens``, ``pass``, ``block`` and ``place``.

    Tokens are words. Each pass over a source is a permutation of hashed blocks of about
    ``BLOCK_TOKENS`` tokens; reading by ``pass``, ``block`` and ``place`` follows it. The last
    pass ends where the source's budget does, within one document. Only one row per
    source reaches the Spark driver; block totals decide the last pass's
    end, so that documents are neither sorted nor shuffled as a whole. With
    ``keep_text`` the input's own columns are returned instead, once per pass.

    A NULL source is a source of its own. NULL and blank texts have no tokens and come
    once. Repeated rows count each; an empty table gives an empty result.
    """
    spark = df.sparkSession
    n_tokens, rank = _words(text_column), F.xxhash64(F.lit(seed), F.col(id_column), F.xxhash64(text_column))
    small = settled(df.select(F.col(source_column).alias("source"), n_tokens.alias("n_tokens"), rank.alias("rank")))
    totals = small.groupBy("source").agg(F.sum("n_tokens")).collect()
    repeats = source_repeats([x[1] for x in totals], most_repeats, entropy)
    # Whole tokens, so that a repeat just under a limit gives the same as the limit.
    budgets = [divmod(round(r * x[1]), x[1]) if x[1] else (1, 0) for x, r in zip(totals, repeats)]
    plan = spark.createDataFrame(
        [(x[0], whole, float(rest), -(-x[1] // BLOCK_TOKENS) or 1) for x, (whole, rest) in zip(totals, budgets)],
        "source STRING, whole INT, budget DOUBLE, blocks BIGINT")
    block = F.pmod("rank", "blocks")
    sums = (
        small.join(F.broadcast(plan), small["source"].eqNullSafe(plan["source"])).drop(small["source"])
        .groupBy("source", block.alias("block"), "budget", "blocks").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    upto = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("block"))
    last = (
        sums.withColumn("before", upto - F.col("n_tokens")).where("before <= budget AND before + n_tokens > budget")
        .select(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), "blocks",
                (F.col("budget") - F.col("before")).alias("rest"))
    )
    inside = small.join(F.broadcast(last), small["source"].eqNullSafe(last["cut_source"]) & (block == F.col("cut_block")))
    reached = F.sum("n_tokens").over(Window.partitionBy("cut_source").orderBy("rank"))
    cuts = (
        inside.withColumn("reached", reached)
        .groupBy("cut_source", "cut_block").agg(F.max(F.expr("CASE WHEN reached <= rest THEN rank END")).alias("cut_rank"))
    )
    cuts = spark.createDataFrame(cuts.collect(), "cut_source STRING, cut_block BIGINT, cut_rank BIGINT")
    plan = plan.join(cuts, plan["source"].eqNullSafe(cuts["cut_source"]), "left").select(
        F.struct("source", "whole", "blocks", "cut_block", "cut_rank").alias("plan"))
    again = (F.col("plan.cut_block") > F.col("block")) | (
        (F.col("plan.cut_block") == F.col("block")) & (F.col("plan.cut_rank") >= F.col("rank")))
    taken = (
        df.select(F.struct("*").alias("row"), F.col(source_column).alias("source"), F.col(id_column).alias("id"),
                  n_tokens.alias("n_tokens"), rank.alias("rank"))
        .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan.source")))
        .withColumn("block", F.pmod("rank", "plan.blocks"))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("plan.whole") + F.coalesce(again, F.lit(False)).cast("int"))))
    )
    if keep_text:
        return taken.select("row.*")
    return taken.select(F.col("id").alias(id_column), F.col("source"), "n_tokens", "pass", "block", F.col("rank").alias("place"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing plan of all documents, with no source repeated more than one and a half times."""
    return mixed(read_table(spark, tables_dir, "documents"))
