"""Phrases of the corpus: neighbouring words, and how much more often they meet than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import tokens
from linetally.plans.corpus import corpus_lines
from linetally.plans.sql import tokens_cte


def neighbouring_words(lines: DataFrame) -> DataFrame:
    """``first_token``, ``second_token`` for every token of a line that has a next one."""
    words = lines.select(tokens("line").alias("first_token"))
    following = F.slice("first_token", 2, F.size("first_token")).alias("second_token")
    pairs = words.select("first_token", following).select(F.inline(F.arrays_zip("first_token", "second_token")))
    return pairs.where("first_token IS NOT NULL AND second_token IS NOT NULL")


def collocations(lines: DataFrame) -> DataFrame:
    """Occurrences of every ordered pair of neighbouring tokens, with its lift.

    ``lift`` is the number of pairs over the number expected if first and second
    tokens met by chance: above 1 for phrases. Totals per token are counted from
    the lines, which are smaller than the counted pairs; they have a row for each
    token. All pairs that a token leads, or ends, meet its total in one task, as
    adaptive execution does not split a join with an aggregate.
    """
    words = neighbouring_words(lines)
    counts = words.groupBy("first_token", "second_token").agg(F.count("*").alias("pairs"))
    firsts = words.groupBy("first_token").agg(F.count("*").alias("with_first"))
    seconds = words.groupBy("second_token").agg(F.count("*").alias("with_second"))
    total = firsts.agg(F.sum("with_first").cast("double")).scalar()
    by_chance = F.col("with_first").cast("double") * F.col("with_second")
    return counts.join(firsts, "first_token").join(seconds, "second_token").select(
        "first_token", "second_token", "pairs", (F.col("pairs") * total / by_chance).alias("lift"))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of neighbouring words in the corpus."""
    return collocations(corpus_lines(spark, tables_dir))


WORD_COLLOCATIONS_SQL = f"""WITH {tokens_cte("corpus_lines")}, followed AS (
    SELECT token AS first_token, lead(token) OVER (PARTITION BY file_path, byte_offset ORDER BY token_no) AS second_token
    FROM toks
), pairs AS (
    SELECT first_token, second_token, count(*)::BIGINT AS pairs FROM followed
    WHERE second_token IS NOT NULL GROUP BY ALL
)
SELECT first_token, second_token, pairs,
       pairs::DOUBLE * (SELECT sum(pairs) FROM pairs)::DOUBLE
       / ((sum(pairs) OVER (PARTITION BY first_token))::DOUBLE * (sum(pairs) OVER (PARTITION BY second_token))::DOUBLE) AS lift
FROM pairs"""
