"""Word-frequency jobs over the free-text corpus.

* ``word_count``: occurrences of every whitespace token, as a key-ordered report.
* ``word_count_with_average``: the same, then an ``Average`` footer equal to the
  token total divided by a constant (2), rounded down. It is not a mean.
* ``long_word_count``: one footer row counting tokens of at least 4 UTF-8 bytes.

Plan shape: scan, drop landed copies (one hash shuffle of the lines), tokenize
and partially count in the same stage, one hash shuffle of (token, count)
pairs, final count. Only aggregated rows reach the report sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import byte_length, tokens
from linetally.operators.aggregates import (
    count_by_key,
    distinct_key_count,
    divided_total,
    grand_total,
)
from linetally.operators.reports import (
    append_summary,
    details,
    footer,
    footer_only_report,
    numbered_report,
)
from linetally.operators.sketches import approx_distinct, frequent_items
from linetally.operators.transforms import filter_min_bytes, tokenize
from linetally.plans.sql import lines_cte, tokens_cte
from linetally.sources.landed import input_lines, line_values, read_landed

TABLE = "corpus_lines"

# Report labels, verbatim (the second ends in a space).
AVERAGE_LABEL = "Average"
LONG_WORD_LABEL = "no of Count : "

AVERAGE_DIVISOR = 2
LONG_WORD_BYTES = 4

# Share of all token occurrences above which a token counts as frequent.
FREQUENT_SHARE = 0.001


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean corpus lines: ``file_path``, ``byte_offset``, ``line``."""
    return input_lines(read_landed(spark, tables_dir, TABLE))


def words(lines: DataFrame) -> DataFrame:
    """One ``token`` row per token occurrence, without positions."""
    return tokenize(lines, keep=(), with_position=False)


def token_counts(lines: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``key`` token and ``value`` occurrences, for tokens of at least ``min_bytes`` bytes."""
    toks = words(lines)
    if min_bytes > 0:
        toks = filter_min_bytes(toks, "token", min_bytes)
    return count_by_key(toks, "token")


def tokens_in_line(min_bytes: int = 0) -> Column:
    """The number of tokens of at least ``min_bytes`` UTF-8 bytes in ``line``."""
    found = tokens("line")
    return F.size(F.filter(found, lambda token: byte_length(token) >= min_bytes) if min_bytes else found)


def token_total(lines: DataFrame) -> DataFrame:
    """One row: the number of token occurrences in ``lines``, 0 on empty input."""
    return grand_total(lines.select(tokens_in_line().alias("n")), "n")


def corpus_token_total(spark: SparkSession, tables_dir: str, min_bytes: int = 0) -> DataFrame:
    """One row: the number of token occurrences, 0 on empty input. Only counts per line are shuffled."""
    return grand_total(line_values(read_landed(spark, tables_dir, TABLE), n=tokens_in_line(min_bytes)), "n")


# Reports (section, key, value).


def word_count_report(lines: DataFrame) -> DataFrame:
    return append_summary(details(token_counts(lines)), [])


def word_count_with_average_report(lines: DataFrame, divisor: int = AVERAGE_DIVISOR) -> DataFrame:
    """Token counts, then ``Average`` = token total // ``divisor`` from the same counts."""
    counts = token_counts(lines)
    return append_summary(details(counts), [footer(AVERAGE_LABEL, divided_total(counts, "value", divisor))])


def long_word_count_report(lines: DataFrame, min_bytes: int = LONG_WORD_BYTES) -> DataFrame:
    """One footer: tokens of at least ``min_bytes`` UTF-8 bytes, repeats included; no keyed shuffle."""
    count = grand_total(lines.select(tokens_in_line(min_bytes).alias("n")), "n")
    return append_summary(None, [footer(LONG_WORD_LABEL, count)])


def long_word_report(lines: DataFrame, min_bytes: int = LONG_WORD_BYTES) -> DataFrame:
    """Long-token counts as details, then their sum under the long-word label."""
    counts = token_counts(lines, min_bytes)
    return append_summary(details(counts), [footer(LONG_WORD_LABEL, grand_total(counts, "value"))])


# Queries over a folder of landed tables.


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean line set of the corpus."""
    return corpus_lines(spark, tables_dir)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_report(word_count_report(corpus_lines(spark, tables_dir)))


def word_count_with_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_report(word_count_with_average_report(corpus_lines(spark, tables_dir)))


def long_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    count = corpus_token_total(spark, tables_dir, LONG_WORD_BYTES)
    return footer_only_report(append_summary(None, [footer(LONG_WORD_LABEL, count)]))


def append_long_word_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-token frequencies followed by their total as a footer row."""
    return numbered_report(long_word_report(corpus_lines(spark, tables_dir)))


def long_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token of at least 4 UTF-8 bytes."""
    return token_counts(corpus_lines(spark, tables_dir), LONG_WORD_BYTES)


def distinct_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct tokens."""
    return distinct_key_count(words(corpus_lines(spark, tables_dir)), "token")


def token_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of token occurrences."""
    return corpus_token_total(spark, tables_dir)


def halved_token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token total divided by 2, rounded down: the ``Average`` footer on its own."""
    return divided_total(corpus_token_total(spark, tables_dir), "value", AVERAGE_DIVISOR)


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its line key and 1-based ``token_no``."""
    return tokenize(corpus_lines(spark, tables_dir))


def long_token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences of at least 4 UTF-8 bytes, numbered among all tokens of their line."""
    return filter_min_bytes(tokenize(corpus_lines(spark, tables_dir)), "token", LONG_WORD_BYTES)


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens."""
    return approx_distinct(words(corpus_lines(spark, tables_dir)), "token")


def frequent_tokens(spark: SparkSession, tables_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, with their counts.

    One pass: tokens are counted with a map-side partial aggregate, the
    total comes from the same counts, and the counts it reports are exact.
    """
    return frequent_items(token_counts(corpus_lines(spark, tables_dir)), share)


# DuckDB reference SQL over the landed tables registered as views.

_TOKEN_COUNTS = "SELECT token AS key, count(*)::BIGINT AS value FROM toks GROUP BY token"

READ_LINES_SQL = f"WITH {lines_cte(TABLE)} SELECT file_path, byte_offset, line FROM lines"

WORD_COUNT_SQL = f"""WITH {tokens_cte(TABLE)}, counts AS ({_TOKEN_COUNTS})
SELECT row_number() OVER (ORDER BY key)::BIGINT AS pos, key, value FROM counts"""

WORD_COUNT_WITH_AVERAGE_SQL = f"""WITH {tokens_cte(TABLE)}, counts AS ({_TOKEN_COUNTS}),
report AS (
    SELECT 0 AS section, key, value FROM counts
    UNION ALL SELECT 1, '{AVERAGE_LABEL}', (SELECT coalesce(sum(value), 0) // 2 FROM counts)::BIGINT
)
SELECT row_number() OVER (ORDER BY section, key)::BIGINT AS pos, key, value FROM report"""

LONG_WORD_COUNT_SQL = f"""WITH {tokens_cte(TABLE)}
SELECT 1::BIGINT AS pos, '{LONG_WORD_LABEL}' AS key,
       (SELECT count(*) FROM toks WHERE strlen(token) >= 4)::BIGINT AS value"""

LONG_WORD_SUMMARY_SQL = f"""WITH {tokens_cte(TABLE)},
counts AS (SELECT token AS key, count(*)::BIGINT AS value FROM toks WHERE strlen(token) >= 4 GROUP BY token),
report AS (
    SELECT 0 AS section, key, value FROM counts
    UNION ALL SELECT 1, '{LONG_WORD_LABEL}', (SELECT coalesce(sum(value), 0) FROM counts)::BIGINT
)
SELECT row_number() OVER (ORDER BY section, key)::BIGINT AS pos, key, value FROM report"""

LONG_WORD_FREQUENCIES_SQL = f"""WITH {tokens_cte(TABLE)}
SELECT token AS key, count(*)::BIGINT AS value FROM toks WHERE strlen(token) >= 4 GROUP BY token"""

DISTINCT_TOKEN_COUNT_SQL = f"WITH {tokens_cte(TABLE)} SELECT count(DISTINCT token)::BIGINT AS value FROM toks"

TOKEN_GRAND_TOTAL_SQL = f"WITH {tokens_cte(TABLE)} SELECT count(*)::BIGINT AS value FROM toks"

HALVED_TOKEN_TOTAL_SQL = f"WITH {tokens_cte(TABLE)} SELECT (count(*) // 2)::BIGINT AS value FROM toks"

TOKEN_OCCURRENCES_SQL = f"""WITH {tokens_cte(TABLE)}
SELECT file_path, byte_offset, token_no::INTEGER AS token_no, token FROM toks"""

LONG_TOKEN_OCCURRENCES_SQL = f"""WITH {tokens_cte(TABLE)}
SELECT file_path, byte_offset, token_no::INTEGER AS token_no, token FROM toks WHERE strlen(token) >= 4"""

FREQUENT_TOKENS_SQL = f"""WITH {tokens_cte(TABLE)}, counts AS ({_TOKEN_COUNTS})
SELECT key, value::DOUBLE AS estimate FROM counts
WHERE value >= {FREQUENT_SHARE} * (SELECT sum(value) FROM counts)"""
