"""Voter roll counts over ``voter_id,name,gender,...`` lines.

Only a gender field of exactly ``Female`` counts for the female-voter job:
``female``, `` Female`` and ``F`` do not, repeated records at other offsets
do, and a quoted name with a comma shifts the fields. A line with fewer than
three fields has no gender; the strict job fails on it and the lenient job
quarantines it. The count is a global aggregate and needs no keyed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import field, has_fields
from linetally.operators.aggregates import count_by_key, count_where
from linetally.operators.quarantine import quarantine
from linetally.operators.reports import footer_only_report, order_by_key, summary_rows
from linetally.operators.transforms import filter_equals
from linetally.plans.sql import fields_cte, lines_cte
from linetally.sources.landed import input_lines, read_landed

TABLE = "voter_lines"

GENDER_FIELD = 2
MIN_FIELDS = 3
FEMALE = "Female"
MALE = "Male"
FEMALE_LABEL = "Total female voters : "
TOO_FEW_FIELDS = "too_few_fields"


def voter_input(spark: SparkSession, tables_dir: str, fields: int | None = None) -> DataFrame:
    return input_lines(read_landed(spark, tables_dir, TABLE), fields)


def voters(lines: DataFrame) -> DataFrame:
    """Well-formed voter lines: ``file_path``, ``byte_offset``, ``line``, ``gender``."""
    line = F.col("line")
    return lines.where(has_fields(line, MIN_FIELDS)).select(
        "file_path", "byte_offset", "line", field(line, GENDER_FIELD).alias("gender")
    )


def fault() -> Column:
    """Why ``line`` is malformed; NULL if it is not."""
    return F.when(~has_fields("line", MIN_FIELDS), F.lit(TOO_FEW_FIELDS))


def rejects(lines: DataFrame) -> DataFrame:
    return quarantine(lines, fault())


def female_count_report(rows: DataFrame, gender: str = "gender") -> DataFrame:
    """One footer with the number of rows whose gender is exactly ``Female``.

    Works on typed rows from any source; a row without a gender is malformed
    and counted for the marker in the same global aggregate.
    """
    g = F.col(gender)
    counts = rows.agg(
        F.count_if(g == FEMALE).alias("female"),
        F.count_if(g.isNull()).alias("malformed"),
    )
    return summary_rows(counts, [(FEMALE_LABEL, "female")], "malformed")


def female_voter_report(lines: DataFrame) -> DataFrame:
    """``female_count_report`` of voter lines; lines with fewer than three fields are malformed."""
    line = F.col("line")
    gender = F.when(has_fields(line, MIN_FIELDS), field(line, GENDER_FIELD))
    return female_count_report(lines.select(gender.alias("gender")))


# Queries over a folder of landed tables.


def female_voter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict job: no rows at all when any line is too short."""
    return footer_only_report(female_voter_report(voter_input(spark, tables_dir, fields=MIN_FIELDS)), strict=True)


def female_voter_count_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return footer_only_report(female_voter_report(voter_input(spark, tables_dir, fields=MIN_FIELDS)))


def voter_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(voter_input(spark, tables_dir))


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact gender text, including those the female count discards."""
    return count_by_key(voters(voter_input(spark, tables_dir, fields=MIN_FIELDS)), "gender")


def male_voter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose gender is exactly ``Male``."""
    return count_where(voters(voter_input(spark, tables_dir, fields=MIN_FIELDS)), F.col("gender") == MALE)


def gender_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender counts as a report ordered by the key's bytes."""
    return order_by_key(gender_counts(spark, tables_dir))


def female_voter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines whose gender is exactly ``Female``."""
    return filter_equals(voters(voter_input(spark, tables_dir)), "gender", FEMALE).select(
        "file_path", "byte_offset", "line"
    )


def repeated_voter_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts found at two or more places, with the number of places."""
    counts = count_by_key(voter_input(spark, tables_dir), "line")
    return counts.where(F.col("value") >= 2)


# DuckDB reference SQL.

_VOTERS = f"""{fields_cte(TABLE)}, voters AS (
    SELECT file_path, byte_offset, line, f[3] AS gender FROM fields WHERE nf >= 3
)"""

FEMALE_LENIENT_SQL = f"""WITH {_VOTERS}
SELECT 1::BIGINT AS pos, '{FEMALE_LABEL}' AS key,
       (SELECT count(*) FROM voters WHERE gender = 'Female')::BIGINT AS value"""

FEMALE_STRICT_SQL = FEMALE_LENIENT_SQL + " WHERE NOT EXISTS (SELECT 1 FROM fields WHERE nf < 3)"

VOTER_REJECTS_SQL = f"""WITH {fields_cte(TABLE)}
SELECT file_path, byte_offset, line, '{TOO_FEW_FIELDS}' AS reason FROM fields WHERE nf < 3"""

GENDER_COUNTS_SQL = f"WITH {_VOTERS} SELECT gender AS key, count(*)::BIGINT AS value FROM voters GROUP BY gender"

MALE_COUNT_SQL = f"WITH {_VOTERS} SELECT count(*) FILTER (WHERE gender = 'Male')::BIGINT AS value FROM voters"

GENDER_REPORT_SQL = f"""WITH {_VOTERS}, c AS (SELECT gender AS key, count(*)::BIGINT AS value FROM voters GROUP BY gender)
SELECT row_number() OVER (ORDER BY key)::BIGINT AS pos, key, value FROM c"""

FEMALE_LINES_SQL = f"WITH {_VOTERS} SELECT file_path, byte_offset, line FROM voters WHERE gender = 'Female'"

REPEATED_VOTER_RECORDS_SQL = f"""WITH {lines_cte(TABLE)}
SELECT line AS key, count(*)::BIGINT AS value FROM lines GROUP BY line HAVING count(*) >= 2"""
