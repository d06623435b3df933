"""Yearly minimum temperature over ``year,temperature[,...]`` reading lines.

Field 0 is the year as exact text (``01990``, ``1990`` and the empty year are
three keys); field 1 must be an ASCII optional sign and digits within 32 bits.
The strict job fails on any other line; the lenient job sets such lines aside
in a quarantine table with a reason and reports the rest.

The hot year costs nothing extra: the minimum is combined map-side, so each
task sends one row per year to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import field, has_fields, int32_or_null
from linetally.operators.aggregates import count_by_key, min_by_key
from linetally.operators.quarantine import quarantine
from linetally.operators.reports import details, numbered_report
from linetally.operators.transforms import extract_fields, require_int
from linetally.plans.sql import fields_cte, int32_ok
from linetally.sources.landed import input_lines, read_landed

TABLE = "reading_lines"

MIN_FIELDS = 2
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"


def reading_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_lines(read_landed(spark, tables_dir, TABLE))


def parse(lines: DataFrame) -> DataFrame:
    """Lines with ``has_year`` (at least two fields), ``year`` and ``temperature`` (NULL if invalid)."""
    line = F.col("line")
    return lines.select(
        "file_path",
        "byte_offset",
        "line",
        has_fields(line, MIN_FIELDS).alias("has_year"),
        field(line, 0).alias("year"),
        int32_or_null(field(line, 1)).alias("temperature"),
    )


def readings(lines: DataFrame) -> DataFrame:
    """Well-formed readings: ``file_path``, ``byte_offset``, ``year``, ``temperature``."""
    return (
        parse(lines)
        .where(F.col("has_year") & F.col("temperature").isNotNull())
        .select("file_path", "byte_offset", "year", "temperature")
    )


def fault() -> Column:
    """Why ``line`` is malformed; NULL if it is not."""
    few = ~has_fields("line", MIN_FIELDS)
    return F.when(few, F.lit(TOO_FEW_FIELDS)).when(int32_or_null(field("line", 1)).isNull(), F.lit(BAD_INTEGER))


def rejects(lines: DataFrame) -> DataFrame:
    """Malformed reading lines with ``too_few_fields`` or ``bad_integer``."""
    return quarantine(lines, fault())


def yearly_minimums(rows: DataFrame, year: str = "year", temperature: str = "temperature") -> DataFrame:
    """Report of the least temperature per year from typed rows (text, CSV or Parquet).

    A row without a year or a temperature is malformed. Malformed rows are
    grouped under a NULL year, so one aggregation gives both the minimums and
    the count a strict job checks.
    """
    valid = F.col(year).isNotNull() & F.col(temperature).isNotNull()
    grouped = rows.groupBy(F.when(valid, F.col(year)).alias("key")).agg(
        F.min(temperature).alias("low"), F.count(F.lit(1)).alias("lines")
    )
    value = F.when(F.col("key").isNull(), F.col("lines")).otherwise(F.col("low"))
    return details(grouped.select("key", value.alias("value")))


def min_temperature_report(lines: DataFrame) -> DataFrame:
    """``yearly_minimums`` of reading lines; short lines and bad integers are malformed."""
    parsed = parse(lines)
    return yearly_minimums(parsed.select(F.when(F.col("has_year"), F.col("year")).alias("year"), "temperature"))


# Queries over a folder of landed tables.


def min_temperature_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict job: no rows at all when any line is malformed."""
    return numbered_report(min_temperature_report(reading_input(spark, tables_dir)), strict=True)


def min_temperature_by_year_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_report(min_temperature_report(reading_input(spark, tables_dir)))


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(reading_input(spark, tables_dir))


def reading_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed reading lines per file and reason, to find the stations that write bad data.

    The quarantine filter runs before the deduplication shuffle, so only
    rejects are shuffled; counts are combined map-side per file.
    """
    bad = rejects(reading_input(spark, tables_dir))
    return bad.groupBy("file_path", "reason").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def reading_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings per year text, to show how the readings spread over years."""
    return count_by_key(readings(reading_input(spark, tables_dir)), "year")


def min_temperature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least valid temperature per year as a plain keyed table with an INT value."""
    return min_by_key(readings(reading_input(spark, tables_dir)), "year", "temperature")


def typed_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with at least two fields, its temperature typed or NULL when invalid."""
    return require_int(extract_fields(reading_input(spark, tables_dir), {"year": 0, "temperature": 1}), "temperature")


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three times the quartiles' distance beyond their year's quartiles, with those bounds.

    Quartiles are exact. They come from counts per temperature, so a hot year is a few thousand rows.
    """
    rows = readings(reading_input(spark, tables_dir))
    counts = rows.groupBy("year", "temperature").agg(F.count("*").alias("n"))
    upto = counts.select(
        "year", F.col("temperature").cast("long").alias("t"), F.sum("n").over(Window.partitionBy("year").orderBy("temperature")).alias("upto"),
        F.sum("n").over(Window.partitionBy("year")).alias("total"))
    quartiles = upto.groupBy("year").agg(
        F.expr("min(t) FILTER (WHERE upto >= (total + 3) div 4)").alias("q1"), F.expr("min(t) FILTER (WHERE upto >= (3 * total + 3) div 4)").alias("q3"))
    bounds = quartiles.selectExpr("year", "q1 - 3 * (q3 - q1) AS low", "q3 + 3 * (q3 - q1) AS high")
    return rows.join(bounds, "year").where("temperature < low OR temperature > high").select(
        "file_path", "byte_offset", "year", "temperature", "low", "high")


# DuckDB reference SQL.

_PARSED = f"""{fields_cte(TABLE)}, parsed AS (
    SELECT file_path, byte_offset, line, nf, f[1] AS year, f[2] AS t,
           nf >= 2 AND {int32_ok('f[2]')} AS ok
    FROM fields
)"""

MIN_TEMPERATURE_LENIENT_SQL = f"""WITH {_PARSED},
report AS (SELECT year AS key, min(t::INTEGER)::BIGINT AS value FROM parsed WHERE ok GROUP BY year)
SELECT row_number() OVER (ORDER BY key)::BIGINT AS pos, key, value FROM report"""

MIN_TEMPERATURE_STRICT_SQL = f"""WITH {_PARSED},
report AS (SELECT year AS key, min(t::INTEGER)::BIGINT AS value FROM parsed WHERE ok GROUP BY year)
SELECT row_number() OVER (ORDER BY key)::BIGINT AS pos, key, value FROM report
WHERE NOT EXISTS (SELECT 1 FROM parsed WHERE NOT ok)"""

READING_REJECTS_SQL = f"""WITH {_PARSED}
SELECT file_path, byte_offset, line,
       CASE WHEN nf < 2 THEN '{TOO_FEW_FIELDS}' ELSE '{BAD_INTEGER}' END AS reason
FROM parsed WHERE NOT ok"""

READING_COUNTS_SQL = f"""WITH {_PARSED}
SELECT year AS key, count(*)::BIGINT AS value FROM parsed WHERE ok GROUP BY year"""

MIN_TEMPERATURE_TABLE_SQL = f"""WITH {_PARSED}
SELECT year AS key, min(t::INTEGER)::INTEGER AS value FROM parsed WHERE ok GROUP BY year"""

TYPED_TEMPERATURES_SQL = f"""WITH {_PARSED}
SELECT file_path, byte_offset, year, CASE WHEN ok THEN t::INTEGER END AS temperature
FROM parsed WHERE nf >= 2"""

READING_REJECTS_BY_REASON_SQL = f"""WITH {_PARSED}
SELECT file_path, CASE WHEN nf < 2 THEN '{TOO_FEW_FIELDS}' ELSE '{BAD_INTEGER}' END AS reason,
       count(*)::BIGINT AS lines
FROM parsed WHERE NOT ok GROUP BY ALL"""

IMPLAUSIBLE_READINGS_SQL = f"""WITH {_PARSED}, typed AS (
    SELECT file_path, byte_offset, year, t::INTEGER AS temperature FROM parsed WHERE ok
), placed AS (
    SELECT year, temperature::BIGINT AS t, row_number() OVER (PARTITION BY year ORDER BY temperature) AS place,
           count(*) OVER (PARTITION BY year) AS n FROM typed
), quartiles AS (
    SELECT year, max(t) FILTER (WHERE place = (n + 3) // 4) AS q1, max(t) FILTER (WHERE place = (3 * n + 3) // 4) AS q3
    FROM placed GROUP BY year
)
SELECT file_path, byte_offset, year, temperature, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM typed JOIN quartiles USING (year) WHERE temperature < q1 - 3 * (q3 - q1) OR temperature > q3 + 3 * (q3 - q1)"""
