"""Run any report job by name from an input location to an output folder.

Each job reads its input as lines, skipping hidden files, and writes its
report as ``key TAB value`` text lines, replacing earlier output. The report,
with its count of malformed lines, is computed in one pass and checkpointed
to the shared folder; a strict job with malformed lines then fails and writes nothing:
the output folder stays as it was, absent or with an earlier report. Lenient jobs write their quarantine table next to the
report, in ``<output>_rejects``. An output path that overlaps the input is
refused. The report order is total, so a rerun after a stop writes the same
output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.reports import is_marker, malformed_count, sorted_checkpoint
from linetally.plans import corpus, movies, readings, reviews, voters
from linetally.plans.validation import validation_summary
from linetally.session import scratch_path
from linetally.sources.landed import landed_table
from linetally.sources.lines import INPUT_FORMATS, read_lines
from linetally.sources.paths import overlaps
from linetally.sources.reports import REPORT_ORDER, write_report


class JobFailed(RuntimeError):
    """The job refused its arguments or its input."""


@dataclass(frozen=True)
class ReportJob:
    table: str
    report: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame] | None = None
    strict: bool = False


JOBS: dict[str, ReportJob] = {
    "word_count": ReportJob(corpus.TABLE, corpus.word_count_report),
    "word_count_with_average": ReportJob(corpus.TABLE, corpus.word_count_with_average_report),
    "long_word_count": ReportJob(corpus.TABLE, corpus.long_word_count_report),
    "min_temperature_by_year": ReportJob(
        readings.TABLE, readings.min_temperature_report, readings.rejects, strict=True
    ),
    "min_temperature_by_year_lenient": ReportJob(readings.TABLE, readings.min_temperature_report, readings.rejects),
    "female_voter_count": ReportJob(voters.TABLE, voters.female_voter_report, voters.rejects, strict=True),
    "female_voter_count_lenient": ReportJob(voters.TABLE, voters.female_voter_report, voters.rejects),
    "review_counts": ReportJob(reviews.TABLE, reviews.review_count_report, reviews.rejects, strict=True),
    "review_counts_lenient": ReportJob(reviews.TABLE, reviews.review_count_report, reviews.rejects),
    "movie_report": ReportJob(movies.TABLE, movies.movie_report, movies.rejects, strict=True),
    "movie_report_lenient": ReportJob(movies.TABLE, movies.movie_report, movies.rejects),
}


def run_report(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    input_format: str = "landed",
    single_file: bool = False,
) -> int:
    """Runs one job; returns the number of report lines written or raises ``JobFailed``.

    ``single_file`` writes the report as one part file, for small reports.
    """
    job = JOBS.get(job_name)
    if job is None:
        raise JobFailed(f"unknown job {job_name!r}; choose one of {', '.join(sorted(JOBS))}")
    rejects_path = f"{output_path.rstrip('/')}_rejects"
    if overlaps(spark, input_path, output_path) or overlaps(spark, input_path, rejects_path):
        raise JobFailed("the output path overlaps the input path")
    if input_format not in INPUT_FORMATS:
        raise JobFailed(f"unknown input format {input_format!r}")
    lines = read_lines(spark, input_path, input_format)
    report = sorted_checkpoint(job.report(lines), REPORT_ORDER)
    malformed = malformed_count(report)
    if job.strict and malformed:
        raise JobFailed(f"{job_name}: the input has {malformed} malformed lines; no report was written")
    write_report(report, output_path, single_file=single_file, presorted=True, inputs=[input_path])
    if job.rejects is not None and not job.strict:
        job.rejects(lines).write.mode("overwrite").parquet(rejects_path)
    return report.where(~is_marker()).count()


def write_validation_summary(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Writes the lines and malformed lines of every input table as Parquet and returns them."""
    if overlaps(spark, tables_dir, output_path):
        raise JobFailed("the output path overlaps the input path")
    validation_summary(spark, tables_dir).coalesce(1).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_all_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Runs every job on its landed table; one status row per job.

    The validation summary of all inputs is written first, to
    ``<root>/input_validation_summary``, so the malformed lines a strict job
    will fail on are on record before it runs. Columns: ``job``,
    ``exit_code`` (0 done, 1 failed), ``lines`` written and ``message``.
    """
    root = output_root or scratch_path(spark, "reports")
    write_validation_summary(spark, tables_dir, f"{root}/input_validation_summary")
    rows = []
    for name, job in JOBS.items():
        try:
            written = run_report(spark, name, landed_table(tables_dir, job.table), f"{root}/{name}")
            rows.append((name, 0, written, "ok"))
        except JobFailed as failure:
            rows.append((name, 1, 0, str(failure)))
    return spark.createDataFrame(rows, "job STRING, exit_code INT, lines BIGINT, message STRING")


def report_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report job run end to end into a fresh folder under the shared checkpoint folder."""
    return run_all_reports(spark, tables_dir)
