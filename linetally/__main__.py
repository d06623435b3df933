"""Command line: ``python -m linetally JOB INPUT OUTPUT``.

Runs one report job (see ``--list``) on a landed Parquet table, or with
``--text`` on plain text files, and writes the report to OUTPUT. With
``--validate``, INPUT is a folder of landed tables and OUTPUT receives the
lines and malformed lines of each; run it before the strict jobs. The exit
status is 0 on success and 1 when the job fails or refuses its arguments.
"""

from __future__ import annotations

import argparse
import sys

from linetally.plans.runner import JOBS, JobFailed, run_report, write_validation_summary
from linetally.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linetally", description="Run a report job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("input", nargs="?", help="landed Parquet table, or text files with --text")
    parser.add_argument("output", nargs="?", help="output folder for the report")
    parser.add_argument("--text", action="store_true", help="read INPUT as plain text files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: spark-submit's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--validate", action="store_true", help="summarize the landed tables in INPUT")
    parser.add_argument("--single-file", action="store_true", help="write the report as one file")
    args = parser.parse_args(argv)
    if args.validate:
        args.job, args.input, args.output = "validate", args.job, args.input
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.input and args.output):
        parser.print_usage(sys.stderr)
        return 1
    spark = build_session(master=args.master)
    try:
        if args.validate:
            summary = write_validation_summary(spark, args.input, args.output)
            for row in summary.orderBy("table").collect():
                print(f"{row.table}\t{row.lines}\t{row.malformed}")
            return 0
        input_format = "text" if args.text else "landed"
        written = run_report(spark, args.job, args.input, args.output, input_format, args.single_file)
    except JobFailed as failure:
        print(f"linetally: {failure}", file=sys.stderr)
        return 1
    except Exception as failure:  # any Spark failure is a failed job
        print(f"linetally: {args.job} failed: {failure}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    print(f"{args.job}: wrote {written} lines to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
