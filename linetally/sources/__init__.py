"""Inputs and outputs: landed line tables, plain text files and text reports."""

from linetally.sources.landed import (
    LANDED_SCHEMA,
    TABLES,
    clean_line,
    input_lines,
    landed_table,
    line_values,
    read_landed,
    visible_file,
)
from linetally.sources.lines import read_lines
from linetally.sources.reports import read_report_lines, report_text, write_report
from linetally.sources.text_files import read_text_lines

__all__ = [
    "LANDED_SCHEMA",
    "TABLES",
    "clean_line",
    "input_lines",
    "landed_table",
    "line_values",
    "read_landed",
    "read_lines",
    "read_report_lines",
    "read_text_lines",
    "report_text",
    "visible_file",
    "write_report",
]
