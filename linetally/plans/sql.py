"""Shared fragments of the DuckDB reference SQL that tests compare the jobs with.

The fragments restate the input rules independently of the Spark code: each
landed line once, hidden files and lost lines left out, BOM and one trailing
CR removed, whitespace tokens, and comma fields with trailing empty fields
dropped. DuckDB compares strings by bytes, as Spark does.
"""

from __future__ import annotations


def lines_cte(table: str) -> str:
    """CTEs ending in ``lines(file_path, byte_offset, line)`` over a landed table."""
    return f"""src AS (
    SELECT DISTINCT file_path, byte_offset, line FROM {table}
    WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), unbom AS (
    SELECT file_path, byte_offset,
           CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
    FROM src
), lines AS (
    SELECT file_path, byte_offset,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
    FROM unbom
)"""


def tokens_cte(table: str) -> str:
    """``lines_cte`` plus ``toks(file_path, byte_offset, token_no, token)``."""
    return lines_cte(table) + r""", tok_lists AS (
    SELECT file_path, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS l FROM lines
), toks AS (
    SELECT file_path, byte_offset, unnest(generate_series(1, len(l))) AS token_no, unnest(l) AS token
    FROM tok_lists WHERE len(l) > 0
)"""


def fields_cte(table: str) -> str:
    """``lines_cte`` plus ``fields(file_path, byte_offset, line, nf, f)``; ``f[1]`` is field 0."""
    return lines_cte(table) + """, fields AS (
    SELECT file_path, byte_offset, line,
           CASE WHEN line = '' THEN 1 WHEN rtrim(line, ',') = '' THEN 0
                ELSE len(string_split(rtrim(line, ','), ',')) END AS nf,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM lines
)"""


INT32_CHECK = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def int32_ok(x: str) -> str:
    """SQL condition: ``x`` is an ASCII optional sign and digits within 32 bits."""
    return INT32_CHECK.format(x=x)
