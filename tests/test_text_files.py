"""Plain text files read as lines, as the original line reader splits them."""

from __future__ import annotations

import gzip
import os

from linetally.sources.text_files import read_text_lines


def test_line_endings_bom_compression_and_hidden_files(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "wb") as f:
        f.write("\ufeffone\r\ntwo\rthree\n\nfour".encode("utf-8"))
    with gzip.open(f"{folder}/b.txt.gz", "wb") as f:
        f.write("zipped line\n".encode("utf-8"))
    with open(f"{folder}/c.txt", "wb") as f:
        f.write(b"bad \xff byte\n")  # deliberately malformed UTF-8, made up for the test
    for hidden in ("_skip.txt", ".skip.txt"):
        with open(f"{folder}/{hidden}", "w", encoding="utf-8") as f:
            f.write("hidden\n")
    got = sorted((os.path.basename(r.file_path), r.line) for r in read_text_lines(spark, folder).collect())
    assert got == sorted(
        [
            ("a.txt", "one"),
            ("a.txt", "two"),
            ("a.txt", "three"),
            ("a.txt", ""),
            ("a.txt", "four"),
            ("b.txt.gz", "zipped line"),
            ("c.txt", "bad \ufffd byte"),
        ]
    )
