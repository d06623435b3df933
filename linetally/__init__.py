"""Spark batch and streaming jobs over landed text lines.

The package turns landed line tables (one row per line of a text file, with
its file, byte offset and landing time) into key/value reports: word
frequencies, yearly minimum temperatures, voter and review counts and a movie
catalogue report, plus the operators they are built from, quarantine tables
for malformed lines, streaming and daily-merge variants and sketches.

Everything is expressed with DataFrame operations and built-in functions so
that Catalyst plans it and whole-stage code generation runs it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
