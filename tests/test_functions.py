"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.functions import field, field_count, has_fields, int32_or_null, split_fields, tokens


def java_split(line: str) -> list[str]:
    """Comma split dropping trailing empty fields; an empty line is one empty field."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_tokens(line: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def python_int32(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII) is None:
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


FIELD_TEXT = st.text(alphabet=st.sampled_from(list("a,b, x\t1é")), max_size=12)
TOKEN_TEXT = st.text(alphabet=st.sampled_from(list("ab \t\n\r\f\u000b\u00a0\u3000é😀,")), max_size=16)
INT_TEXT = st.one_of(
    st.text(alphabet=st.sampled_from(list("+-0123456789 .٣a")), max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.sampled_from(["2147483647", "-2147483648", "2147483648", "-2147483649", "+0", "-0", "-0042", "+9999"]),
)


def _evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    return df.select("s", *exprs).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=30))
def test_fields_follow_the_split_rule(spark, lines):
    rows = _evaluate(
        spark,
        lines,
        field_count("s").alias("n"),
        split_fields("s").alias("all"),
        *[has_fields("s", k).alias(f"h{k}") for k in range(1, 5)],
        *[field("s", i).alias(f"f{i}") for i in range(3)],
    )
    for r in rows:
        expected = java_split(r.s)
        assert r.n == len(expected), r.s
        assert list(r["all"]) == expected, r.s
        for k in range(1, 5):
            assert r[f"h{k}"] == (len(expected) >= k), (r.s, k)
        for i in range(3):
            if len(expected) > i:
                assert r[f"f{i}"] == expected[i], (r.s, i)


@settings(max_examples=25, deadline=None)
@given(st.lists(TOKEN_TEXT, min_size=1, max_size=30))
def test_tokens_split_on_the_five_delimiters_only(spark, lines):
    for r in _evaluate(spark, lines, tokens("s").alias("t")):
        assert list(r.t) == python_tokens(r.s), repr(r.s)


@settings(max_examples=25, deadline=None)
@given(st.lists(INT_TEXT, min_size=1, max_size=30))
def test_int32_accepts_only_ascii_sign_and_digits_in_range(spark, texts):
    for r in _evaluate(spark, texts, int32_or_null("s").alias("v")):
        assert r.v == python_int32(r.s), repr(r.s)


def test_null_inputs_give_null(spark):
    df = spark.createDataFrame([(None,)], "s STRING")
    r = df.select(tokens("s").alias("t"), int32_or_null("s").alias("v"), F.size(tokens("s")).alias("n")).first()
    assert r.t is None and r.v is None


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=30))
def test_fields_keeping_trailing_empties_follow_a_plain_split(spark, lines):
    rows = _evaluate(
        spark,
        lines,
        field_count("s", keep_trailing=True).alias("n"),
        split_fields("s", keep_trailing=True).alias("all"),
        *[has_fields("s", k, keep_trailing=True).alias(f"h{k}") for k in range(1, 5)],
        *[field("s", i, keep_trailing=True).alias(f"f{i}") for i in range(3)],
    )
    for r in rows:
        expected = r.s.split(",")
        assert r.n == len(expected) and list(r["all"]) == expected, r.s
        for k in range(1, 5):
            assert r[f"h{k}"] == (len(expected) >= k), (r.s, k)
        for i in range(min(3, len(expected))):
            assert r[f"f{i}"] == expected[i], (r.s, i)
