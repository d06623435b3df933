"""Every stage of the corpus pipeline on odd rows, repeated rows and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_stages_on_odd_and_no_rows(spark, scratch):
    rng = random.Random(8)
    # Words made up for this test.
    long = " ".join(f"word{rng.randrange(900)}" for _ in range(400))
    rows = [(1, long, "en", "a", 1), (1, long, "en", "a", 1), (2, f"{long} more", "en", "b", None), (3, None, None, None, None),
            (4, "", "en", "a", 0), (None, "a text without id", "en", "a", 17), (5, "short text", "en", "b", 10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    none = docs.limit(0)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, scratch)
        assert stage(spark, none, scratch).count() == 0, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns, name
            assert set(map(tuple, found.where("doc_id = 5").collect())) == {rows[-1]}, name
        else:
            assert found.where("doc_id = 5").count() == 1, name
