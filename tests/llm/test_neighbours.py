"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from linetally.llm import neighbours

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, score INT, block INT"


def by_query(found) -> dict[int, list[tuple]]:
    lists = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return lists


@pytest.mark.parametrize("rows_per_block", [25_000, 700])
def test_most_true_neighbours_are_found(spark, data_dir, monkeypatch, rows_per_block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", rows_per_block)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(3000, 32)) * rng.uniform(0.2, 2, size=(3000, 1))).astype(np.float32)
    df = spark.createDataFrame([(k, v.tolist(), 1, 1) for k, v in enumerate(vectors)], SCHEMA)
    found = by_query(neighbours.nearest(df, "vec_id % 20 = 0"))
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({v for _, v, _ in found[query]} & set(np.argsort(-scores)[:20].tolist()))
        assert [r for r, _, _ in found[query]] == list(range(1, 21))
        assert all(score == pytest.approx(scores[v], abs=1e-12) for _, v, score in found[query])
    assert hits >= 0.9 * 20 * 150


def test_odd_vectors(spark):
    same = [3.0, 4.0]
    rows = [(0, same), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, same), (8, same), (8, same), (9, [1.0]), (None, same), (10, [-1.0, -1.0, 5.0])]
    df = spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA)
    found = by_query(neighbours.nearest(df, "vec_id % 20 = 0"))
    assert found == {0: [(1, 7, 25.0), (2, 8, 25.0), (3, 8, 25.0), (4, 9, 3.0), (5, 10, -7.0)]}
    assert by_query(neighbours.nearest(df, "vec_id = 0", k=1)) == {0: [(1, 7, 25.0)]}
    assert neighbours.nearest(df.limit(0), "vec_id % 20 = 0").count() == 0
