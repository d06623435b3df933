"""Nearest neighbours by inner product, found by multiprobe p-stable hashing.

A table of the index cuts a few random projections of the vectors into intervals; rows with the same intervals share a bucket. A
query visits its own bucket and then those beyond the interval borders nearest to it, in the order in which they are likely to hold
neighbours. What it finds in any table is compared exactly. Vectors come in blocks with tables of their own, and each
block of queries visits every block of vectors, so that a task holds one of each, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import read_table

NEIGHBOURS = 20
# Tables, projections in each, interval width for vectors of length one, and buckets that a query visits in each table. On vectors
# without much structure, where the nearest are hardly nearer than others, these settings find 19 of 20.
TABLES, PROJECTIONS, WIDTH, PROBES = 8, 6, 2.0, 24
BLOCK_ROWS, BLOCK_QUERIES = 25_000, 10_000
QUERIES_AT_ONCE = 256
SEED = 11
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def intervals(vectors: np.ndarray, table: int) -> np.ndarray:
    """Each vector's place in the table's projections, in interval widths."""
    rng = np.random.default_rng([SEED, table])
    directions = rng.normal(size=(vectors.shape[1], PROJECTIONS))
    return vectors @ directions / WIDTH + rng.uniform(size=PROJECTIONS)


def bucket_codes(cells: np.ndarray) -> np.ndarray:
    return (cells.astype(np.int64) + (1 << 9)) @ (1 << 10) ** np.arange(PROJECTIONS)


def probes(places: np.ndarray, visits: int) -> np.ndarray:
    """Codes of the buckets to visit per query: those whose borders are nearest, by the sum of squared distances, first."""
    steps = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
    own = np.floor(places)
    inside = places - own
    cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)
    total = sum(cost[:, k, steps[:, k] + 1] for k in range(PROJECTIONS))
    first = np.argsort(total, axis=1, kind="stable")[:, :visits]
    return bucket_codes(own[:, None, :] + steps[first])


def visited(queries: np.ndarray, vectors: np.ndarray, visits: int) -> np.ndarray:
    """Which vectors lie in a bucket that a query visits in any table, as a matrix of queries and vectors."""
    seen = np.zeros((len(queries), len(vectors)), dtype=bool)
    for table in range(TABLES):
        buckets, bucket = np.unique(bucket_codes(np.floor(intervals(vectors, table))), return_inverse=True)
        wanted = probes(intervals(queries, table), visits)
        at = np.minimum(np.searchsorted(buckets, wanted), len(buckets) - 1)
        visit = np.zeros((len(queries), len(buckets)), dtype=bool)
        rows, columns = np.nonzero(buckets[at] == wanted)
        visit[rows, at[rows, columns]] = True
        seen |= visit[:, bucket]
    return seen


def padded(column: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(column), size))
    for row, values in enumerate(column):
        out[row, :len(values)] = values
    return out


def searcher(size: int, longest: float, k: int, visits: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds the ``k`` best vectors of a block for each query of a block."""

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id", kind="stable")
            ids, vectors = rows.vec_id.to_numpy(), padded(rows.embedding, size)
            # One more component gives all vectors the same length; then the nearest have the largest inner product.
            scaled = vectors / longest
            rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
            scaled = np.column_stack([scaled, rest])
            for first in range(0, len(asked), QUERIES_AT_ONCE):
                part = asked.iloc[first:first + QUERIES_AT_ONCE]
                queries = padded(part.embedding, size)
                unit = np.column_stack([queries / np.sqrt((queries**2).sum(axis=1))[:, None], np.zeros(len(queries))])
                seen, scores = visited(unit, scaled, visits), queries @ vectors.T
                for n, query in enumerate(part.vec_id):
                    # A query whose buckets hold too few visits them all.
                    near = np.flatnonzero((seen[n] if seen[n].sum() > k else True) & (ids != query))
                    if len(near) > k:
                        least = np.partition(scores[n, near], -k)[-k]
                        near = near[scores[n, near] >= least - 1e-9 * max(1.0, abs(least))]
                    # Summed in one order, so that equal vectors have equal scores.
                    exact = (vectors[near] * queries[n]).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest(df: DataFrame, is_query: str, k: int = NEIGHBOURS, visits: int = PROBES) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ``k`` largest inner products found for each row that meets ``is_query``.

    ``df`` has ``vec_id`` and ``embedding``; other columns don't matter. A query never finds rows with its own id. Equal scores
    rank by id, and repeated rows are found repeatedly. Rows without an id, and vectors that are NULL, empty, zero or hold a NULL or non-finite component, take no
    part; shorter vectors count as if zeros followed. With ``k`` rows or fewer all are returned, with no rows none.
    """
    vectors = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)")
    facts = vectors.agg(
        F.count("*").alias("n"), F.count_if(F.expr(is_query)).alias("asked"), F.max(F.size("embedding")).alias("size"),
        F.max(F.expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + x * x))")).alias("longest")).first()
    blocks, parts = -(-facts.n // BLOCK_ROWS) or 1, -(-facts.asked // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return rows.select("vec_id", "embedding", F.expr(f"pmod(xxhash64(vec_id), {n})").alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    rows = dealt(vectors, "block", blocks, "part", parts).groupBy("block", "part")
    asked = dealt(vectors.where(is_query), "part", parts, "block", blocks).groupBy("block", "part")
    found = rows.cogroup(asked).applyInPandas(searcher(facts["size"] or 0, facts.longest or 1.0, k, visits), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
