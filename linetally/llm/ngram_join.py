"""Exact Jaccard join of documents on their word n-grams, by prefix trees.

Documents with equal n-gram sets count as one. MinHash bands bring those that may be similar into
families; a pair at the least similarity is left apart with a probability of about one in ten million.
A family's sets, their n-grams in one order for all, go into a prefix tree. Looking up a set adds up the
overlap along the tree's branches, once for all sets that share a beginning, and leaves a branch
as soon as the n-grams that remain can't make up for those that are missing.

Only links between different components matter, so a set isn't compared with those it is
already connected to, and a group of near copies costs little more than one comparison for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.llm.tables import read_table, settled
from linetally.llm.text_hashes import shingles, text_blocks, words

WIDTH = 5
PERCENT = 80
BANDS, ROWS = 30, 4
FAMILY_SHINGLES = 2_000_000

_ODD = np.random.default_rng(5).integers(0, 1 << 31, (BANDS * ROWS, 2)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit code of the whole set, and the band keys of each text."""
    for batch in batches:
        ids = batch.column(0)
        for block in text_blocks(batch.column(1)):
            codes, first = shingles(words(block, lower=True), width)
            text = np.repeat(np.arange(len(block)), np.diff(first))
            order = np.lexsort((codes, text))
            codes, text = codes[order], text[order]
            fresh = np.ones(len(codes), dtype=bool)
            fresh[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
            codes, text = codes[fresh], text[fresh]
            sizes = np.bincount(text, minlength=len(block))
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            keys = np.zeros((len(filled), BANDS), dtype=np.uint64)
            sums = np.zeros((2, len(block)), dtype=np.uint64)
            if len(filled):
                sums[0, filled] = np.add.reduceat(codes, starts)
                sums[1, filled] = np.add.reduceat((codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), starts)
                half = (codes >> np.uint64(32)).astype(np.uint32)
                for k, (shift, factor) in enumerate(_ODD):
                    least = np.minimum.reduceat((half ^ shift) * factor, starts).astype(np.uint64)
                    band = keys[:, k // ROWS]
                    keys[:, k // ROWS] = (band ^ least ^ np.uint64(k // ROWS << 40)) * np.uint64(0x9E3779B97F4A7C15) ^ (band >> np.uint64(31))
            counts = np.where(sizes > 0, BANDS, 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first, len(block)), pa.array(sizes.astype(np.int64)),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists],
                names=["id", "n_shingles", "code", "code2", "keys"])


class _Tree:
    """A prefix tree with whole stretches of n-grams on its branches."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int]):
        order = sorted(range(len(sets)), key=lambda k: sets[k].tobytes())
        self.sizes, self.order = sizes, order
        self.root = self._branch(sets, order, 0)

    def _branch(self, sets: list[np.ndarray], members: list[int], depth: int) -> tuple:
        """(n-grams shared by all members, sets that end there, branches, most n-grams left below, least size)."""
        stack = [(members, depth, None)]
        top = None
        while stack:
            members, depth, parent = stack.pop()
            low, high = sets[members[0]], sets[members[-1]]
            shared = min(len(low), len(high))
            unequal = np.flatnonzero(low[depth:shared] != high[depth:shared])
            end = depth + int(unequal[0]) if len(unequal) else shared
            ended = [k for k in members if len(sets[k]) == end]
            node = (low[depth:end], ended, [], max(len(sets[k]) for k in members) - end, min(self.sizes[k] for k in members))
            if parent is None:
                top = node
            else:
                parent[2].append(node)
            deeper = [k for k in members if len(sets[k]) > end]
            stack += [(list(group), end, node) for _, group in groupby(deeper, key=lambda k: sets[k][end])]
        return top

    def matches(self, present: np.ndarray, held: int, size: int, percent: int) -> Iterator[int]:
        """Members similar to the set whose n-grams are marked in ``present``; ``held`` is how many are."""
        stack = [(self.root, 0)]
        while stack:
            (branch, ended, below, left, least), overlap = stack.pop()
            overlap += int(np.count_nonzero(present[branch]))
            if (100 + percent) * (overlap + min(left, held - overlap)) < percent * (size + least):
                continue
            for k in ended:
                if (100 + percent) * overlap >= percent * (size + self.sizes[k]):
                    yield k
            stack += [(node, overlap) for node in below]


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the first of its component; sets link when their Jaccard similarity reaches ``percent``.

    N-grams found in one set only can't be shared; they count in the sizes but stay out of the tree. The others are
    ordered by how many sets hold them, most first, which makes long common beginnings.
    """
    sizes = [len(s) for s in sets]
    grams, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.lexsort((grams, -counts))] = np.arange(len(grams))
    common = int((counts > 1).sum())
    ranked = np.split(rank[index], np.cumsum(sizes)[:-1])
    shared = [np.sort(r[r < common]).astype(">u4") for r in ranked]
    tree = _Tree(shared, sizes)
    shared = [s.astype(np.int64) for s in shared]
    parent = list(range(len(sets)))

    def find(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    def join(a: int, b: int) -> None:
        a, b = sorted((find(a), find(b)))
        parent[b] = a

    for a, b in zip(tree.order, tree.order[1:]):
        overlap = len(np.intersect1d(shared[a], shared[b], assume_unique=True))
        if (100 + percent) * overlap >= percent * (sizes[a] + sizes[b]):
            join(a, b)
    groups = {}
    for k in range(len(sets)):
        groups.setdefault(find(k), []).append(k)
    if len(groups) > 1:
        present = np.zeros(common, dtype=bool)
        largest = max(groups.values(), key=len)
        for k in (k for group in groups.values() if group is not largest for k in group):
            present[shared[k]] = True
            for other in tree.matches(present, len(shared[k]), sizes[k], percent):
                join(k, other)
            present[shared[k]] = False
    return [find(k) for k in range(len(sets))]


def _family_links(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect each group of rows with equal family and block; rows come sorted by these."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            for block in text_blocks(batch.column(3)):
                codes, first = shingles(words(block, lower=True), width)
                for k in range(len(block)):
                    yield *keys[block.first + k], np.unique(codes[first[k]:first[k + 1]])

    found = []
    for _, group in groupby(rows(), key=lambda row: row[:2]):
        ids, sets = zip(*(row[2:] for row in group))
        if len(ids) > 1:
            found += [(ids[k], ids[at]) for k, at in enumerate(linked(list(sets), percent)) if k != at]
        if len(found) > 10_000:
            yield _edges(found)
            found = []
    yield _edges(found)


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], names=["a", "b"])


def _star_links(near: DataFrame) -> DataFrame:
    """Links that connect each ``id`` with all of its ``firsts``, at most one for each band.

    An id is linked with the smallest of them, and that one with the others. Near copies share most of these, so
    that a group of them has about one link for each member.
    """
    hub = F.col("firsts")[0]
    others = near.select(hub.alias("a"), F.explode("firsts").alias("b")).distinct()
    return near.select(F.col("id").alias("a"), hub.alias("b")).union(others).where("a != b")


def _prime_from(n: int) -> int:
    while any(n % k == 0 for k in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def similar_groups(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, percent: int = PERCENT,
) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Words are runs of characters other than white space, with A-Z in lower case. A text with fewer than
    ``width`` words has one n-gram, all of them; NULL and blank texts have none, are linked with nothing and
    keep their own id. Rows without an id have a NULL component; rows that share an id are one document.

    A family too large for one task is dealt into blocks anew in every round, along the lines of an affine
    plane, so that any two members meet in some round. Rounds end as soon as no band key joins different
    components, which for near copies is after a few.
    """
    source = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = settled(source.mapInArrow(
        lambda batches: _sketches(batches, width), "id BIGINT, n_shingles BIGINT, code BIGINT, code2 BIGINT, keys ARRAY<BIGINT>"))
    known = sketches.where("id IS NOT NULL AND n_shingles > 0")
    firsts = known.groupBy("code", "code2", "n_shingles").agg(F.min("id").alias("first"))
    members = settled(known.join(firsts, ["code", "code2", "n_shingles"]).select("id", "first", "n_shingles", "keys"))
    keys = members.where("id = first").select("id", "n_shingles", F.explode("keys").alias("key")).distinct()
    joint = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    keys = settled(keys.join(joint.select("key"), "key"))
    links = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = df.sparkSession.createDataFrame([], "a BIGINT, b BIGINT")
    turn, blocks = 0, 1
    labelled = keys.withColumn("label", F.col("id"))
    while turn <= blocks:
        open_keys = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("id").alias("b"))
        near = labelled.join(open_keys.where("low != high").select("key", "b"), "key")
        near = settled(near.groupBy("id", "n_shingles").agg(F.sort_array(F.collect_set("b")).alias("firsts")))
        if near.isEmpty():
            break
        family = components(_star_links(near))
        sized = near.select(F.col("id").alias("node"), "n_shingles").join(family, "node")
        size = sized.groupBy("label").agg(F.sum("n_shingles").alias("size"))
        if turn == 0:
            largest = size.agg(F.max("size")).first()[0]
            blocks = 1 if largest <= FAMILY_SHINGLES else _prime_from(-(-largest // FAMILY_SHINGLES))
        line, slope = F.pmod(F.xxhash64("node"), F.lit(blocks)), F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks))
        block = slope if turn == blocks else F.pmod(line + turn * slope, F.lit(blocks))
        placed = sized.join(size, "label").select(
            F.col("node").alias("id"), F.col("label").alias("family"),
            F.when(F.col("size") > FAMILY_SHINGLES, block).otherwise(F.lit(0)).alias("block"))
        texts = source.join(placed, "id").select("family", "block", "id", "text")
        texts = texts.repartition("family", "block").sortWithinPartitions("family", "block", "id")
        found = settled(found.union(texts.mapInArrow(
            lambda batches: _family_links(batches, width, percent), "a BIGINT, b BIGINT")))
        turn += 1
        if blocks == 1:
            break
        labels = components(found)
        labelled = keys.join(labels, F.col("id") == F.col("node"), "left").select(
            "key", "id", "n_shingles", F.coalesce("label", "id").alias("label"))
    groups = components(links.union(found))
    return sketches.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("label", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share at least four fifths of their five-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


def one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents without those whose group has one with a smaller id; columns stay as they are."""
    groups = similar_groups(documents).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(groups, "doc_id", "left_anti")
