"""The Merkle manifest against a plain statement of its rules."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from linetally.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each first one the siblings before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = place // 16 * 16
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
        places = [place // 16 for place in places]
    return nodes[0], paths


def plainly(rows: list[tuple]) -> dict[int, tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: climb([leaf_of(row) for row in groups[name]]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    found = {}
    for name, upper in zip(names, above):
        for row, path in zip(groups[name], trees[name][1]):
            small = "".join(c.lower() if c.isascii() else c for c in row[4]) if row[4] is not None else None
            node = leaf_of((*row[:4], small) if zlib.crc32(str(row[0]).encode()) % 5 == 0 else row)
            for before, after in path + upper:
                node = digest(before + node + after)
            siblings = "".join(before + after for before, after in path + upper)
            found[row[0]] = (leaf_of(row), trees[name][0], root, digest(siblings), node, node == root)
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16}, {"é": 700, "z": 257, "Z": 256, **{f"s{k}": 1 for k in range(20)}}])
def test_manifest_equals_the_plain_rules(spark, scratch, sizes):
    rng = random.Random(5)
    texts = ["", None, "ABC é É", "abc", "Word\nword"]
    ids = rng.sample(range(10**6), sum(sizes.values()))
    sources = [source for source, n in sizes.items() for _ in range(n)]
    rows = [(k, source, rng.choice(["en", None]), rng.choice([3, None]), rng.choice(texts)) for k, source in zip(ids, sources)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING")
    df.selectExpr("*", "1 AS leaf", "2 AS tree").write.parquet(f"{scratch}/documents.parquet")
    found = manifest.documents_with_proofs(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plainly(rows)


def test_manifest_of_equal_and_no_rows(spark):
    schema = "id BIGINT, group STRING, leaf STRING, claimed STRING"
    same = spark.createDataFrame([(None, None, digest("x"), None)] * 3, schema)
    assert [r.verified for r in manifest.manifest(same).collect()] == [True] * 3
    assert manifest.manifest(spark.createDataFrame([], schema)).count() == 0
