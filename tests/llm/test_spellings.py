"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from linetally.llm import spellings


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plainly(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return found


def test_variants_equal_brute_force(spark):
    rng = random.Random(6)
    counts = {"abcdefg": 1, "abcdefgh": 20, "abcdefghi": 300, "aabcdefghi": 4000, "ébcdefgh": 300}
    for _ in range(150):
        word = "".join(rng.choices("abcé", k=rng.randrange(7, 14)))
        counts[word] = rng.choice([2, 50, 700, 700])
        for _ in range(5):
            k = rng.randrange(len(word) + 1)
            counts[word[:k] + rng.choice(["", "a", "x"]) + word[k + rng.randrange(2):]] = rng.choice([2, 2, 50, 700])
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    df = spark.createDataFrame([*counts.items(), (None, 5)], "word STRING, n BIGINT")
    assert {r.word: tuple(r)[1:] for r in spellings.variants(df).collect()} == plainly(counts)


def test_words_of_documents(spark, scratch):
    rng = random.Random(7)
    stems = ["Information", "informaçãos", "Straßenbahn", "LANGUAGE", "languages", "short", "recherche×a"]
    texts = [None, "", " ", "x" * 5000] + [" ".join(rng.choices(stems, k=60)) + "-" + "É" * 7 for _ in range(60)]
    spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id BIGINT, text STRING, word INT").write.parquet(f"{scratch}/documents.parquet")
    counts = Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found = {r.word: tuple(r)[1:] for r in spellings.document_spellings(spark, scratch).collect()}
    assert found == plainly(counts) and any(form for form, *_ in found.values())
    assert spellings.variants(spark.createDataFrame([], "word STRING, n BIGINT")).count() == 0
