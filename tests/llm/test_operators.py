"""Each operator on small tables with odd rows, against brute force, a round trip or held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm import (
    components, fingerprints, language_id, line_dedup, mixing, ngram_join, packing, pii, quality, token_counts, warc,
)
from linetally.llm.tables import BATCH_ROWS_CONF

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, id STRING, tokens INT, label INT"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, vocabulary: int = 4000) -> list[str]:
    """Made-up words; texts of different seeds share hardly any five-word sequence."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty, blank and very long texts, repeated rows, and extra columns named like the operators' own."""
    long = " ".join(prose(1, 30_000))
    texts = [None, "", " \n\t ", "one", "One", "a b c d e", "a b c d e", "été à Paris.\nété à Paris.", long, long + " end"]
    rows = [(k, text, "en", f"s{k % 3}" if k else None, None, "x", 1, 2) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sets_of(texts: dict[int, str | None]) -> dict[int, set]:
    found = {}
    for doc, text in texts.items():
        words = WORD.findall((text or "").lower())
        found[doc] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    return found


def test_ngram_join_equals_brute_force(spark, monkeypatch):
    texts = {}
    for group in range(12):
        base = prose(100 + group, 150)
        for copy in range(5):
            words, rng = list(base), random.Random(group * 10 + copy)
            for _ in range(copy * 2):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts[len(texts)] = " ".join(words)
    sets, label = sets_of(texts), {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]))[::-1]
                label = {k: new if v == old else v for k, v in label.items()}
    df = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    expected = {(k, len(sets[k]), label[k]) for k in texts}
    assert {tuple(r) for r in ngram_join.similar_groups(df).collect()} == expected
    monkeypatch.setattr(ngram_join, "FAMILY_SHINGLES", 400)  # families are dealt into blocks
    assert {tuple(r) for r in ngram_join.similar_groups(df).collect()} == expected


def test_near_copies_have_few_links(spark, monkeypatch):
    """A large group of near copies is connected by about one link for each member, not one for each band."""
    base, texts = prose(50, 200), []
    for copy in range(120):
        words = list(base)
        words[random.Random(copy).randrange(len(words))] = f"new{copy}"
        texts.append((copy, " ".join(words)))
    counts = []
    monkeypatch.setattr(ngram_join, "components", lambda edges: counts.append(edges.count()) or components.components(edges))
    found = ngram_join.similar_groups(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"))
    assert {r.component_id for r in found.collect()} == {0}
    assert max(counts) <= 2 * len(texts)


def test_ngram_join_on_odd_rows(odd, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(odd).collect()}
    assert [found[k] for k in range(7)] == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 3), (1, 5), (1, 5)]
    assert found[9][1] == 8
    assert ngram_join.similar_groups(empty).count() == 0


def test_components_of_a_shuffled_path(spark):
    nodes = random.Random(3).sample(range(1000), 60)
    edges = list(zip(nodes[:40], nodes[1:40])) + list(zip(nodes[40:], nodes[41:]))
    found = dict(map(tuple, components.components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()))
    assert found == {n: min(part) for part in (nodes[:40], nodes[40:]) for n in part}


def test_line_dedup_keeps_the_first_copy(spark):
    passage, short = " ".join(prose(5, 60)), " ".join(prose(6, 20))
    run = "\n".join(" ".join(prose(k, 12)) for k in range(20, 30))
    rows = [(1, f"start\n{passage}\nend"), (2, f"{short}\n{passage}"), (3, f"{passage}\n{short}\n{passage}"), (4, f"x\n{run}"), (5, f"{run}\ny")]
    got = dict(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).select("doc_id", "text").collect())
    assert got == {1: rows[0][1], 2: short, 3: "", 4: rows[3][1], 5: "y"}


def test_line_dedup_finds_every_repeated_stretch(spark):
    """Removed lines cover each stretch that occurs earlier, and lie in runs of 50 words that occur earlier."""
    rng = np.random.default_rng(3)
    lines = [" ".join(prose(100 + k, int(rng.integers(1, 30)))) for k in range(12)]
    texts = [[] for _ in range(60)]
    for text in texts:
        for _ in range(int(rng.integers(1, 5))):
            first = int(rng.integers(0, 12))
            text += lines[first:first + int(rng.integers(1, 8))]
    places = [(n, k) for n, text in enumerate(texts) for k in range(len(text))]

    def shared(a: tuple[int, int], b: tuple[int, int]) -> int:
        (m, j), (n, k) = a, b
        same = 0
        while j + same < len(texts[m]) and k + same < len(texts[n]) and texts[m][j + same] == texts[n][k + same]:
            same += 1
        return same

    surely, possibly = set(), set()
    for a in places:
        for b in places:
            if a < b and (same := shared(a, b)):
                n, k = b
                upto = np.cumsum([len(line.split()) for line in texts[n][k:k + same]])
                if upto[-1] >= 50:
                    surely |= {(n, k + i) for i in range(int(np.searchsorted(upto, 50)) + 1)}
                    possibly |= {(n, k + i) for i in range(same)}
    df = spark.createDataFrame([(n, "\n".join(text)) for n, text in enumerate(texts)], "doc_id BIGINT, text STRING")
    words = {row.id: {w for p in row.passages for w in range(p.first, p.end)} for row in line_dedup.repeated_passages(df).collect()}
    removed = set()
    for n, k in places:
        first = sum(len(line.split()) for line in texts[n][:k])
        if set(range(first, first + len(texts[n][k].split()))) <= words.get(n, set()):
            removed.add((n, k))
    assert surely and surely <= removed <= possibly


def test_line_dedup_removes_all_repeated_windows(spark):
    """Exactly the words of windows that occur earlier go, wherever lines break and whichever copy is the first."""
    rng = random.Random(4)
    sources = [prose(300 + k, 200) for k in range(4)] + [["same"] * 90, prose(310, 200, vocabulary=2)]
    texts = []
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source, first = rng.choice(sources), rng.randrange(0, 150)
            words += source[first:first + rng.choice([20, 49, 50, 51, 70, 120])] + prose(rng.randrange(10**6), rng.randrange(3))
        texts.append(words)
    seen, expected = set(), {}
    for n, words in enumerate(texts):
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            if window in seen:
                expected.setdefault(n, set()).update(range(k, k + 50))
            seen.add(window)
    df = spark.createDataFrame(
        [(n, "".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in words)) for n, words in enumerate(texts)], "doc_id BIGINT, text STRING")
    found = {r.id: {w for p in r.passages for w in range(p.first, p.end)} for r in line_dedup.repeated_passages(df).collect()}
    assert found == expected
    for row in line_dedup.without_repeated_lines(df).collect():
        gone = expected.get(row.doc_id, set())
        assert row.text.split() == [w for k, w in enumerate(texts[row.doc_id]) if k not in gone] and row.n_removed == len(gone)


def test_line_dedup_cuts_passages_out_of_lines(spark):
    p = " ".join(prose(7, 60))
    broken = p.replace(" ", "\n", 30)
    texts = [p, f"a1 {p} b1\nc", f"a2\n{p} b2", f"a3 {p}\nb3", f" a4\n\n{p}\nb4\n", f"a5 {broken} b5", f"a6\n{p}\n", f"\n{p}\nb7 {p} c7"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = [r.text for r in line_dedup.without_repeated_lines(df).orderBy("doc_id").collect()]
    assert found == [p, "a1 b1\nc", "a2\nb2", "a3\nb3", " a4\n\nb4\n", "a5\nb5", "a6\n", "\nb7 c7"]


def test_line_dedup_follows_a_later_copy(spark):
    """The end of a repeated passage goes too if only a later copy than the first continues with it."""
    passage, end = " ".join(prose(8, 60)), " ".join(prose(9, 10))
    df = spark.createDataFrame([(1, f"{passage}\nother"), (2, f"{passage}\n{end}"), (3, f"{passage}\n{end}")], "doc_id BIGINT, text STRING")
    assert [r.text for r in line_dedup.without_repeated_lines(df).orderBy("doc_id").collect()] == [f"{passage}\nother", end, ""]


def test_line_dedup_finds_further_copies_in_the_first_text(spark):
    """Copies within one text go too, also where their surroundings differ and one word fills whole passages."""
    passage, other = prose(11, 50), prose(12, 40)
    texts = [passage + other + passage + other[7:14] + passage, other[:30] + passage, ["same"] * 200, other[:5] + ["same"] * 50]
    df = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id BIGINT, text STRING")
    found = [r.text.split() for r in line_dedup.without_repeated_lines(df).orderBy("doc_id").collect()]
    assert found == [passage + other + other[7:14], other[:30], ["same"], other[:5]]


def test_line_dedup_covers_runs_of_one_word(spark):
    """Of a run of one word the first window stays and all else goes, however long the run and wherever it begins."""
    texts = [prose(400 + n, n % 7) + [f"same{n}"] * n + prose(500 + n, n % 5) for n in (84, 85, 86, 87, 88, 105, 106, 121, 140, 300)]
    df = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id BIGINT, text STRING")
    found = {r.id: [(p.first, p.end) for p in r.passages] for r in line_dedup.repeated_passages(df).collect()}
    runs = [[k for k, word in enumerate(words) if word.startswith("same")] for words in texts]
    assert found == {k: [(run[0] + 1, run[-1] + 1)] for k, run in enumerate(runs)}


def test_line_dedup_on_odd_rows(odd, empty):
    found = line_dedup.without_repeated_lines(odd)
    assert found.count() == odd.count() and found.columns == [*odd.columns, "n_removed"]
    assert [(r.doc_id, r.text, r.n_removed) for r in found.where("n_removed > 0").collect()] == [(9, "end", 30_000)]
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_fingerprints(odd, empty):
    rows = odd.withColumn("again", F.col("text")).withColumn("other", F.lit("the quick brown fox"))
    found = fingerprints.compared(rows.select("doc_id", "text", "again", "other"), "text", {"again": "again", "other": "other"})
    got = found.collect()
    assert all(r.fingerprint == r.again_fingerprint and r.near_again == 1 for r in got)
    assert all(0 <= r.near_other < 0.2 for r in got)
    assert fingerprints.compared(empty.select("text", F.lit("").alias("b")), "text", {"b": "b"}).count() == 0


def test_surrogates_are_consistent_and_distinct(spark, odd):
    # Personal data and credentials made up for this test.
    text = ("Mail ann.lee@mail.example.com or Ann.Lee@mail.example.com, call +1 (555) 555-0199, pay 4111 1111 1111 1111 "
            'from 10.20.30.40, token = "0123456789abcdef0123". Mrs. Maria Brown met Иван Петров. Version 2.0.1.')
    df = spark.createDataFrame([(1, text), (2, "again ann.lee@mail.example.com")], "doc_id BIGINT, text STRING")
    first, second = (r.text for r in pii.replace_entities(df, "key").orderBy("doc_id").collect())
    for secret in ("ann.lee@", "555-0199", "4111 1111", "10.20.30.40", "0123456789abcdef", "Maria", "Brown", "Иван"):
        assert secret not in first
    assert "Version 2.0.1." in first and "Mrs. " in first
    assert second.removeprefix("again ") in first
    card = re.search(r"(?:\d{4} ){3}\d{4}", first)[0]
    assert pii._luhn(card.replace(" ", "")) == 0
    key = b"k"
    codes = [f"{a}{b}{c}" for a in "abcde" for b in "0123456789" for c in "xyz"]
    assert len({pii.permute(code, key, "test") for code in codes}) == len(codes)
    assert pii.surrogate_collisions(df, "key").count() == 0
    assert pii.replace_entities(odd, "key").where("n_replaced > 0").count() == 0


def test_secrets_of_letters_only_are_replaced(spark):
    # Made up for this test.
    df = spark.createDataFrame([(1, "password=correcthorse")], "doc_id BIGINT, text STRING")
    row = pii.replace_entities(df, "key").first()
    assert row.n_replaced == 1 and row.text.startswith("password=") and "correcthorse" not in row.text


def test_entities_in_their_usual_forms_are_replaced(spark):
    # Personal data and credentials made up for this test.
    found = {
        'token="abcdefgh12345678"': "abcdefgh12345678", "password: hunter2.": "hunter2", "PASSWORD = 'two words'": "two words",
        '{"api_key": "q1w2e3r4t5"}': "q1w2e3r4t5", "Authorization: Bearer abc.def-123456": "abc.def-123456",
        "call 06 12 34 56 78 now": "06 12 34 56 78", "call +49 30 1234567.": "+49 30 1234567", "(030) 12345678": "(030) 12345678",
        "IBAN DE89 3704 0044 0532 0130 00 OK": "89 3704 0044 0532 0130 00", "GB29NWBK60161331926819": "29NWBK60161331926819",
        "from 2001:db8::8a2e:370:7334 to": "2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4": "fe80:0:0:0:1:2:3:4",
    }
    plain = ["on 01.02.2024 10:30", "at 12:30:45", "std::cout", "The key: understanding", "bearer understanding", "Version 2.0.1", "pages 100-200"]
    df = spark.createDataFrame(list(enumerate([*found, *plain])), "doc_id BIGINT, text STRING")
    rows = pii.replace_entities(df, "key").orderBy("doc_id").collect()
    for row, (text, entity) in zip(rows, found.items()):
        before, after = text.split(entity)
        assert row.n_replaced == 1 and entity not in row.text and row.text.startswith(before) and row.text.endswith(after), text
    assert [r.text for r in rows[len(found):]] == plain


def test_people_keep_their_surrogates_within_a_text(spark):
    # People made up for this test.
    texts = [
        "Maria Brown met Brown again. BROWN'S car, Brown's dog, and Maria left.", "MARIA BROWN", "Dr. Smith", "Jordan Lee",
        "My name is Zora O'Neal. Write to O'Neal", "John F. Kennedy-Smith", "Maria went home. The brown dog of Brown stayed.",
        "A browned Brownie for Maria Brown",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    rows = pii.replace_entities(df, "key").orderBy("doc_id").collect()
    given, surname = rows[1].text.title().split(" ")
    assert "Maria" != given and "Brown" != surname
    assert rows[0].text == f"{given} {surname} met {surname} again. {surname.upper()}'S car, {surname}'s dog, and {given} left."
    assert rows[2].text.startswith("Dr. ") and "Smith" not in rows[2].text
    assert "Jordan" not in rows[3].text and "Lee" not in rows[3].text
    assert "Zora" not in rows[4].text and "Neal" not in rows[4].text and rows[4].n_replaced == 2
    assert not {"John", "Kennedy", "Smith"} & set(re.findall(r"\w+", rows[5].text))
    assert rows[6].text == texts[6]
    assert rows[7].text == f"A browned Brownie for {given} {surname}"


@pytest.mark.parametrize("key", [b"k", b"another"])
def test_nothing_stands_for_itself(key):
    for alphabet in (["0123456789"] * 3, ["aeiou", "bcdfghjklmnpqrstvwxyz"], ["aeiou", "-", "aeiou"], ["0123456789"]):
        words = ["".join(chars) for chars in itertools.product(*alphabet)]
        found = [pii.permute(word, key, "test") for word in words]
        assert sorted(found) == sorted(words)
        assert all(a != b for a, b in zip(found, words))


def test_quality_measures_equal_brute_force(odd):
    for row in quality.quality_scores(odd.select("doc_id", "text"), quality.train([], [])).join(odd.distinct(), "doc_id").collect():
        words = WORD.findall(row.text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(5)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row.kept == (not row.base_failed) == (len(words) >= 10 and 5 * len(covered) <= len(words))


def test_quality_model_tells_held_out_rows_apart(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").join(
        spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").orderBy("doc_id").collect()
    learnt, held = rows[::2], rows[1::2]
    model = quality.train([r.text for r in learnt], [r.quality == 1 for r in learnt])
    df = spark.createDataFrame([(r.doc_id, r.text) for r in held], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.kept for r in quality.quality_scores(df, model).collect()}
    assert np.mean([found[r.doc_id] == (r.quality == 1) for r in held]) > 0.9


def test_quality_of_a_text_depends_on_it_alone(spark):
    rng = random.Random(3)
    texts = [" ".join(prose(k, rng.randrange(1, 200), 60)) for k in range(40)] + ["abc", "", "é"]
    model = quality.train(texts, [k % 3 > 0 for k in range(len(texts))])

    def probabilities(some: list[str]) -> dict[str, float]:
        df = spark.createDataFrame(list(enumerate(some)), "doc_id BIGINT, text STRING").coalesce(1)
        return {some[r.doc_id]: r.probability for r in quality.quality_scores(df, model).collect()}

    together = probabilities(texts)
    assert together == probabilities(texts[::-1]) and len(set(together.values())) > 20
    assert all(together[text] == probabilities([text])[text] for text in texts[::14])


def test_quality_model_of_few_labels():
    for n in (2, 3, 4, 6):
        model = quality.train([" ".join(prose(k, 50)) for k in range(n)], [k == 0 for k in range(n)])
        assert 0 < model.probability(np.array([0.0]))[0] < 1


def test_known_language_judges_rows_by_themselves(spark, odd, empty):
    rows = odd.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id") % 2))
    kept = language_id.in_known_language(spark, rows)
    assert kept.columns == rows.columns and kept.count() == odd.where(r"text RLIKE '\\p{L}'").count()
    assert language_id.in_known_language(spark, empty).count() == 0


def test_packing_round_trip(odd, empty):
    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd, path, capacity=512).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    tokens = {doc: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for doc, text in texts.items()}
    assert sum(p.length for p in pieces) == sum(tokens.values()) + tokens[5]
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 512
    assert len(end) <= sum(end.values()) / 512 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_word_encoding_equals_the_tokenizer():
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["It's don't, A.B. x<|endoftext|>y", "İI Σς ΑΣ é ́a", "a\x1cb\x85c d　e", "", "word.\nWord, WORD!!"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoding_keeps_the_words_at_hand(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    for text in ["one two three four", "four Five, été", "four six"]:
        assert np.frombuffer(*encoder.encode([text]), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {"four", "six"}


def test_words_share_an_encoding_whatever_punctuation_ends_them():
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["Word!! word?! WORD, été... x's' 12!! A.B.;", "x<|endoftext|>! İ. İ! \u0958, \ufb2a! H\u0331! ¿qué?", " !! ", "日本。語! ß) µ% ªº"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [word for word in encoder.known if "word" in word.lower()] == ["word"]


def test_words_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    list(encoder.encode(["one two three four"]))
    first = encoder.known["one"]
    list(encoder.encode(["five six"]))
    list(encoder.encode(["one"]))
    assert encoder.known["one"] is first


def test_packing_reads_texts_in_small_batches(spark):
    def sizes(batches):
        for k, batch in enumerate(batches):
            yield pa.RecordBatch.from_pydict({"id": [k], "piece": [0], "start": [len(batch)], "length": [1], "ids_crc32": [0]}, pa.schema(
                [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    before = spark.conf.get(BATCH_ROWS_CONF)
    found = packing.pack(spark.range(0, 3000, 1, 1).mapInArrow(sizes, packing.PIECES)).collect()
    assert sum(r.start for r in found) == 3000 and max(r.start for r in found) <= packing.TEXTS_AT_ONCE
    assert spark.conf.get(BATCH_ROWS_CONF) == before


def test_archives_round_trip(spark, scratch):
    payloads = ["x" * 150_000 + "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\né" * 50, "", None, "WARC/1.1\r\n", "same" * 400, "same" * 400, "short", "short"]
    df = spark.createDataFrame([(k, p, "u\r\nv") for k, p in enumerate(payloads)], "page_id BIGINT, html STRING, url STRING")
    warc.write_archives(warc.archive_records(df, "page_id", "html", "url"), f"{scratch}/archives")
    found = {r.record_id: r for r in warc.read_payloads(spark, f"{scratch}/archives").collect()}
    for k, payload in enumerate(payloads):
        data = (payload or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest, found[k].intact) == (len(data), hashlib.sha1(data).hexdigest(), True)
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 5) if k == 4 else ("response", None))


def test_language_of_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(documents, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_language_of_odd_rows(odd, empty):
    model = language_id.trained_on(odd)
    found = {r.doc_id: r for r in language_id.predict_language(odd, model).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["und", "und", "und", "en"]
    assert language_id.predict_language(empty, language_id.trained_on(empty)).count() == 0


def test_token_counts_equal_all_segmentations():
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -3.1, "ab": -4.0, "▁ab": -4.2, "abb": -5.0, "ba": -4.1}

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        options = [(best(text[:-k])[0] + scores[text[-k:]], best(text[:-k])[1] + 1) for k in range(1, 5) if text[-k:] in scores and k <= len(text)]
        return max(options)

    words = sorted({"".join(random.Random(k).choices("ab", k=k % 9 + 1)) for k in range(200)})
    assert token_counts.word_token_counts(words, token_counts.Vocabulary(scores)).tolist() == [best("▁" + w)[1] for w in words]
    assert token_counts.word_token_counts(["aé"], token_counts.Vocabulary(scores)).tolist() == [3]


def test_token_counts_of_odd_rows(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(odd, path).collect()}
    assert found[0] == found[1] == found[2] == (0, 0) and found[3][0] == 1 and found[8][0] == 30_000
    assert token_counts.count_tokens(empty, path).count() == 0


def test_mixing_meets_its_limits(spark, odd, empty):
    repeats = mixing.source_repeats([900, 90, 10], most_repeats=2.0)
    assert min(repeats) == 1 and max(repeats) == pytest.approx(2.0)
    weights = np.array(mixing.source_repeats([900, 90, 10], most_repeats=None, entropy=0.9)) * [900, 90, 10]
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9)
    rows = [(k, " ".join(["w"] * 10), "big" if k < 800 else "small") for k in range(1000)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    found = mixing.mixed(df, most_repeats=1.5).toPandas()
    assert found.groupby("source").n_tokens.sum().to_dict() == {"big": 8000, "small": 3000}
    assert found.doc_id.nunique() == 1000 and found["pass"].max() == 2
    for near in (1.5 - 1e-9, 1.5 + 1e-9):
        assert mixing.mixed(df, most_repeats=near).toPandas().n_tokens.sum() == 11_000
    assert set(mixing.mixed(odd).select("doc_id").toPandas().doc_id) == set(range(10))
    assert mixing.mixed(odd, keep_text=True).columns == odd.columns
    assert mixing.mixed(empty).count() == 0
