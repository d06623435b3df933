"""Packing of tokenized documents into sequences of a fixed length by linear grouping.

Documents are cut into pieces no longer than a sequence, and only the number of
pieces of each length decides the plan, so planning handles a table of at most
``capacity`` rows however large the corpus is. Large lengths are rounded up to the
largest of their group, all groups holding about equally many pieces; full
configurations of these few sizes are laid out; the pieces themselves take the
places, and small pieces go to the fullest sequence that still has room.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit
from tokenizers.pre_tokenizers import Sequence as InOrder

from linetally.llm.tables import read_table, settled, small_batches

CAPACITY = 4096
END_TOKEN = 1
GROUPS = 24
SMALL_SHARE = 8
LANES = 64
CACHED_WORDS = 150_000
WORDS_AT_ONCE = 50
TEXTS_AT_ONCE = 500
LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
VOCABULARY_FILE = "word_bpe_49k.json"
PIECES = "id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
Run = tuple[int, int, int, int, int]

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of words as little-endian 32-bit bytes, looked up once for each distinct word of the texts at hand.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in order. It also splits a word between a letter and final punctuation and
    lowers its case, so such forms share one encoding, and takes words of lower-case Latin letters
    as they are. Once more than ``CACHED_WORDS`` are known, they are set aside, and those not met again
    are forgotten the next time.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = InOrder([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        self.aside: dict[str, bytes] = {}
        whole = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(mark for mark in punctuation if mark not in whole)
        tokens = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.word_end[[k for token, k in tokens.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.aside = {}, self.known
        found = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = found.flatten().dictionary_encode()
        codes = self._word_codes(words.dictionary)
        places, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(found)).tolist()
        return (b"".join(codes[places[start:end]].tolist()) for start, end in zip([0, *ends], ends))

    def _word_codes(self, words: pa.Array) -> np.ndarray:
        """Looks words up by their stems, with plain letters in lower case, and by the punctuation after them."""
        stems = pc.utf8_rtrim(words, self.marks)
        last = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        split = np.array(list(map(_stays_letter, _strings(last.dictionary))), dtype=bool)[last.indices.to_numpy()]
        stems = pc.if_else(pa.array(split), stems, words)
        codes = self._codes(pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems))
        marked = np.flatnonzero(pc.not_equal(pc.binary_length(stems), pc.binary_length(words)))
        pairs = zip(_strings(words.take(pa.array(marked))), _strings(stems.take(pa.array(marked))))
        codes[marked] += self._codes(pa.array([word[len(stem):] for word, stem in pairs], pa.large_string()))
        return codes

    def _codes(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        distinct = _strings(coded.dictionary)
        codes = list(map(self.known.get, distinct))
        missing = [k for k, code in enumerate(codes) if code is None]
        self._learn([distinct[k] for k in missing])
        for k in missing:
            codes[k] = self.known[distinct[k]]
        return np.array(codes, dtype=object)[coded.indices.to_numpy()]

    def _learn(self, words: list[str]) -> None:
        plain, letters, others = [], [], []
        for word in words:
            if word in self.aside:
                self.known[word] = self.aside[word]
            else:
                (plain if LATIN.fullmatch(word) else letters if word.isalpha() else others).append(word)
        for tokenizer, new in ((self.plain, plain), (self.tokenizer, letters)):
            together = [new[at:at + WORDS_AT_ONCE] for at in range(0, len(new), WORDS_AT_ONCE)]
            joined = tokenizer.encode_batch_fast([" ".join(some) for some in together], add_special_tokens=False)
            for some, coded in zip(together, joined):
                if not self._learn_letters(some, coded.ids):
                    others += some
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def _learn_letters(self, words: list[str], found: list[int]) -> bool:
        """Cuts the ids of words encoded as one text after each word's last token.

        Learns all words, or none if the tokenizer sees other word ends.
        """
        ids = np.array(found, dtype="<u4")
        ends = (4 * np.flatnonzero(self.word_end[ids]) + 4).tolist()
        if len(ends) != len(words):
            return False
        coded = ids.tobytes()
        self.known.update((word, coded[start:end]) for word, start, end in zip(words, [0, *ends], ends))
        return True


def _stays_letter(character: str) -> bool:
    """Whether the tokenizer's normal form of a character has letters only, so that punctuation after it stands alone."""
    return normalize("NFC", character).lower().isalpha()


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int) -> Iterator[pa.RecordBatch]:
    key = zlib.crc32(tokenizer_json.encode())
    encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(tokenizer_json))
    end = np.array([END_TOKEN], dtype="<u4").tobytes()
    for batch in batches:
        rows = []
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(first, TEXTS_AT_ONCE)
            texts = [text or "" for text in part.column(1).to_pylist()]
            for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            names=["id", "piece", "start", "length", "ids_crc32"])


def token_pieces(
    df: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each text's ids and a final end token, cut every ``capacity`` tokens; NULL reads as an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())
    return df.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        lambda batches: _pieces(batches, shared.value, capacity), PIECES)


class _Bins:
    """Runs of equal sequences, ordered by the room left in them.

    A run is (room, first sequence, sequences). Sizes are placed as (size, how many
    pieces, first sequence, offset): one piece in each of the run's sequences.
    """

    def __init__(self, capacity: int):
        self.capacity, self.used = capacity, 0
        self.open: list[tuple[int, int, int]] = []
        self.placed: list[tuple[int, int, int, int]] = []

    def put(self, room: int, first: int, count: int, size: int) -> int:
        """Places ``size`` once in each of the sequences; the room that then remains."""
        self.placed.append((size, count, first, self.capacity - room))
        return room - size

    def leave(self, room: int, first: int, count: int) -> None:
        if room:
            insort(self.open, (room, first, count))

    def best_fit(self, size: int, count: int) -> None:
        """Places pieces of one size, each into the fullest sequence with room for it, or into new ones."""
        while count:
            k = bisect_left(self.open, (size,))
            if k == len(self.open):
                new = -(-count // (self.capacity // size))
                room, first, many = self.capacity, self.used, new
                self.used += new
            else:
                room, first, many = self.open.pop(k)
            if count < many:
                self.leave(room, first + count, many - count)
                many = count
            while room >= size and count >= many:
                room = self.put(room, first, many, size)
                count -= many
            if room >= size and count:
                self.leave(self.put(room, first, count, size), first, count)
                first, many, count = first + count, many - count, 0
            self.leave(room, first, many)


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The configuration of the available sizes that fills a sequence most: how often it takes each.

    Dynamic programming over reachable sums; of equally full ones, that with the larger sizes first.
    """
    reached = {0: None}
    for i, size in enumerate(sizes):
        for total in sorted(reached, reverse=True):
            for n in range(1, min(left[i], (capacity - total) // size) + 1):
                reached.setdefault(total + n * size, (i, n, total))
    best, taken = max(reached), [0] * len(sizes)
    while reached[best]:
        i, n, best = reached[best]
        taken[i] = n
    return taken


def plan_packing(
    histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS,
) -> list[tuple[int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, as (length, pieces, first sequence, offset).

    The pieces of an entry take the same offset in consecutive sequences.
    """
    bins = _Bins(capacity)
    large = sorted(((size, n) for size, n in histogram.items() if n and size > capacity // SMALL_SHARE), reverse=True)
    total = sum(n for _, n in large)
    queues: list[list[list[int]]] = []
    filled = 0
    for size, n in large:
        if not queues or filled * groups >= len(queues) * total:
            queues.append([])
        queues[-1].append([size, n])
        filled += n
    sizes = [queue[0][0] for queue in queues]
    left = [sum(n for _, n in queue) for queue in queues]
    while any(left):
        taken = _fullest(sizes, left, capacity)
        repeat = min(n // k for n, k in zip(left, taken) if k)
        runs = [(capacity, bins.used, repeat)]
        bins.used += repeat
        for i, k in enumerate(taken):
            left[i] -= k * repeat
            for _ in range(k):
                runs = list(_substituted(bins, runs, queues[i]))
        for run in runs:
            bins.leave(*run)
    for size in sorted((s for s in histogram if s <= capacity // SMALL_SHARE), reverse=True):
        bins.best_fit(size, histogram[size])
    return bins.placed


def _substituted(bins: _Bins, runs: list[tuple[int, int, int]], queue: list[list[int]]) -> Iterator[tuple]:
    """Gives each sequence of the runs the largest piece left in a group; splits runs where lengths change."""
    for room, first, count in runs:
        while count:
            size, n = queue[0]
            many = min(n, count)
            yield bins.put(room, first, many, size), first, many
            first, count = first + many, count - many
            queue[0][1] -= many
            if not queue[0][1]:
                queue.pop(0)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with columns as in ``PIECES``.

    Pieces of one length are numbered in ``LANES`` lanes, by a hash of their row, so
    that no task numbers all pieces of a common length; the plan's entries are then
    found by length and number. Equal rows get places of their own. An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    lane = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(LANES)).cast("int")
    with small_batches(spark, TEXTS_AT_ONCE):
        pieces = settled(pieces.withColumn("lane", lane))
    counts = pieces.groupBy("length", "lane").count().collect()
    before, histogram = [], {}
    for length, number, n in sorted(map(tuple, counts)):
        before.append((length, number, histogram.get(length, 0)))
        histogram[length] = histogram.get(length, 0) + n
    starts, placed = {}, []
    for length, n, first, offset in plan_packing(histogram, capacity):
        at = starts.get(length, 0)
        placed.append((length, at, at + n, first, offset))
        starts[length] = at + n
    lanes = spark.createDataFrame(before, "length BIGINT, lane INT, before BIGINT")
    plan = spark.createDataFrame(placed, "length BIGINT, low BIGINT, high BIGINT, first BIGINT, offset BIGINT")
    order = Window.partitionBy("length", "lane").orderBy("id", "piece", "ids_crc32")
    numbered = (
        pieces.withColumn("number", F.row_number().over(order) - 1)
        .join(F.broadcast(lanes), ["length", "lane"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    here = (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    return numbered.join(F.broadcast(plan.withColumnRenamed("length", "size")), (F.col("length") == F.col("size")) & here).select(
        "id", "piece", "start", "length", "ids_crc32",
        (F.col("first") + F.col("number") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(
    df: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenizes and packs a table of texts: one row per piece, with its sequence and its place in it."""
    return pack(token_pieces(df, tokenizer_file, capacity, id_column, text_column), capacity).withColumnRenamed("id", id_column)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The packing vocabulary's file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(tokenizer_dir))
