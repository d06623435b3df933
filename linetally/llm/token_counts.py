"""Token counts under a unigram vocabulary, with the scores of shared word beginnings computed once.

The best segmentation of a word's first n characters doesn't depend on what
follows, so all distinct words go into one trie. Each node holds the best score
of the beginning it stands for and the number of pieces in it; a word's count is
read off the node it ends at.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table
from linetally.llm.text_hashes import spaced

WORD_START = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
CELLS_AT_ONCE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def piece_scores(model_bytes: bytes) -> dict[str, float]:
    """Log probabilities of a vocabulary's ordinary pieces.

    The file ranks pieces by frequency without giving one, so piece number r gets
    a Zipf probability, proportional to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = np.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: float(-np.log(r) - total) for r, piece in enumerate(pieces, 1)}


class Vocabulary:
    """Piece scores found by a hash of the piece's characters."""

    def __init__(self, scores: dict[str, float]):
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        keys = np.zeros(len(scores), dtype=np.uint64)
        for length in {len(piece) for piece in scores}:
            at = [i for i, piece in enumerate(scores) if len(piece) == length]
            pieces = np.array([p for p in scores if len(p) == length], dtype=f"U{length}")
            keys[at] = _prefix_hashes(pieces.view(np.uint32).reshape(-1, length))[-1]
        order = np.argsort(keys)
        self.keys, self.scores = np.append(keys[order], ~np.uint64(0)), np.append(list(scores.values()), 0.0)
        self.scores[:-1] = self.scores[:-1][order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` that are hashes of pieces, and those pieces' scores."""
        likely = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        found = np.searchsorted(self.keys[:-1], keys[likely])
        hit = self.keys[found] == keys[likely]
        return likely[hit], self.scores[found[hit]]


def _prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Row k has the hash of the words' first k characters; h(ab) = h(a) * BASE ** len(b) + h(b)."""
    coded = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    coded ^= coded >> np.uint64(29)
    coded *= np.uint64(0x94D049BB133111EB)
    out = np.zeros((chars.shape[1] + 1, len(chars)), dtype=np.uint64)
    for k in range(chars.shape[1]):
        out[k + 1] = out[k] * BASE + coded[:, k]
    return out


def word_token_counts(words: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each word; ``words`` are distinct, sorted and not empty.

    Sorted words are a trie laid out flat: a word's own nodes are the beginnings
    it doesn't share with the word before it. Level by level, the best score
    of every new beginning is computed from those of its own beginnings, and shared
    ones are taken over. A character that no piece covers costs one token for
    each of its UTF-8 bytes. Of equally good segmentations the one whose last
    piece is longest counts.
    """
    width = max(map(len, words)) + 1
    chars = np.array([WORD_START + w for w in words], dtype=f"U{width}").view(np.uint32).reshape(-1, width)
    length = np.array([len(w) + 1 for w in words])
    shared = np.concatenate([[0], np.minimum(
        np.where((differ := chars[1:] != chars[:-1]).any(axis=1), differ.argmax(axis=1), width),
        np.minimum(length[1:], length[:-1]))])
    hashes = _prefix_hashes(chars)
    best = np.zeros((width + 1, len(words)))
    pieces = np.zeros((width + 1, len(words)), dtype=np.int32)
    powers = np.cumprod(np.full(vocabulary.longest, BASE))
    for end in range(1, width + 1):
        own = np.flatnonzero((shared < end) & (length >= end))
        score, count = np.full(len(own), -np.inf), np.zeros(len(own), dtype=np.int32)
        whole = hashes[end, own]
        for size in range(1, min(end, vocabulary.longest) + 1):
            place, gain = vocabulary.find(whole - hashes[end - size, own] * powers[size - 1])
            total = best[end - size, own[place]] + gain
            better = total >= score[place]
            place = place[better]
            score[place], count[place] = total[better], pieces[end - size, own[place]] + 1
        bare = np.flatnonzero(np.isneginf(score))
        code = chars[own[bare], end - 1]
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        score[bare] = best[end - 1, own[bare]] + size * vocabulary.byte_score
        count[bare] = pieces[end - 1, own[bare]] + size
        best[end, own], pieces[end, own] = score, count
        owner = np.zeros(len(words), dtype=np.int64)
        owner[own] = own
        owner = np.maximum.accumulate(owner)
        best[end], pieces[end] = best[end, owner], pieces[end, owner]
    return pieces[length, np.arange(len(words))]


def _counted(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(scores)
    for batch in batches:
        texts = [spaced(text.as_py() or "") for text in batch.column(1)]
        distinct = set()
        for text in texts:
            distinct.update(text.split(" "))
        tokens = {"": 0}
        by_width = defaultdict(list)
        for word in sorted(distinct - {""}):
            by_width[len(word).bit_length()].append(word)
        for bits, words in by_width.items():
            at_once = max(1, CELLS_AT_ONCE >> bits)
            for k in range(0, len(words), at_once):
                part = words[k:k + at_once]
                tokens.update(zip(part, word_token_counts(part, vocabulary).tolist()))
        n_words, n_tokens = [], []
        for text in texts:
            found = text.split(" ")
            n_words.append(len(found) - found.count(""))
            n_tokens.append(sum(map(tokens.__getitem__, found)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
            names=["id", "n_words", "n_tokens"])


def count_tokens(
    df: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: ``id_column``, ``n_words`` and ``n_tokens``.

    Words are what space, tab, LF, CR, vertical tab and form feed separate. NULL
    and blank texts have 0 tokens, repeated rows are each counted and other
    columns are ignored. The vocabulary file is read once, where the query is
    built, and broadcast (tens of thousands of pieces).
    """
    with open(vocabulary_file, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(piece_scores(f.read()))
    return df.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        lambda batches: _counted(batches, shared.value), "id BIGINT, n_words BIGINT, n_tokens BIGINT",
    ).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/{VOCABULARY_FILE}")
