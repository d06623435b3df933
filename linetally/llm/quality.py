"""Quality filter: base rules and a hashed n-gram logistic regression with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table
from linetally.llm.text_hashes import TextBlock, Words, shingles, text_blocks, words

BUCKET_BITS = 18
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_PROBABILITY = 0.5
SAMPLE_ROWS = 3000
SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
SCHEMA = (
    "id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, probability DOUBLE, kept BOOLEAN"
)


@dataclass
class QualityModel:
    """Weights of hashed word and byte n-grams, and the calibration of their score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -40, 40)))


def _features(block: TextBlock, found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed buckets and the first one of each text: single words, word pairs, then byte 4-grams.

    Word features fill one half of the buckets and byte features the other.
    """
    shift = np.uint64(64 - BUCKET_BITS + 1)
    half = 1 << (BUCKET_BITS - 1)
    yield (found.code >> shift).astype(np.int64), found.first_word
    pairs, first = shingles(found, 2)
    yield (pairs >> shift).astype(np.int64), first
    data = block.data.astype(np.uint32)
    if len(data) >= 4:
        quad = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        quad = (quad * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS + 1)
        inside = np.ones(len(quad), dtype=bool)  # those that don't run on into the next text
        for back in (1, 2, 3):
            last = block.offsets[1:-1] - back
            inside[last[(last >= 0) & (last < len(quad))]] = False
        starts = np.concatenate([[0], np.cumsum(inside)])[np.minimum(block.offsets, len(quad))]
        yield half + quad[inside].astype(np.int64), starts


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, added up by themselves so that other texts don't change the rounding."""
    total, some = np.zeros(len(first) - 1), np.diff(first) > 0
    if some.any():
        total[some] = np.add.reduceat(values[:first[-1]].astype(np.float64), first[:-1][some])
    return total


def _scores(block: TextBlock, found: Words, weights: np.ndarray) -> np.ndarray:
    """Sum over the feature kinds of the weights' sum divided by the root of their number."""
    score = np.zeros(len(block))
    for buckets, first in _features(block, found):
        score += _sums(weights[buckets], first) / np.sqrt(np.maximum(np.diff(first), 1))
    return score


def _repeated_words(found: Words, width: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of ``width`` words found twice or more in it."""
    counts = np.diff(found.first_word)
    codes, first = shingles(found, width)
    text = np.repeat(np.arange(len(counts)), np.diff(first))
    keyed = codes ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    again = np.zeros(len(codes), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    at = (np.arange(len(codes)) - first[text] + found.first_word[text])[again]
    cover = np.zeros(len(found.code) + 1, dtype=np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + width, -1)
    inside = np.cumsum(cover)[:-1] > 0
    return _sums(inside, found.first_word).astype(np.int64)


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for block in text_blocks(texts):
            found = words(block)
            n_words = np.diff(found.first_word)
            lead = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            chars = _sums(lead[found.end] - lead[found.start], found.first_word).astype(np.int64)
            symbols = _sums(np.isin(block.data, SYMBOLS), block.offsets).astype(np.int64)
            part = texts.slice(block.first, len(block))
            lines = [_repeated_lines(x.as_py() or "") for x in part]
            repeated = _repeated_words(found)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            probability = model.probability(_scores(block, found, model.weights) + model.bias)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first, len(block)), *map(pa.array, (
                    n_words, chars, symbols, np.array(lines, dtype=np.int64), repeated, failed, probability,
                    ~failed & (probability >= threshold),
                ))],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "probability", "kept"],
            )


def train(texts: list[str | None], good: list[bool], steps: int = 60) -> QualityModel:
    """Fits the regression on four fifths of the rows and calibrates it (Platt scaling) on the rest.

    Where either part lacks good or bad rows, as with fewer than ten rows, all rows serve for both. Without rows of both
    kinds every probability is near 1 if they are good or there are none, else near 0.
    """
    target = np.array(good, dtype=np.float64)
    size = 1 << BUCKET_BITS
    if not len(target) or target.min() == target.max():
        share = float(target.mean()) if len(target) else 1.0
        return QualityModel(np.zeros(size), 0.0, 0.0, 40.0 if share > 0.5 else -40.0)
    rows, columns, values = [], [], []
    for block in text_blocks(pa.array(texts, pa.large_string())):
        found = words(block)
        for buckets, first in _features(block, found):
            n = np.diff(first)
            text = np.repeat(np.arange(len(block)), n)
            keys, counts = np.unique(text * size + buckets[:first[-1]], return_counts=True)
            rows.append((keys // size + block.first).astype(np.int32))
            columns.append((keys % size).astype(np.int32))
            values.append((counts / np.sqrt(n[keys // size])).astype(np.float32))
    row, column, value = map(np.concatenate, (rows, columns, values))
    held = np.arange(len(target)) % 5 == 4
    learnt = ~held
    if any(len(set(target[part])) < 2 for part in (held, learnt)):
        held = learnt = np.ones(len(target), dtype=bool)
    good_share = target[learnt].mean()
    weight = np.where(target == 1, 0.5 / good_share, 0.5 / (1 - good_share))
    weight = np.where(learnt, weight, 0) / learnt.sum()
    w, bias = np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * w[column], len(target)) + bias
        error = weight * (1 / (1 + np.exp(-np.clip(score, -40, 40))) - target)
        slope = np.append(np.bincount(column, value * error[row], size) + 1e-6 * w, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w -= move[:-1]
        bias -= move[-1]
    score = np.bincount(row, value * w[column], len(target)) + bias
    return QualityModel(w.astype(np.float32), bias, *_platt(score[held], target[held]))


def _platt(score: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out scores, by Newton's method on softened targets."""
    good, bad = target.sum(), len(target) - target.sum()
    goal = np.where(target == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([score, np.ones_like(score)], axis=1)
    spread = max(float(np.abs(score).mean()), 1e-6)
    at = np.array([1 / spread, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -40, 40)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (p - goal))
        at -= move * min(1.0, 5 / max(np.abs(move).max(), 1e-9))
    return max(float(at[0]), 0.0), float(at[1])


def quality_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list, list]:
    """Texts and verdicts of at most ``rows`` labelled documents, chosen by a hash of their id.

    The bound keeps the sample small enough for the Spark driver and for a
    broadcast, whatever the corpus size.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", (F.col("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(rows)
    )
    found = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = sorted((tuple(x) for x in found.collect()), key=lambda x: (x[0] * 2654435761 % 2**32, x[1]))
    return [x[1] for x in sample], [x[2] for x in sample]


def quality_scores(
    df: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
    threshold: float = KEEP_PROBABILITY,
) -> DataFrame:
    """Measures and verdict of every row; columns as in ``SCHEMA``, with ``id_column`` for id.

    NULL and blank texts have no words and fail the base rules. Repeated rows
    are each scored, an empty table gives an empty result, and other columns
    are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    scored = df.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        lambda batches: _scored(batches, shared.value, threshold), SCHEMA)
    return scored.withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on the labelled sample and scores all documents."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(*quality_sample(documents, read_table(spark, tables_dir, "labels")))
    return quality_scores(documents, model)
