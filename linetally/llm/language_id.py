"""Language identification by a small convolutional network over UTF-8 bytes.

A text is cut into windows of ``WINDOW`` bytes that overlap by the widest filter.
Filters of several widths slide over a window, the largest response of each is
kept, and a softmax layer turns these into language probabilities. A text's
prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table
from linetally.llm.text_hashes import TextBlock, text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
STRIDE = WINDOW - max(WIDTHS) + 1
SAMPLE_ROWS = 3000
WINDOWS_PER_TEXT = 4
WINDOWS_AT_ONCE = 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``taps[w]`` has a row of filter weights for each place in a filter of width w and each byte."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def _windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block as rows of bytes, padded with zeros, and the text each belongs to."""
    sizes = np.diff(block.offsets)
    counts = np.maximum(-(-(sizes - max(WIDTHS) + 1) // STRIDE), 1)
    text = np.repeat(np.arange(len(block)), counts)
    order = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = block.offsets[text] + order * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    inside = at < block.offsets[text + 1][:, None]
    data = np.append(block.data, np.uint8(0))
    return np.where(inside, data[np.minimum(at, len(block.data))], 0).astype(np.uint8), text


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class _Pairs:
    """A model with the taps of neighbouring places summed for every pair of bytes, to halve the lookups."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.pairs = {
            width: [(taps[k][:, None] + taps[k + 1]).reshape(65536, FILTERS) for k in range(0, width - 1, 2)]
            for width, taps in model.taps.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Places come first in the arrays, so that the maximum over them runs along whole rows."""
        places = np.ascontiguousarray(windows.T)
        pair = places[:-1].astype(np.intp) << 8 | places[1:]
        pooled = []
        for width, pairs in self.pairs.items():
            n = WINDOW - width + 1
            response = np.take(pairs[0], pair[:n], axis=0, mode="clip")
            for k, table in enumerate(pairs[1:], 1):
                response += np.take(table, pair[2 * k:2 * k + n], axis=0, mode="clip")
            if width % 2:
                response += np.take(self.model.taps[width][-1], places[width - 1:], axis=0, mode="clip")
            pooled.append(response.max(axis=0))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.model.filter_bias, 0)
        return _softmax(hidden @ self.model.dense + self.model.dense_bias)


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 7) -> LanguageModel:
    """Fits the network with Adam on evenly spaced windows of the texts; needs at least one text."""
    names = sorted(set(languages))
    windows, label = [], []
    for block in text_blocks(pa.array(texts, pa.large_string())):
        found, text = _windows(block)
        place = np.arange(len(text)) - np.searchsorted(text, text)
        every = np.maximum(np.bincount(text)[text] // WINDOWS_PER_TEXT, 1)
        picked = (place % every == 0) & (place // every < WINDOWS_PER_TEXT)
        windows.append(found[picked])
        label += [names.index(languages[block.first + k]) for k in text[picked]]
    x, y = np.concatenate(windows), np.array(label)
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    total = FILTERS * len(WIDTHS)
    params += [np.zeros(total, np.float32), rng.normal(0, 0.3, (total, len(names))).astype(np.float32),
               np.zeros(len(names), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    share = np.bincount(y, minlength=len(names)) / len(y)
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(len(y) // 128, 1)):
            step += 1
            for p, g, (m, v) in zip(params, _gradients(params, x[batch], y[batch], 1 / np.sqrt(share)), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return LanguageModel(names, dict(zip(WIDTHS, params)), *params[len(WIDTHS):])


def _gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted cross entropy; only the place of a filter's largest response gets any."""
    taps, (filter_bias, dense, dense_bias) = params[:len(WIDTHS)], params[len(WIDTHS):]
    best, pooled = [], []
    for table in taps:
        n = WINDOW - len(table) + 1
        response = sum(table[k][x[:, k:k + n]] for k in range(len(table)))
        best.append(response.argmax(axis=1))
        pooled.append(response.max(axis=1))
    hidden = np.concatenate(pooled, axis=1) + filter_bias
    active = np.maximum(hidden, 0)
    error = _softmax(active @ dense + dense_bias)
    error[np.arange(len(y)), y] -= 1
    error *= (weight[y] / weight[y].sum())[:, None]
    back = (error @ dense.T) * (hidden > 0)
    out = []
    for i, table in enumerate(taps):
        gradient = np.zeros_like(table)
        part = back[:, i * FILTERS:(i + 1) * FILTERS]
        for k in range(len(table)):
            seen = np.take_along_axis(x, best[i] + k, axis=1)
            np.add.at(gradient[k], (seen, np.broadcast_to(np.arange(FILTERS), seen.shape)), part)
        out.append(gradient)
    return [*out, back.sum(axis=0), active.T @ error + 1e-4 * dense, error.sum(axis=0)]


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    pairs = _Pairs(model)
    names = np.array(model.languages, dtype=object)
    for batch in batches:
        ids, texts, lettered = batch.columns
        for block in text_blocks(texts, 1 << 18):
            windows, text = _windows(block)
            total = np.zeros((len(block), len(names)))
            for part in range(0, len(text), WINDOWS_AT_ONCE):
                np.add.at(total, text[part:part + WINDOWS_AT_ONCE], pairs.probabilities(windows[part:part + WINDOWS_AT_ONCE]))
            total /= total.sum(axis=1, keepdims=True)
            known = np.array(lettered.slice(block.first, len(block)).fill_null(False))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first, len(block)),
                 pa.array(np.where(known, names[total.argmax(axis=1)], UNKNOWN), pa.string()),
                 pa.array(np.where(known, total.max(axis=1), 0.0))], names=["id", "lang_pred", "score"])


def _held_out() -> F.Column:
    """A third of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_sample(documents: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``rows`` documents outside the held-out third, by a hash of their id."""
    chosen = (
        documents.where(~_held_out() & F.expr("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL"))
        .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    )
    found = documents.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sample = sorted(tuple(x) for x in found.join(F.broadcast(chosen), "doc_id").collect())
    return [x[1] for x in sample], [x[2] for x in sample]


def predict_language(
    df: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: ``id_column``, ``lang_pred`` and ``score``, the probability of that language.

    A NULL text or one without any letter is ``und`` with score 0. Repeated
    rows are each predicted and other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return df.select(F.col(id_column).cast("long"), F.col(text_column), F.col(text_column).rlike(r"\p{L}").alias("lettered")).mapInArrow(
        lambda batches: _predicted(batches, shared.value), "id BIGINT, lang_pred STRING, score DOUBLE",
    ).withColumnRenamed("id", id_column)


def trained_on(documents: DataFrame) -> LanguageModel:
    """The model of a document table; a table without labelled texts gets one that knows no language but ``und``."""
    texts, languages = language_sample(documents)
    return train(texts, languages) if texts else train([""], [UNKNOWN], epochs=0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on the sample and predicts the language of all documents."""
    documents = read_table(spark, tables_dir, "documents")
    predicted = predict_language(documents, trained_on(documents))
    return predicted.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(spark: SparkSession, documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose predicted language is known with at least ``least_score``.

    Columns stay as they are, whatever their names. Each row is judged by its own text, so rows without an id or with the same one stay
    or go by themselves, and NULL texts go. Very long texts are read in windows; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trained_on(documents))

    # Only texts go to Python; the rows wait in Spark.
    def known(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts, lettered], names=["id", "text", "lettered"])
        judged = [pc.and_(pc.not_equal(part["lang_pred"], UNKNOWN), pc.greater_equal(part["score"], least_score))
                  for part in _predicted(iter([rows]), shared.value)]
        return pa.concat_arrays(judged) if judged else pa.array([], pa.bool_())

    return documents.where(F.arrow_udf(known, "boolean")("text", F.col("text").rlike(r"\p{L}")))
