"""Word and shingle hashes of whole Arrow batches of texts, computed with numpy.

Words are maximal runs of bytes other than space and the controls 0x09-0x0D,
which is the same in UTF-8 bytes as in characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


def spaced(text: str) -> str:
    """The text with a space for every other character that separates words, ready for split(" ")."""
    for blank in "\n\t\x0b\x0c\r":
        text = text.replace(blank, " ")
    return text


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below size; tables up to the usual block size are kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


@dataclass
class TextBlock:
    """Consecutive texts of a batch as one byte array; ``offsets`` has one entry more than texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block in order: byte range, hash, and the text each text's words begin at."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first_word: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts a string column into blocks of whole texts of about ``block_bytes``; NULL reads as empty.

    Memory follows the block size, or the longest single text when that is larger.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(block: TextBlock, lower: bool = False) -> Words:
    """Splits a block into words and hashes each; ``lower`` reads A-Z as a-z."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inked = ~_BLANK[data]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins, ends = inked.copy(), inked.copy()
    begins[1:] &= ~inked[:-1]
    ends[:-1] &= ~inked[1:]
    begins[edges] = inked[edges]
    ends[edges - 1] = inked[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODE if lower else _BYTE_CODE)[data] * _power_table(_BASE, len(data))[:len(data)], out=total[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data))
    code = _mix((total[end] - total[start]) * inverse[start])
    return Words(start, end, code, np.searchsorted(start, offsets))


def shingles(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word window, and the number of each text's first window.

    A text with fewer words has one window, its whole word sequence; one
    without words has none.
    """
    counts = np.diff(found.first_word)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(windows)])
    text = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(first[-1]) - first[text] + found.first_word[text]
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([found.code, np.zeros(width, dtype=np.uint64)])
    short = counts[text] < width
    for k in range(width):
        part = padded[at + k] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64) | 1)
        if short.any():
            part[short & (counts[text] <= k)] = 0
        total += part
    return _mix(total), first
