"""Words of whole Arrow text columns as numpy positions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
words are found on the column's bytes without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Bytes(NamedTuple):
    """A text column's UTF-8 bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a text column: byte positions, and the number of words before each text (one more at the end)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> Bytes:
    """The bytes and offsets of a string column; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return Bytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return Bytes(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or of one row if its text is longer.

    Work on a batch takes memory in proportion to its text, so this bounds a task's memory.
    """
    for batch in batches:
        ends, at = text_bytes(batch.column(column)).offsets[1:], 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def find_words(texts: Bytes, lower: bool = False) -> Words:
    """All words in order of position; ``lower`` turns A to Z into lower case and leaves other letters alone."""
    data, offsets = texts
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word ends where its text ends, even if the next text starts with a word.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def as_strings(words: Words) -> pa.LargeStringArray:
    """The words as an Arrow string column."""
    sizes = words.end - words.start
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    packed = words.data[~IS_SPACE[words.data]]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(packed))


def word_ids(words: Words) -> np.ndarray:
    """A number per word; equal words of the column share it."""
    return as_strings(words).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def sum_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of a per-word (or per-byte) array for each text, given the index of its first entry."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
