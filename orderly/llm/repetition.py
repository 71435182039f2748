"""Quality rules: length, symbols and repetition coverage of whole texts.

Repetition is measured as the share of a text's word characters that lie inside
duplicated word n-grams of several lengths, or inside lines that repeat an
earlier line.  Windows are compared by rolling hashes: every word gets a random
64-bit code, and the hash of n words follows from that of n - 1 words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderly.llm.words import IS_SPACE, Bytes, Words, find_words, slices, sum_per_text, text_bytes, word_ids
from orderly.session import ship_package


class Rules(NamedTuple):
    """Limits above which a text is rejected.  Shares are of the text's word characters."""

    min_words: int = 50
    #: Percent of words inside 3-word windows that occur twice or more.
    repeat_words_percent: int = 50
    #: Share inside n-word windows that occur twice or more, by n.
    repeated_chars: tuple[tuple[int, float], ...] = ((5, 0.50), (7, 0.475), (10, 0.45))
    #: Share inside lines that repeat an earlier line.
    repeated_line_chars: float = 0.30
    #: Symbols of ``#*$%&|<>`` per word.
    symbols_per_word: float = 0.10


IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit code per number (the splitmix64 finaliser, a bijection)."""
    x = numbers.astype(np.uint64) * _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def words_in_repeats(codes: np.ndarray, text: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n, whether each word lies in an n-word window that its text has twice or more.

    ``codes`` are random 64-bit codes, equal for equal words; ``text`` numbers the text of each word, ascending.
    """
    out, rolling = {}, np.zeros(len(codes), np.uint64)
    own = _scrambled(text + 1)
    for n in range(1, max(lengths) + 1):
        if n > len(codes):
            rolling = rolling[:0]
        else:
            rolling = rolling[: len(codes) - n + 1] * _STEP + codes[n - 1 :]
        if n in lengths:
            windows = np.flatnonzero(text[n - 1 :] == text[: len(rolling)]) if len(rolling) else np.zeros(0, np.int64)
            found = windows[repeated(rolling[windows] ^ own[windows])]
            steps = np.zeros(len(codes) + 1, np.int32)
            steps[found] += 1
            steps[found + n] -= 1
            out[n] = np.cumsum(steps[:-1]) > 0
    return out


def repeated_lines(texts: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of all lines, the text of each line, and whether a line has a word and equals an earlier one of its text."""
    data, offsets = texts
    # The line feed stays with its line; a text's last line lacks one, so it is compared by its own bytes.
    after = np.flatnonzero(data == 0x0A) + 1
    filled = offsets[:-1][np.diff(offsets) > 0]
    edges = np.union1d(np.union1d(filled, after), offsets[-1:])
    starts, ends = edges[:-1], edges[1:] - (data[edges[1:] - 1] == 0x0A)
    text = np.searchsorted(offsets, starts, "right") - 1
    has_word = np.append(0, np.cumsum(~IS_SPACE[data]))
    has_word = has_word[ends] > has_word[starts]
    packed = data[data != 0x0A]
    sizes = ends - starts
    lines = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(packed))
    same = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    keys = np.where(has_word, text * (len(same) + 1) + same, -1 - np.arange(len(same)))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return edges, text, later


def measure(column: pa.Array, rules: Rules) -> dict[str, np.ndarray]:
    """The figures and the verdict of each text of a column."""
    texts = text_bytes(column)
    words: Words = find_words(texts)
    n = len(texts.offsets) - 1
    n_words = np.diff(words.first)
    # Characters: all bytes but the continuation bytes of UTF-8.
    chars = np.append(0, np.cumsum(((texts.data & 0xC0) != 0x80) & ~IS_SPACE[texts.data]))
    word_chars = chars[words.end] - chars[words.start]
    text = words.text
    lengths = (3, *(k for k, _ in rules.repeated_chars))
    inside = words_in_repeats(_scrambled(word_ids(words) + 1), text, lengths)
    edges, line_text, later = repeated_lines(texts)
    line_chars = (chars[edges[1:]] - chars[edges[:-1]]) * later

    out = {
        "n_words": n_words,
        "word_chars": chars[texts.offsets[1:]] - chars[texts.offsets[:-1]],
        "n_symbols": sum_per_text(IS_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(line_text[later], minlength=n),
        "n_repeat_words": sum_per_text(inside[3], words.first),
    }
    total = np.maximum(out["word_chars"], 1)
    shares = {k: sum_per_text(word_chars * inside[k], words.first) / total for k, _ in rules.repeated_chars}
    shares_lines = np.bincount(line_text, line_chars, n) / total
    failed = (n_words < rules.min_words) | (100 * out["n_repeat_words"] > rules.repeat_words_percent * n_words)
    rejected = failed | (shares_lines > rules.repeated_line_chars) | (out["n_symbols"] > rules.symbols_per_word * n_words)
    for k, most in rules.repeated_chars:
        rejected |= shares[k] > most
    return out | {
        "base_failed": failed,
        "kept": ~rejected,
        **{f"repeated_{k}_gram_chars": shares[k] for k, _ in rules.repeated_chars},
        "repeated_line_chars": shares_lines,
    }


def quality(docs: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: each text's figures and the verdict ``kept``.

    A null text counts as empty and has no words, so it is rejected for its
    length.  Every row is judged by itself: repeated rows get the same verdict.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            found = measure(batch.column(place), rules)
            column = pa.StructArray.from_arrays([pa.array(v) for v in found.values()], names=list(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*names, "quality"])

    docs = docs.drop("quality")
    names, place = docs.columns, docs.columns.index(text)
    ship_package(docs.sparkSession)
    figures = T.StructType()
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        figures.add(name, "long")
    for name in ("base_failed", "kept"):
        figures.add(name, "boolean")
    for name in (*(f"repeated_{n}_gram_chars" for n, _ in rules.repeated_chars), "repeated_line_chars"):
        figures.add(name, "double")
    return docs.mapInArrow(rate, T.StructType([*docs.schema.fields, T.StructField("quality", figures)]))
