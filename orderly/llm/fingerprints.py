"""SimHash fingerprints of whole texts: 64 bits that differ little between near copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderly.llm.words import IS_SPACE, Words, find_words, slices, text_bytes
from orderly.session import ship_package

SEED = 42

#: Shingles whose bits are counted at a time.
_CHUNK = 1 << 17


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every shingle, and the text of each.

    A shingle is ``length`` words joined by single spaces.  A text with fewer
    words has one shingle of all its words, a text without words has none.
    """
    # One space after each word, all other white space dropped.
    kept = ~IS_SPACE[words.data]
    after = words.end[words.end < len(words.data)]
    data = words.data.copy()
    spaced = after[IS_SPACE[data[after]]]
    data[spaced], kept[spaced] = 0x20, True
    at = np.append(0, np.cumsum(kept))
    start, end = at[words.start], at[words.end]
    packed = data[kept].tobytes()

    n = np.diff(words.first)
    windows = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), windows)
    first = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[text]
    last = np.minimum(first + length, words.first[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(start[first].tolist(), end[last].tolist(), strict=True)
    return np.fromiter((digest(packed[a:b], SEED) for a, b in spans), np.uint64, len(text)), text


def majority_bits(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the number whose bits are set where more than half of its hashes have them set."""
    ones = np.zeros((n_texts, 64), np.int64)
    for a in range(0, len(hashes), _CHUNK):
        some, owner = hashes[a : a + _CHUNK], text[a : a + _CHUNK]
        bits = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        ones[owner[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    half = np.bincount(text, minlength=n_texts)[:, None]
    return np.packbits(2 * ones > half, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, length: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of every text as a signed 64-bit number: ``id, fingerprint``.

    A to Z count as lower case.  A null or empty text has the fingerprint zero.
    Ids may be null, repeated or of any type; other columns are ignored.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = find_words(text_bytes(batch.column(1)), lower=True)
            hashes, owner = shingle_hashes(words, length)
            found = majority_bits(hashes, owner, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=[id, "fingerprint"])

    ship_package(docs.sparkSession)
    schema = T.StructType([docs.schema[id], T.StructField("fingerprint", T.LongType())])
    return docs.select(id, text).mapInArrow(sketch, schema)
