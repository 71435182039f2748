"""Benchmark passages inside training texts, found with spaced seeds.

A spaced seed is the hash of some words of a window, picked by a fixed mask.  The
words in between don't matter, so a passage with replaced words still shares
seeds with its source.  The seeds of texts and benchmark items are joined, and each
hit is verified: text and item are laid side by side at the hit, and the longest
stretch in which more than four of five words agree must be long enough.

Words are compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderly.llm.words import LOWER, Bytes, Words, as_strings, find_words, slices, text_bytes
from orderly.session import new_run_dir, ship_package

#: Words that count (1) and words that don't (0).
MASKS = ("11101101011", "1101110111", "11110011011")

#: Words kept on either side of a hit.
MARGIN = 24

#: Bits of the filter that keeps the texts' other seeds from being moved, whatever the number of items.
FILTER_BITS = 1 << 26

CODES = T.ArrayType(T.LongType())
SEEDS = T.ArrayType(T.StructType().add("seed", "long").add("at", "integer"))

PLAIN = LOWER.copy()
PLAIN[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0x20

_ODD = np.random.default_rng(8).integers(0, 1 << 63, (len(MASKS), 16), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def plain_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of a column without case and punctuation, and a 64-bit hash of each."""
    data, offsets = text_bytes(column)
    words = find_words(Bytes(PLAIN[data], offsets))
    found = as_strings(words).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
    return words, hashes[found.indices.to_numpy(zero_copy_only=False)]


def seeds(codes: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places of the windows that lie within one text, and their seeds."""
    for mask, odd in zip(MASKS, _ODD, strict=True):
        n = max(0, len(codes) - len(mask) + 1)
        value = np.zeros(n, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                value += codes[k : k + n] * odd[k]
        value = (value ^ (value >> np.uint64(29))) * odd[0]
        at = np.flatnonzero(text[:n] == text[len(mask) - 1 :][:n])
        yield at, (value ^ (value >> np.uint64(32)))[at]


def _filter_bits(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a seed in the filter."""
    return (seed >> np.uint64(38)).astype(np.int64), (seed & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def regions(at: np.ndarray, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hits that lie close together in a text, with a margin: start and end in words, and the region of each hit (``at`` ascending)."""
    opens = np.append(True, (np.diff(at) > 2 * MARGIN) | (text[at[1:]] != text[at[:-1]]))[: len(at)]
    begin, last = at[opens], at[np.append(opens[1:], True)[: len(at)]]
    owner = text[begin]
    start = np.maximum(begin - MARGIN, first[owner])
    end = np.minimum(last + max(map(len, MASKS)) + MARGIN, first[owner + 1])
    return start, end, np.cumsum(opens) - 1


def overlap(a: np.ndarray, b: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best stretch with word i + shift of ``a`` beside word i of ``b``: words that agree, and its start and end in ``b``."""
    low, high = max(0, -shift), min(len(b), len(a) - shift)
    best, score, start = (0, low, low), 0, low
    for i, same in enumerate((a[low + shift : high + shift] == b[low:high]).tolist(), low):
        score += 1 if same else -4
        if score <= 0:
            score, start = 0, i + 1
        elif score > best[0]:
            best = (score, start, i + 1)
    _, start, end = best
    return int((a[start + shift : end + shift] == b[start:end]).sum()), start, end


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """Texts that contain benchmark passages: ``id, item, words, start_word, end_word``, one row per text and item.

    ``words`` is the number of agreeing words in the longest passage, the other two its
    place in the item.  A passage counts from ``min_words`` agreeing words on, or
    if it is a whole shorter item.  Items with fewer words than a mask are too
    common to look for and never found.  Null texts and items have no words.
    Rows with equal ids count as one text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "leaks")
    ship_package(spark)
    codes_type = pa.list_(pa.int64())

    def read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, 1):
            words, codes = plain_words(batch.column(1))
            found = [[] for _ in range(batch.num_rows)]
            for at, values in seeds(codes, words.text):
                for i, place, value in zip(words.text[at].tolist(), at.tolist(), values.view(np.int64).tolist(), strict=True):
                    found[i].append({"seed": value, "at": place - int(words.first[i])})
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(codes.view(np.int64)))
            kind = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(rows), lists, pa.array(found, kind)], names=["item", "row", "codes", "seeds"])

    schema = T.StructType([T.StructField("item", benchmark.schema[item].dataType)])
    schema = schema.add("row", "long").add("codes", CODES).add("seeds", SEEDS)
    benchmark.select(F.col(item).alias("item"), text).mapInArrow(read_items, schema).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    item_seeds = items.select("row", F.size("codes").alias("length"), F.explode("seeds").alias("s"))
    item_seeds = item_seeds.select("row", "length", "s.seed", F.col("s.at").alias("item_at"))

    # At most FILTER_BITS / 64 rows, however large the benchmark.
    both = F.array(F.shiftrightunsigned("seed", 38), F.col("seed").bitwiseAND(FILTER_BITS - 1))
    bits = item_seeds.select(F.explode(both).alias("bit"))
    bits = bits.groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("value")).toArrow()
    known = np.zeros(FILTER_BITS // 64, np.uint64)
    known[bits["place"].to_numpy()] = bits["value"].to_numpy().view(np.uint64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = TaskContext.get().partitionId() << 33
        for batch in slices(batches, 1):
            words, codes = plain_words(batch.column(1))
            owner, hits = words.text, []
            for at, values in seeds(codes, owner):
                maybe = np.ones(len(at), bool)
                for bit in _filter_bits(values):
                    maybe &= (known[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                hits.append(np.stack([at[maybe].astype(np.uint64), values[maybe]]))
            at, values = np.concatenate(hits, axis=1)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, values = at[order].astype(np.int64), values[order].view(np.int64)
            start, end, which = regions(at, owner, words.first)
            found = [[] for _ in start]
            for r, place, value in zip(which.tolist(), (at - start[which]).tolist(), values.tolist(), strict=True):
                found[r].append({"seed": value, "at": place})
            kind = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(owner[start])),
                    pa.array(np.arange(region, region + len(start))),
                    pa.array([codes[a:b].view(np.int64) for a, b in zip(start, end, strict=True)], codes_type),
                    pa.array(found, kind),
                ],
                names=["id", "region", "codes", "seeds"],
            )
            region += len(start)

    schema = T.StructType([T.StructField("id", docs.schema[id].dataType)])
    schema = schema.add("region", "long").add("codes", CODES).add("seeds", SEEDS)
    docs.select(F.col(id).alias("id"), text).mapInArrow(search, schema).write.parquet(f"{folder}/regions")
    near = spark.read.parquet(f"{folder}/regions")

    hits = near.select("region", F.explode("seeds").alias("s")).select("region", "s.seed", "s.at").join(item_seeds, "seed")
    pairs = hits.select("region", "row", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    # Only the words beside the item: a text may hold it thousands of times, in one long region.
    beside = F.slice("codes", F.greatest("shift", F.lit(0)) + 1, F.col("length") + F.least("shift", F.lit(0)))
    pairs = pairs.join(near.select("region", "id", "codes"), "region")
    pairs = pairs.select("row", "id", F.least("shift", F.lit(0)).alias("shift"), beside.alias("a"))
    pairs = pairs.join(items.select("row", "item", F.col("codes").alias("b")), "row").select("id", "item", "shift", "a", "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([x.values.to_numpy() for x in batch.column(c)] for c in (3, 4))
            found = [overlap(x, y, s) for x, y, s in zip(a, b, batch.column(2).to_pylist(), strict=True)]
            enough = [n >= min(min_words, len(y)) for (n, _, _), y in zip(found, b, strict=True)]
            columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
            out = pa.record_batch([*batch.columns[:2], *columns], names=["id", "item", "words", "start_word", "end_word"])
            yield out.filter(pa.array(enough, pa.bool_()))

    schema = T.StructType([near.schema["id"], items.schema["item"]]).add("words", "long").add("start_word", "long").add("end_word", "long")
    verified = pairs.mapInArrow(verify, schema)
    best = verified.groupBy("id", "item").agg(F.max(F.struct("words", "start_word", "end_word")).alias("best"))
    return best.select(F.col("id").alias(id), F.col("item").alias(item), "best.*")
