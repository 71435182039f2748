"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled texts, one on toxic and one on
ordinary text.  They share a stretch of ordinary text and differ in the segments
typical of either kind.  A window of a text that has toxic segments compresses
better with the toxic dictionary, so the bytes saved tell how toxic it is.

A text's windows are counted by the bytes they save.  The thresholds on these
counts are calibrated on labelled texts that the dictionaries haven't seen, and
give the probability that the text is toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderly.llm.words import LOWER, text_bytes
from orderly.session import ship_package

#: Texts of each label that a model is fitted on at most, half for the dictionaries and half for the thresholds.
TRAINING_TEXTS = 6000

#: Bytes of the segments typical of one label, and of the ordinary text in both dictionaries.
SEGMENT_BYTES, SHARED_BYTES = 800, 4000

#: Bytes of a window, up to the end of its last word.
WINDOW = 32

#: Windows that save this many bytes or more are counted together.
MOST_SAVED = 9


class Model(NamedTuple):
    """What a score needs, a few thousand bytes in all."""

    ordinary: bytes
    toxic: bytes
    #: Text known to both dictionaries.  It ends each window, so that none is too random to be compressed.
    tail: bytes
    weights: tuple[float, ...]


@cache
def _compressors(ordinary: bytes, toxic: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=12, chain_log=12, search_log=4, min_match=5, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    a, b = (zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for x in (ordinary, toxic))
    return tuple(zstandard.ZstdCompressor(compression_params=settings, dict_data=x) for x in (a, b))


def savings(text: bytes, model: Model) -> list[int]:
    """The number of windows of a lower-case text by the bytes that the toxic dictionary saves."""
    ordinary, toxic = _compressors(model.ordinary, model.toxic)
    counts, at = [0] * (MOST_SAVED + 1), 0
    while at < len(text):
        end = text.find(b" ", at + WINDOW)
        if end < 0 or end > at + 8 * WINDOW:  # no space for long
            end = min(len(text), at + 8 * WINDOW)
        window = b" " + text[at:end] + model.tail
        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
        counts[min(max(saved, 0), MOST_SAVED)] += 1
        at = end + (text[end : end + 1] == b" ")
    return counts


def lower_texts(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each text with A to Z in lower case (null: empty)."""
    data, offsets = text_bytes(column)
    held, offsets = LOWER[data].tobytes(), offsets.tolist()
    return (held[a:b] for a, b in zip(offsets, offsets[1:], strict=False))


def features(counts: np.ndarray) -> np.ndarray:
    """Per text, the logarithm of how many windows save at least 0, 1, 2, ... bytes, and a constant."""
    at_least = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    return np.column_stack([np.log1p(at_least), np.ones(len(counts))])


def probability(counts: np.ndarray, model: Model) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features(counts) @ np.array(model.weights), -30, 30)))


def segments(text: bytes) -> set[bytes]:
    """A text's words of four bytes or more, and the beginnings of longer ones."""
    words = {w for w in text.split() if len(w) >= 4}
    return words | {w[:n] for w in words for n in (4, 5, 6) if len(w) > n}


def _typical(table: list, sign: int, least: float) -> bytes:
    """The segments most typical of a label, the best last: close matches are the cheapest to refer to.

    Segments with less than a share ``least`` of the best one's weight are chance finds.
    """
    kept, size = [], 0
    most = max((sign * r.z for r in table), default=0)
    for row in sorted(table, key=lambda r: (-sign * r.z, r.segment)):
        if sign * row.z <= least * most or size > SEGMENT_BYTES:
            break
        if not any(row.segment in k for k in kept):
            kept.append(row.segment)
            size += len(row.segment) + 1
    return b" " + b" ".join(bytes(k) for k in kept[::-1])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", id: str = "doc_id") -> Model:
    """A model from texts labelled 1 (toxic) or 0; other labels are ignored.

    At most ``TRAINING_TEXTS`` texts of each label are used, picked by a hash of
    their id.  If a label is missing, every text gets the share of toxic texts.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("toxic"), F.xxhash64(id).alias("order"))
    picked = [known.where(F.col("toxic") == y).orderBy("order").limit(TRAINING_TEXTS) for y in (0, 1)]
    picked = F.broadcast(picked[0].union(picked[1]))  # twice TRAINING_TEXTS rows at most
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sample = texts.join(picked, "id").repartition(32, "order").persist()
    seen = sample.where("order % 2 = 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for y, some in zip(batch.column(1).to_pylist(), lower_texts(batch.column(0)), strict=True):
                found[y].update(segments(some))
        every = list(found[0] | found[1])
        yield pa.record_batch(
            [pa.array(every, pa.binary()), *(pa.array([f[s] for s in every], pa.int64()) for f in found)],
            names=["segment", "in_ordinary", "in_toxic"],
        )

    n = {r.toxic: r["count"] for r in seen.groupBy("toxic").count().collect()}
    n0, n1 = max(1, n.get(0, 0)), max(1, n.get(1, 0))
    counted = seen.select("text", "toxic").mapInArrow(count, "segment binary, in_ordinary long, in_toxic long")
    counted = counted.groupBy("segment").agg(F.sum("in_ordinary").alias("a"), F.sum("in_toxic").alias("b"))
    share = (F.col("a") + F.col("b")) / (n0 + n1)
    spread = F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1)) + 1e-6
    counted = counted.where("a + b >= 5").withColumn("z", (F.col("b") / n1 - F.col("a") / n0) / spread)
    typical = _typical(counted.orderBy(F.desc("z"), "segment").limit(2000).collect(), 1, 0.3)
    usual = _typical(counted.orderBy("z", "segment").limit(2000).collect(), -1, 0)
    size = len(typical)

    pieces = seen.where("toxic = 0").orderBy("order").limit(40).select(F.substring("text", 1, SHARED_BYTES // 40).alias("text"))
    shared = b" ".join(lower_texts(pa.array([r.text for r in pieces.collect()], pa.string())))
    model = Model(shared + usual[-size:].rjust(size), shared + typical, b" " + shared[100:160], ())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [savings(some, model) for some in lower_texts(batch.column(0))]
            yield pa.record_batch([pa.array(counts, pa.list_(pa.int64())), batch.column(1)], names=["counts", "toxic"])

    rest = sample.where("order % 2 <> 0").select("text", "toxic").mapInArrow(windows, "counts array<long>, toxic int").collect()
    sample.unpersist()
    return model._replace(weights=_fit(np.array([r.counts for r in rest]), np.array([r.toxic for r in rest])))


def _fit(counts: np.ndarray, toxic: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    weights = np.zeros(MOST_SAVED + 2)
    if len(set(toxic.tolist())) < 2:
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        weights[-1] = np.log(rate / (1 - rate))
        return tuple(weights.tolist())
    x = features(counts)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + ridge * len(x) * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * len(x) * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def toxicity(docs: DataFrame, model: Model, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, and ``predicted``, 1 from ``threshold`` on, in place of the text.

    Null and empty texts have no windows and get the score of such a text.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([savings(some, model) for some in lower_texts(batch.column(place))])
            scores = probability(counts.reshape(-1, MOST_SAVED + 1), model)
            kept = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], [*names, "score", "predicted"]
            )

    docs = docs.drop("score", "predicted")
    place = docs.columns.index(text)
    names = [c for c in docs.columns if c != text]
    ship_package(docs.sparkSession)
    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(rate, T.StructType([f for f in docs.schema.fields if f.name != text] + added))
