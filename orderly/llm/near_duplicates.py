"""Groups of near copies: fingerprints within a few bits, found with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a fixed
point: near ones go one way, far ones the other.  By the triangle inequality, two
fingerprints within r bits have distances to the point that differ by r at
most, so only far fingerprints within r of the boundary must be looked up on the
near side too.  The top levels of the tree deal the fingerprints out to tasks, and
each task carries the same tree on until its branches are small enough to compare
every pair.  No pair is missed, and none is approximate.

The vantage points are fixed pseudo-random numbers, one per level.  About half of
any set of fingerprints lies on either side of such a point, and neither a sample
nor a broadcast is needed, however deep the tree.

Equal fingerprints are merged before the search.  A very large group of copies is
therefore one fingerprint, and a large group of near copies as many as its texts
really differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.components import connected_components
from orderly.llm.fingerprints import fingerprints
from orderly.session import new_run_dir, ship_package

#: Distinct fingerprints that a task gets, before those looked up across a boundary.
SHARD_ROWS = 40_000

#: Branches up to this size are compared pair by pair.
LEAF_ROWS = 256

#: Levels in a row that may fail to thin out a branch before it is compared as it is.
PATIENCE = 8


def vantage_point(level: int) -> np.uint64:
    """The fixed pseudo-random point of a tree level."""
    return np.random.default_rng(level).integers(0, 1 << 64, dtype=np.uint64)


def branch(points: np.ndarray, level: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points go to the near side (boundary points included) and which to the far side."""
    away = np.bitwise_count(points ^ vantage_point(level))
    return away <= 32 + radius, away > 32


def shards(points: np.ndarray, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point and a shard it belongs to, after ``depth`` levels of the tree."""
    index, shard = np.arange(len(points)), np.zeros(len(points), np.int64)
    for level in range(depth):
        near, far = branch(points[index], level, radius)
        index, shard = np.concatenate([index[near], index[far]]), np.concatenate([2 * shard[near], 2 * shard[far] + 1])
    return index, shard


def linked(points: np.ndarray, radius: int) -> np.ndarray:
    """For each point, the smallest position that it reaches over links within ``points``; compares all pairs, in blocks of rows."""
    label, rows = np.arange(len(points)), max(1, (1 << 20) // max(1, len(points)))
    while True:
        before = label.copy()
        for a in range(0, len(points), rows):
            near = np.bitwise_count(points[a : a + rows, None] ^ points) <= radius
            if near.sum() > len(near):  # else each point is near itself only
                label[a : a + rows] = np.where(near, label, len(points)).min(axis=1)
        label = label[label]
        if np.array_equal(label, before):
            return label


def links(points: np.ndarray, radius: int, level: int = 0) -> list[np.ndarray]:
    """Pairs that connect all distinct points within ``radius`` bits of each other, at most one per point and branch."""
    found, todo = [], [(points, level, 0)]
    while todo:
        points, level, stuck = todo.pop()
        if len(points) <= LEAF_ROWS or stuck == PATIENCE:
            label = linked(points, radius)
            own = label != np.arange(len(points))
            if own.any():
                found.append(np.stack([points[own], points[label[own]]]))
            continue
        near, far = branch(points, level, radius)
        if near.all():  # the far side, if any, is looked up on the near side anyway
            todo.append((points, level + 1, stuck + 1))
            continue
        thin = max(near.sum(), far.sum()) <= 0.9 * len(points)
        todo += [(side, level + 1, 0 if thin else stuck + 1) for side in (points[near], points[far]) if len(side) > 1]
    return found


def near_duplicates(
    docs: DataFrame, max_bits: int = 3, shingle: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's fingerprint and group: ``id, fingerprint, component_id``.

    Texts whose fingerprints differ by at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that a row reaches over links, itself
    included.  Null ids are passed through; a group without any other id has a null
    ``component_id``.  Empty and null texts have the fingerprint zero and are linked
    like any other.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    fingerprints(docs, shingle, id, text).write.parquet(f"{folder}/fingerprints")
    sketched = spark.read.parquet(f"{folder}/fingerprints")
    sketched.groupBy("fingerprint").agg(F.min(id).alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    depth = max(0, int(np.ceil(np.log2(max(1, distinct.count()) / SHARD_ROWS))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy()
            index, shard = shards(points.view(np.uint64), depth, max_bits)
            yield pa.record_batch([pa.array(shard), pa.array(points[index])], names=["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        found = links(shard["fingerprint"].to_numpy().view(np.uint64), max_bits, depth)
        a, b = np.unique(np.concatenate([np.zeros((2, 0), np.uint64), *found], axis=1), axis=1).view(np.int64)
        return pa.table({"a": a, "b": b})

    ship_package(spark)
    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    # By number, so that small shards aren't put together in one task.
    dealt = dealt.repartition(max(1, min(1 << depth, 100_000)), "shard")
    groups = connected_components(dealt.groupBy("shard").applyInArrow(search, "a long, b long"))

    near = groups.join(distinct, groups.node == distinct.fingerprint).select("fingerprint", "component", "least")
    least = near.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = near.join(least, "component").select("fingerprint", "component_id")
    alone = distinct.join(grouped, "fingerprint", "left_anti").select("fingerprint", F.col("least").alias("component_id"))
    return sketched.join(grouped.union(alone), "fingerprint").select(id, "fingerprint", "component_id")
