"""Mixes of several sources with target shares, by pivotal dependent rounding.

A source's target divided by its size is the number of copies each of its texts
should get, usually no whole number.  The whole part is taken as it is.  The
fractions are rounded together: two texts at a time, words are moved at random from
one to the other until one fraction becomes 0 or 1.  That keeps each text's
expected number of copies, and the source's number of words to within one text.

A source's texts are dealt out to groups of bounded size.  Each group leaves one
text at most with a fraction, and these meet again in the next, smaller level of
groups, until one is left per source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderly.llm.words import find_words, slices, text_bytes
from orderly.session import new_run_dir, ship_package

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)

#: Texts in a group.
GROUP_ROWS = 2_000


def with_sizes(docs: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """``docs`` with the number of words of each text in place of the text (null: 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            sizes = np.diff(find_words(text_bytes(batch.column(place))).first)
            columns = [pa.array(sizes) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    place = docs.columns.index(text)
    names = [size if i == place else c for i, c in enumerate(docs.columns)]
    ship_package(docs.sparkSession)
    fields = [T.StructField(size, T.LongType()) if i == place else f for i, f in enumerate(docs.schema.fields)]
    return docs.mapInArrow(count, T.StructType(fields))


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The words that the mix takes of each source: ``source, source_size, n_texts, target``.

    All targets add up to ``share`` times the words of all sources.  Sources get
    words by weight; none gets more than ``most`` times its own, and what it can't
    take is shared among the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_texts"))
    # One row per source from here on.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    # Sources reach their limits in order of limit by weight.  Up to the first that
    # doesn't, each gets its limit; the rest share what is left.
    order = Window.orderBy(limit / F.col("weight"), "rank")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = left / open_weight
    sources = sources.withColumn("rank", rank).withColumn("weight", weight)
    sources = sources.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    # The first source below its limit has the level of all that follow; a source at its limit comes before it.
    level = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return sources.select("source", "source_size", "n_texts", F.coalesce(level * F.col("weight"), limit).alias("target"))


def pivot(sizes: np.ndarray, shares: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, int]:
    """Round shares between 0 and 1 to 0 or 1, keeping the sum of size times share.

    Returns the shares, all whole but for one at most, and the place of that one (-1: none).
    """
    out, held = shares.tolist(), -1
    size, chance = sizes.tolist(), chance.tolist()
    for i, share in enumerate(out):
        if not 0 < share < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, x, y = size[held], size[i], out[held], share
        # The words that may move to the held text, and those that may leave it.
        gain, loss = min(a * (1 - x), b * y), min(a * x, b * (1 - y))
        if chance[i] * (gain + loss) < loss:
            full, empty = a * (1 - x) <= b * y, b * y <= a * (1 - x)
            x, y = 1.0 if full else x + gain / a, 0.0 if empty else y - gain / b
        else:
            empty, full = a * x <= b * (1 - y), b * (1 - y) <= a * x
            x, y = 0.0 if empty else x - loss / a, 1.0 if full else y + loss / b
        out[held], out[i] = x, y
        held = held if 0 < x < 1 else i if 0 < y < 1 else -1
    return np.array(out), held


def copies(docs: DataFrame, key: Column, seed: int = 0, source: str = "source", text: str = "text", **targets) -> DataFrame:
    """How often the mix takes each text: ``key, source, size, equal_rows, copies, source_size, target``.

    ``key`` is a 64-bit number that identifies a text, or null.  Rows with equal keys, sources
    and sizes are counted together and each is taken equally often; one row is
    returned for all of them, with their number.  A null text has no words.  Texts without
    a source form a source of their own.  Texts without words follow their source's rate.
    The result depends on the rows alone, not on their order or partitions.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mix")
    sized = with_sizes(docs.select(key.alias("key"), F.col(source).cast("string").alias("source"), F.col(text).alias("text")))
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    source_targets(sized, **targets).write.parquet(f"{folder}/targets")
    goals = spark.read.parquet(f"{folder}/targets").withColumnRenamed("source", "goal_source")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sized.groupBy("key", "source", "size").agg(F.count("*").alias("equal_rows"))
    units = units.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).drop("goal_source")
    units = (
        units.withColumn("share", rate % 1)
        .withColumn("whole", F.floor(rate))
        .withColumn("order", F.xxhash64("key", F.lit(seed)))
        .withColumn("bucket", F.pmod("order", F.ceil(F.col("n_texts") / GROUP_ROWS)))
    )

    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("order", "key", "size")])
        random = np.random.default_rng([seed, level, *group["order"].to_numpy()[:1].view(np.uint64)])
        chance = random.random(len(group))
        words = np.maximum(group["size"].to_numpy() * group["equal_rows"].to_numpy(), 1e-3)
        share, left = pivot(words, group["share"].to_numpy(), chance)
        if last and left >= 0:
            share[left] = chance[0] < share[left]
        return group.set_column(group.column_names.index("share"), "share", pa.array(share))

    groups = max(1, -(-(goals.agg(F.max("n_texts")).first()[0] or 0) // GROUP_ROWS))
    level, done = 0, []
    while True:
        last = groups == 1
        ship_package(spark)
        units.groupBy("source", "bucket").applyInArrow(settle, units.schema).write.parquet(f"{folder}/{level}")
        settled = spark.read.parquet(f"{folder}/{level}")
        done.append(settled.where("share IN (0, 1)"))
        if last:
            break
        units = settled.where("share NOT IN (0, 1)").withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))
        groups, level = -(-groups // GROUP_ROWS), level + 1
    every = done[0]
    for some in done[1:]:
        every = every.union(some)
    taken = (F.col("whole") + F.col("share")).cast("int").alias("copies")
    return every.select("key", "source", "size", "equal_rows", taken, "source_size", "target")
