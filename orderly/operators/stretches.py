"""Runs of neighbouring values, and versions of keyed items: a key's rows cut wherever something changes.

Both number the changes with ordered scans, so a key with very many rows is
divided over tasks, and a run or version may extend over any number of them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import DEFAULT_SKEW, ScanAgg, SkewPlan, ordered_scan


def stretches(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    order: str = "seq",
    step: float = 1.0,
    skew: SkewPlan | None = DEFAULT_SKEW,
) -> DataFrame:
    """The longest runs of a key's rows in which no value differs from the one before by more than ``step``.

    One row per run: ``keys``, ``first_seq``, ``last_seq``, ``readings``, ``min_value``,
    ``max_value``, and ``drift``, the last value minus the first.  Rows whose value is null or
    0.0 have no value and are left out.  Runs are summed up by partial aggregates, so even a run of
    all rows of a busy key is never gathered in one task.
    """
    position = F.col(order)
    kept = df.select(*keys, order, value).where(F.col(value) != 0.0)
    before = ordered_scan(kept, keys, [position], [ScanAgg("_before", F.col(value))], position, skew, stats_source=kept)
    jumps = F.when(F.abs(F.col(value) - F.col("_before")) > step, 1).otherwise(0)
    numbered = ordered_scan(before, keys, [position], [ScanAgg("_run", jumps, "sum", "upto")], position, skew, stats_source=kept)
    runs = numbered.groupBy(*keys, "_run").agg(
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
        F.count("*").alias("readings"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.max_by(value, order) - F.min_by(value, order)).alias("drift"),
    )
    return runs.drop("_run")


def versions(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    order: str = "seq",
    skew: SkewPlan | None = DEFAULT_SKEW,
) -> DataFrame:
    """The rows of ``df`` that changed an attribute of their key, numbered, with the writes between which each version held.

    Adds ``version`` (from 1), ``from_seq`` and ``to_seq``, the position of the next version (null: the current
    one), in place of ``order``.  Replayed rows, which have the same key and position, count once.
    """
    position, held = F.col(order), F.struct(*attributes)
    writes = df.dropDuplicates([*keys, order])
    before = ordered_scan(writes, keys, [position], [ScanAgg("_before", held)], position, skew, stats_source=df)
    changes = before.where(F.col("_before").isNull() | ~held.eqNullSafe(F.col("_before"))).drop("_before")
    numbered = ordered_scan(changes, keys, [position], [ScanAgg("version", F.lit(1), "sum", "upto")], position, skew, stats_source=df)
    # Backwards, the row before is the next version.
    ended = ordered_scan(numbered, keys, [-position], [ScanAgg("to_seq", position)], -position, skew, stats_source=df)
    return ended.withColumnRenamed(order, "from_seq")
