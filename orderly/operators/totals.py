"""Per-key running totals: the keyed ``sum`` of a stream, one output per input row."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import DEFAULT_SKEW, ScanAgg, SkewPlan, ordered_scan


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
    value: str = "n",
    out: str = "total",
    position: Column | None = None,
    skew: SkewPlan | None = DEFAULT_SKEW,
) -> DataFrame:
    """Add ``out``: the sum of the non-null ``value`` of the key's rows up to this one.

    Every input row gets its own total, including rows whose value is null
    (they carry the total so far).  The total is null only while the key has
    had no non-null value.  Hot keys are cut into pieces whose totals are
    carried forward, so one busy account never serializes the job.  On a
    streaming frame the total is kept in keyed state across micro-batches.
    """
    order = list(order) if order is not None else [F.col("seq")]
    if df.isStreaming:
        from orderly.streaming.keyed import stream_running_sum

        return stream_running_sum(df, keys, order, value, out)
    position = position if position is not None else F.col("seq")
    return ordered_scan(df, keys, order, [ScanAgg(out, F.col(value), "sum", "upto")], position, skew)


def final_totals(df: DataFrame, keys: Sequence[str], value: str = "n", order_by: str = "seq") -> DataFrame:
    """The state a running total holds at the end: total, row count and last position per key."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.max(order_by).alias("last_seq"),
    )
