"""Per-sensor previous value, jump delta and jump alerts.

The rule, per group of keys (sensor id and kind) in scan order:

* ``prev`` is the latest earlier non-null value of the group.  By default a
  stored ``0.0`` counts as "no value yet" (``zero_is_missing``): a reading
  after a zero is compared with itself.
* ``delta = |prev - value|``; ``0.0`` when there is no prev; null for a row
  without a value.  A row without a value never changes the next row's prev.
* An alert is raised when ``delta > threshold`` strictly.  It is emitted just
  before the reading that raised it (``emit_idx`` 0, the reading 1).

Batch jobs get ``prev`` from an ordered scan (a window, split for hot keys);
streaming jobs get it from keyed state.  Everything after ``prev`` is the same
column expression in both modes.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.functions.text import record_line
from orderly.operators.keyed_scan import DEFAULT_SKEW, ScanAgg, SkewPlan, ordered_scan

ALERT_MESSAGE = "Sensor offset alert!"
THRESHOLD = 1.0
SENSOR_KEYS = ("id", "kind")


def previous_value(
    df: DataFrame,
    keys: Sequence[str] = SENSOR_KEYS,
    order: Sequence[Column] | None = None,
    value: str = "value",
    position: Column | None = None,
    skew: SkewPlan | None = DEFAULT_SKEW,
    name: str = "prev_raw",
    stats_source: DataFrame | None = None,
    add_position: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``prev_raw``: the latest earlier non-null ``value`` of the key group.

    A batch frame gets an ordered scan; a streaming frame gets keyed state
    that persists across micro-batches.  Both add the same column.
    """
    order = list(order) if order is not None else [F.col("seq")]
    if df.isStreaming:
        from orderly.streaming.keyed import stream_previous_value

        return stream_previous_value(df, keys, order, value, name)
    if add_position is None and position is None:
        position = F.col("seq")
    return ordered_scan(
        df, keys, order, [ScanAgg(name, F.col(value), "last", "before")], position, skew, stats_source, add_position
    )


def with_delta(df: DataFrame, value: str = "value", zero_is_missing: bool = True, prev_raw: str = "prev_raw") -> DataFrame:
    """Turn ``prev_raw`` into ``prev`` (missing as null) and ``delta``."""
    raw = F.col(prev_raw)
    prev = F.when(raw != F.lit(0.0), raw) if zero_is_missing else raw
    v = F.col(value)
    delta = F.when(v.isNull(), F.lit(None).cast("double")).when(prev.isNull(), F.lit(0.0)).otherwise(F.abs(prev - v))
    return df.withColumn("prev", prev).withColumn("delta", delta).drop(prev_raw)


def previous_value_delta(
    df: DataFrame,
    keys: Sequence[str] = SENSOR_KEYS,
    order: Sequence[Column] | None = None,
    value: str = "value",
    zero_is_missing: bool = True,
    position: Column | None = None,
    skew: SkewPlan | None = DEFAULT_SKEW,
    stats_source: DataFrame | None = None,
    add_position: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``prev`` and ``delta`` to every reading."""
    prev = previous_value(df, keys, order, value, position, skew, stats_source=stats_source, add_position=add_position)
    return with_delta(prev, value, zero_is_missing)


def alert_flag(threshold: float = THRESHOLD) -> Column:
    return F.coalesce(F.col("delta") > F.lit(threshold), F.lit(False))


def emit_alerts(
    df: DataFrame,
    carry: Sequence[str],
    threshold: float = THRESHOLD,
    message: str = ALERT_MESSAGE,
) -> DataFrame:
    """Rows with ``delta`` become an alert (when above the threshold) plus the reading.

    ``carry`` columns (the row's order key, e.g. ``seq``) are repeated on both
    output rows.  Both rows come out of one generator over one scan: no union,
    no second pass.  Output columns: carry, emit_idx, record_type, id, kind,
    value, timestamp, message, delta, line.
    """
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")
    reading = F.struct(
        F.lit(1).alias("emit_idx"),
        F.lit("reading").alias("record_type"),
        F.col("id").alias("id"),
        F.col("kind").alias("kind"),
        F.col("value").alias("value"),
        F.col("timestamp").cast("long").alias("timestamp"),
        null_s.alias("message"),
        null_d.alias("delta"),
    )
    alert = F.when(
        alert_flag(threshold),
        F.struct(
            F.lit(0).alias("emit_idx"),
            F.lit("alert").alias("record_type"),
            F.col("id").alias("id"),
            null_s.alias("kind"),
            F.col("value").alias("value"),
            null_l.alias("timestamp"),
            F.lit(message).alias("message"),
            F.col("delta").alias("delta"),
        ),
    )
    rows = F.filter(F.array(alert, reading), lambda r: r.isNotNull())
    out = df.select(*[F.col(c) for c in carry], F.inline(rows))
    return out.withColumn("line", sensor_line())


def sensor_line() -> Column:
    """Readings: id, kind, value, timestamp.  Alerts: id, value, message, delta.

    One expression serves both because the fields a record type lacks are null.
    """
    return record_line(
        [
            ("id", F.col("id")),
            ("kind", F.col("kind")),
            ("value", F.col("value")),
            ("timestamp", F.col("timestamp")),
            ("message", F.col("message")),
            ("delta", F.col("delta")),
        ]
    )


def jump_alerts(
    df: DataFrame,
    keys: Sequence[str] = SENSOR_KEYS,
    order: Sequence[Column] | None = None,
    carry: Sequence[str] = ("seq",),
    value: str = "value",
    threshold: float = THRESHOLD,
    message: str = ALERT_MESSAGE,
    zero_is_missing: bool = True,
    position: Column | None = None,
    skew: SkewPlan | None = DEFAULT_SKEW,
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """Readings interleaved with jump alerts, each alert just before its reading."""
    scored = previous_value_delta(df, keys, order, value, zero_is_missing, position, skew, stats_source)
    return emit_alerts(scored, carry, threshold, message)


def alerts_only(scored: DataFrame, carry: Sequence[str] = ("seq",), threshold: float = THRESHOLD, message: str = ALERT_MESSAGE) -> DataFrame:
    """The alert rows alone, from a frame that already has ``delta``."""
    return scored.filter(alert_flag(threshold)).select(
        *[F.col(c) for c in carry],
        F.col("id"),
        F.col("value"),
        F.lit(message).alias("message"),
        F.col("delta"),
    )
