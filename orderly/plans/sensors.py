"""Sensor reading jobs: jump alerts, state, dedup, validation, summaries.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected.  The keyed rule itself lives in
``orderly.operators.sensors``; these functions wire sources to it and shape
the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.functions.text import record_line
from orderly.operators import sensors as ops
from orderly.operators.dedup import first_arrivals
from orderly.operators.keyed_scan import SkewPlan
from orderly.operators.sketches import approx_distinct, approx_quantiles
from orderly.operators.stretches import stretches
from orderly.sinks.files import write_and_read_back, write_partitioned_in_one_job
from orderly.session import new_run_dir
from orderly.sources.tables import read_table, sensor_readings

EVENT_COLUMNS = ["seq", "emit_idx", "record_type", "id", "kind", "value", "timestamp", "message", "delta", "line"]


def sensor_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in arrival order with a jump alert before every reading that jumps by more than 1."""
    return ops.jump_alerts(sensor_readings(spark, tables_dir)).select(*EVENT_COLUMNS)


def sensor_alerts_hot_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump alerts on readings that come from one sensor for a large part.

    A sensor with over a sixteenth of the readings is split into pieces of at most that size,
    so no task handles the whole history of a dominant one.
    """
    readings = read_table(spark, tables_dir, "hub_readings")
    return ops.jump_alerts(readings, skew=SkewPlan.by_share(readings.count(), 1 / 16)).select(*EVENT_COLUMNS)


def sensor_drift_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's stretches of readings without a jump, with their range and net change, for finding slow drift.

    Drift in small steps raises no jump alert.  A dominant sensor is divided over tasks as in ``sensor_alerts_hot_sensor``.
    """
    readings = read_table(spark, tables_dir, "hub_readings")
    return stretches(readings, ["id", "kind"], skew=SkewPlan.by_share(readings.count(), 1 / 16))


def sensor_alerts_zero_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jump-alert job with a stored 0.0 treated as a real previous value."""
    return ops.jump_alerts(sensor_readings(spark, tables_dir), zero_is_missing=False).select(*EVENT_COLUMNS)


def sensor_alerts_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jump-alert rule in event-time order: timestamp ascending, nulls last, ties by seq."""
    order = [F.col("timestamp").isNull(), F.col("timestamp"), F.col("seq")]
    return ops.jump_alerts(sensor_readings(spark, tables_dir), order=order, position=F.col("timestamp")).select(
        *EVENT_COLUMNS
    )


def previous_value_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's previous non-null value of its sensor and kind, and the absolute jump."""
    return ops.previous_value_delta(sensor_readings(spark, tables_dir)).select("seq", "prev", "delta")


def jump_alerts_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the alert rows: seq of the triggering reading, id, value, message, delta."""
    scored = ops.previous_value_delta(sensor_readings(spark, tables_dir))
    return ops.alerts_only(scored)


def sensor_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed state after all readings: last non-null value per sensor and kind.

    A grouped aggregate with partial (map-side) aggregation, so a hot sensor
    is reduced in every task before the shuffle.
    """
    df = sensor_readings(spark, tables_dir)
    seen = F.when(F.col("value").isNotNull(), F.col("seq"))
    return (
        df.groupBy("id", "kind")
        .agg(
            F.max_by("value", seen).alias("last_value"),
            F.max(seen).alias("last_seq"),
            F.count(F.lit(1)).alias("readings"),
        )
        .filter(F.col("last_seq").isNotNull())
        .select("id", "kind", "last_value", "last_seq", "readings")
    )


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as one ``id=..|kind=..|value=..|timestamp=..`` line; null fields left out."""
    df = sensor_readings(spark, tables_dir)
    line = record_line([(c, F.col(c)) for c in ("id", "kind", "value", "timestamp")])
    return df.select("seq", line.alias("line"))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and kind: readings, alerts, the largest alert delta and the first alerting seq."""
    scored = ops.previous_value_delta(sensor_readings(spark, tables_dir))
    is_alert = ops.alert_flag()
    return scored.groupBy("id", "kind").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_alert, F.lit(1))).alias("alerts"),
        F.max(F.when(is_alert, F.col("delta"))).alias("max_delta"),
        F.min(F.when(is_alert, F.col("seq"))).alias("first_alert_seq"),
    )


def top_alerting_sensors(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` sensor and kind pairs with the most jump alerts.

    Ties break by id then kind, ascending with nulls last.  The global order
    is a top-k (per-partition heaps merged), never a full sort.
    """
    scored = ops.previous_value_delta(sensor_readings(spark, tables_dir))
    per_pair = (
        scored.filter(ops.alert_flag())
        .groupBy("id", "kind")
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("delta").alias("max_delta"))
    )
    order = [F.desc("alerts"), F.asc_nulls_last("id"), F.asc_nulls_last("kind")]
    best = per_pair.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "kind", "alerts", "max_delta")


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with redelivered copies removed: the first arrival of each identical reading."""
    return first_arrivals(sensor_readings(spark, tables_dir), ["id", "kind", "value", "timestamp"], "seq").select(
        "seq", "id", "kind", "value", "timestamp"
    )


def dedup_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump alerts after redelivered copies are removed."""
    raw = sensor_readings(spark, tables_dir)
    deduped = first_arrivals(raw, ["id", "kind", "value", "timestamp"], "seq")
    # Keys are counted on the raw scan (a superset of the kept rows), so the dedup runs once.
    return ops.jump_alerts(deduped, stats_source=raw).select(*EVENT_COLUMNS)


def reading_problems(df: DataFrame) -> DataFrame:
    """Rows with at least one missing field, with the list of problems in a fixed order."""
    checks = [("null_id", "id"), ("null_kind", "kind"), ("null_value", "value"), ("null_timestamp", "timestamp")]
    problems = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in checks]), lambda p: p.isNotNull()
    )
    return df.withColumn("problems", problems).filter(F.size("problems") > 0)


def reading_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine readings with missing fields to a side table and report them.

    The rows with problems are written, whole, to the quarantine table; the
    report is read back from it, so it is exactly what was quarantined.
    """
    bad = reading_problems(sensor_readings(spark, tables_dir))
    target = quarantine_dir or new_run_dir(spark, "reading-quarantine")
    quarantined = write_and_read_back(bad, target)
    return quarantined.select("seq", "problems")


def readings_and_alerts_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One scan, one job, two sinks: every reading to ``readings``, every alert to ``alerts``.

    Each scored row generates its sink rows in one projection; a single write
    partitioned by sink name fills both sinks.  The result is both sinks read
    back, with the sink name as a column.
    """
    scored = ops.previous_value_delta(sensor_readings(spark, tables_dir))
    null_s, null_d, null_l = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("long")
    reading = F.struct(
        F.lit("readings").alias("sink"),
        F.col("seq"),
        F.col("id"),
        F.col("kind"),
        F.col("value"),
        F.col("timestamp"),
        null_s.alias("message"),
        null_d.alias("delta"),
    )
    alert = F.when(
        ops.alert_flag(),
        F.struct(
            F.lit("alerts").alias("sink"),
            F.col("seq"),
            F.col("id"),
            null_s.alias("kind"),
            F.col("value"),
            null_l.alias("timestamp"),
            F.lit(ops.ALERT_MESSAGE).alias("message"),
            F.col("delta"),
        ),
    )
    rows = scored.select(F.inline(F.filter(F.array(reading, alert), lambda r: r.isNotNull())))
    target = out_dir or new_run_dir(spark, "readings-and-alerts")
    return write_partitioned_in_one_job(rows, target, "sink").select(
        "sink", "seq", "id", "kind", "value", "timestamp", "message", "delta"
    )


def approx_distinct_sensors_per_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sensors per kind, from mergeable HLL sketches."""
    df = sensor_readings(spark, tables_dir).filter(F.col("kind").isNotNull())
    return approx_distinct(df, ["kind"], F.col("id"), "sensors")


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of values per kind, with the exact count."""
    df = sensor_readings(spark, tables_dir).filter(F.col("kind").isNotNull() & F.col("value").isNotNull())
    return approx_quantiles(df, ["kind"], F.col("value"), {"p50": 0.5, "p99": 0.99}).select("kind", "n", "p50", "p99")


HOUR_MS = 3_600_000
STALE_AFTER_MS = 6 * HOUR_MS


def alert_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and jump alerts per kind per hour of event time, for choosing a threshold per kind.

    The hour is the reading's epoch-millisecond timestamp floored to the hour
    (null timestamps form their own hour).  Alerts follow the arrival-order
    rule; only their counting uses event time.  A partial aggregate after the
    one window shuffle.
    """
    scored = ops.previous_value_delta(sensor_readings(spark, tables_dir))
    hour = (F.floor(F.col("timestamp") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("long")
    return scored.groupBy("kind", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(ops.alert_flag(), F.lit(1))).alias("alerts"),
    )


def stale_sensors(spark: SparkSession, tables_dir: str, stale_after_ms: int = STALE_AFTER_MS) -> DataFrame:
    """Sensor and kind pairs whose last reading is older than ``stale_after_ms`` before the newest one.

    The last reading of a pair is the one with the newest timestamp, whenever it
    arrived; timestamps of 0 come from clock resets and don't count.  The newest
    timestamp of the whole table is the clock.  Both are partial
    aggregates; the clock is one number, used as a literal.
    """
    df = sensor_readings(spark, tables_dir)
    clock = df.agg(F.max("timestamp")).first()[0]
    if clock is None:
        return spark.createDataFrame([], "id string, kind string, last_seq bigint, last_timestamp bigint, idle_ms bigint")
    newest = F.max(F.when(F.col("timestamp") > 0, F.struct("timestamp", "seq")))
    last = df.groupBy("id", "kind").agg(newest.alias("last")).select(
        "id", "kind", F.col("last.seq").alias("last_seq"), F.col("last.timestamp").alias("last_timestamp")
    )
    idle = (F.lit(clock) - F.col("last_timestamp")).cast("long")
    return last.filter(F.col("last_seq").isNotNull()).select(
        "id", "kind", "last_seq", "last_timestamp", idle.alias("idle_ms")
    ).filter(F.col("idle_ms") > F.lit(stale_after_ms))


# DuckDB statements of what the jobs above return, over the input tables
# registered as views.  They serve as independent checks of the Spark plans.

_SCORED_SQL = """
WITH r AS (
  SELECT seq, id, kind, value, "timestamp",
    last_value(value IGNORE NULLS) OVER (PARTITION BY id, kind ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_raw
  FROM sensor_readings),
d AS (
  SELECT *, CASE WHEN prev_raw = 0.0 THEN NULL ELSE prev_raw END AS prev,
    CASE WHEN value IS NULL THEN NULL WHEN prev_raw IS NULL OR prev_raw = 0.0 THEN 0.0
         ELSE abs(prev_raw - value) END AS delta
  FROM r)
"""

_EVENTS_SELECT_SQL = """
SELECT seq, 1 AS emit_idx, 'reading' AS record_type, id, kind, value, "timestamp",
  NULL::VARCHAR AS message, NULL::DOUBLE AS delta,
  concat_ws('|', 'id=' || id, 'kind=' || kind, 'value=' || value::VARCHAR, 'timestamp=' || "timestamp"::VARCHAR) AS line
FROM d
UNION ALL
SELECT seq, 0, 'alert', id, NULL, value, NULL, 'Sensor offset alert!', delta,
  concat_ws('|', 'id=' || id, 'value=' || value::VARCHAR, 'message=Sensor offset alert!', 'delta=' || delta::VARCHAR)
FROM d WHERE delta > 1.0
"""

SENSOR_JUMP_ALERTS_SQL = _SCORED_SQL + _EVENTS_SELECT_SQL

PREVIOUS_VALUE_DELTA_SQL = _SCORED_SQL + "SELECT seq, prev, delta FROM d"

JUMP_ALERTS_ONLY_SQL = _SCORED_SQL + "SELECT seq, id, value, 'Sensor offset alert!' AS message, delta FROM d WHERE delta > 1.0"

SENSOR_ALERTS_ZERO_KEPT_SQL = (
    _SCORED_SQL.replace("WHEN prev_raw = 0.0 THEN NULL ELSE prev_raw END", "WHEN false THEN NULL ELSE prev_raw END").replace(
        "WHEN prev_raw IS NULL OR prev_raw = 0.0 THEN 0.0", "WHEN prev_raw IS NULL THEN 0.0"
    )
    + _EVENTS_SELECT_SQL
)

SENSOR_ALERTS_EVENT_TIME_SQL = (
    _SCORED_SQL.replace('ORDER BY seq', 'ORDER BY "timestamp" ASC NULLS LAST, seq') + _EVENTS_SELECT_SQL
)

DEDUP_SENSOR_ALERTS_SQL = (
    _SCORED_SQL.replace(
        "FROM sensor_readings)",
        'FROM (SELECT min(seq) AS seq, id, kind, value, "timestamp" FROM sensor_readings GROUP BY id, kind, value, "timestamp"))',
    )
    + _EVENTS_SELECT_SQL
)

SENSOR_LAST_VALUES_SQL = """
SELECT id, kind,
  arg_max(value, seq) FILTER (WHERE value IS NOT NULL) AS last_value,
  max(seq) FILTER (WHERE value IS NOT NULL) AS last_seq,
  count(*) AS readings
FROM sensor_readings GROUP BY id, kind
HAVING max(seq) FILTER (WHERE value IS NOT NULL) IS NOT NULL
"""

READING_LINES_SQL = """
SELECT seq, concat_ws('|', 'id=' || id, 'kind=' || kind, 'value=' || value::VARCHAR,
  'timestamp=' || "timestamp"::VARCHAR) AS line
FROM sensor_readings
"""

ALERT_SUMMARY_SQL = _SCORED_SQL + """
SELECT id, kind, count(*) AS readings, count(*) FILTER (WHERE delta > 1.0) AS alerts,
  max(delta) FILTER (WHERE delta > 1.0) AS max_delta, min(seq) FILTER (WHERE delta > 1.0) AS first_alert_seq
FROM d GROUP BY id, kind
"""

TOP_ALERTING_SENSORS_SQL = _SCORED_SQL + """
, p AS (SELECT id, kind, count(*) AS alerts, max(delta) AS max_delta FROM d WHERE delta > 1.0 GROUP BY id, kind)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, id ASC NULLS LAST, kind ASC NULLS LAST) AS INTEGER) AS rank,
  id, kind, alerts, max_delta
FROM p ORDER BY alerts DESC, id ASC NULLS LAST, kind ASC NULLS LAST LIMIT 10
"""

READING_DEDUP_SQL = """
SELECT min(seq) AS seq, id, kind, value, "timestamp" FROM sensor_readings GROUP BY id, kind, value, "timestamp"
"""

READING_VALIDATION_SQL = """
SELECT seq, problems FROM (
  SELECT seq, list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END, CASE WHEN kind IS NULL THEN 'null_kind' END,
    CASE WHEN value IS NULL THEN 'null_value' END, CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END],
    lambda x: x IS NOT NULL) AS problems
  FROM sensor_readings) WHERE len(problems) > 0
"""

READINGS_AND_ALERTS_SPLIT_SQL = _SCORED_SQL + """
SELECT 'readings' AS sink, seq, id, kind, value, "timestamp", NULL::VARCHAR AS message, NULL::DOUBLE AS delta FROM d
UNION ALL
SELECT 'alerts', seq, id, NULL, value, NULL, 'Sensor offset alert!', delta FROM d WHERE delta > 1.0
"""

ALERTS_TO_TOPIC_SQL = _SCORED_SQL + """
SELECT seq, concat_ws('|', 'id=' || id, 'value=' || value::VARCHAR, 'message=Sensor offset alert!',
  'delta=' || delta::VARCHAR) AS value
FROM d WHERE delta > 1.0
"""

ALERT_RATE_BY_HOUR_SQL = _SCORED_SQL + """
SELECT kind, CAST(floor("timestamp" / 3600000) * 3600000 AS BIGINT) AS hour_start, count(*) AS readings,
  count(*) FILTER (WHERE delta > 1.0) AS alerts
FROM d GROUP BY ALL
"""

STALE_SENSORS_SQL = """
WITH c AS (SELECT max("timestamp") AS clock FROM sensor_readings),
l AS (
  SELECT id, kind, arg_max(seq, ("timestamp", seq)) FILTER (WHERE "timestamp" > 0) AS last_seq,
    max("timestamp") FILTER (WHERE "timestamp" > 0) AS last_timestamp
  FROM sensor_readings GROUP BY id, kind)
SELECT id, kind, last_seq, last_timestamp, CAST(clock - last_timestamp AS BIGINT) AS idle_ms
FROM l, c WHERE last_seq IS NOT NULL AND clock - last_timestamp > 21600000
"""

SENSOR_DRIFT_STRETCHES_SQL = """
WITH stepped AS (
  SELECT *, value - lag(value) OVER (PARTITION BY id, kind ORDER BY seq) AS step FROM hub_readings WHERE value <> 0
), numbered AS (
  SELECT *, count(*) FILTER (abs(step) > 1) OVER (PARTITION BY id, kind ORDER BY seq) AS run FROM stepped
)
SELECT id, kind, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings, min(value) AS min_value,
  max(value) AS max_value, arg_max(value, seq) - arg_min(value, seq) AS drift
FROM numbered GROUP BY id, kind, run
"""
