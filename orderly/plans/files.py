"""Jobs over uploaded JSON array files of readings."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions import payloads as J
from orderly.operators import sensors as ops
from orderly.operators.keyed_scan import DEFAULT_SKEW, POSITION, SkewPlan
from orderly.sinks.files import write_and_read_back, write_partitioned_in_one_job
from orderly.session import new_run_dir
from orderly.sources import reading_files as RF
from orderly.sources.large_arrays import RANGE_BYTES, large_array
from orderly.sources.tables import reading_files

FILE_EVENT_COLUMNS = [
    "file_name", "position", "emit_idx", "record_type", "id", "kind", "value", "timestamp", "message", "delta", "line",
]


def reading_file_flatten(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per reading object of every file; unparsable files quarantined.

    One scan and one parse feed both sinks (``sink=readings``,
    ``sink=quarantine`` with the whole file), written in one job.
    """
    files = reading_files(spark, tables_dir)
    target = out_dir or new_run_dir(spark, "file-flatten")
    written = write_partitioned_in_one_job(RF.readings_and_quarantine(files), target, "sink")
    return written.filter(F.col("sink") == F.lit("readings")).select(
        "file_name", "position", "id", "kind", "value", "timestamp"
    )


def reading_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem found in the files: unparsable bodies and incomplete objects."""
    return RF.file_problems(reading_files(spark, tables_dir)).select("file_name", "position", "reason")


def large_array_readings(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed readings of one JSON array file of any size, with their positions in it."""
    elements = large_array(spark, path, range_bytes)
    return elements.select("position", J.reading_struct(J.parse_json(F.col("element"))).alias("reading")).select("position", "reading.*")


def file_alerts(readings: DataFrame, skew: SkewPlan = DEFAULT_SKEW) -> DataFrame:
    """Jump alerts over readings of files in (file name, array position) order.

    On a stream, keyed state carries each sensor's previous value from file to
    file and batch to batch.
    """

    @cache
    def file_order() -> DataFrame:
        # Numbers that rise with the file name; made only if some sensor is hot enough to be split.
        ids = RF.file_order_ids(readings).withColumnRenamed("file_order", POSITION)
        return write_and_read_back(ids, new_run_dir(readings.sparkSession, "file-order"))

    scored = ops.previous_value_delta(
        readings,
        order=[F.col("file_name"), F.col("position")],
        skew=skew,
        add_position=lambda rows: rows.join(file_order(), "file_name"),
    )
    return ops.emit_alerts(scored, ["file_name", "position"]).select(*FILE_EVENT_COLUMNS)


def sensor_file_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read files in array order, quarantine the unparsable ones, and raise jump alerts with text lines.

    One scan and one parse write readings and quarantined files; the alerts are computed from the readings.
    """
    return file_alerts(reading_file_flatten(spark, tables_dir, out_dir))


# DuckDB statements of what the jobs above return, as independent checks.

_FILE_READINGS_SQL = """
WITH f AS (
  SELECT file_name, body FROM reading_files WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
p AS (SELECT file_name, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM f),
e AS (SELECT file_name, CAST(pos AS INTEGER) AS position, json_extract(body, '$[' || pos || ']') AS e FROM p),
sr AS (
  SELECT file_name, position,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN e ->> '$.id' END AS id,
    CASE WHEN json_type(e, '$.kind') = 'VARCHAR' THEN e ->> '$.kind' END AS kind,
    CASE WHEN json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e ->> '$.value' AS DOUBLE) END AS value,
    CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(e ->> '$.timestamp' AS BIGINT) END AS "timestamp"
  FROM e WHERE json_type(e) = 'OBJECT')
"""

READING_FILE_FLATTEN_SQL = _FILE_READINGS_SQL + 'SELECT file_name, position, id, kind, value, "timestamp" FROM sr'

SENSOR_FILE_ALERTS_SQL = _FILE_READINGS_SQL + """,
r AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY id, kind ORDER BY file_name, position
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_raw
  FROM sr),
d AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL WHEN prev_raw IS NULL OR prev_raw = 0.0 THEN 0.0
    ELSE abs(prev_raw - value) END AS delta
  FROM r)
SELECT file_name, position, 1 AS emit_idx, 'reading' AS record_type, id, kind, value, "timestamp",
  NULL::VARCHAR AS message, NULL::DOUBLE AS delta,
  concat_ws('|', 'id=' || id, 'kind=' || kind, 'value=' || value::VARCHAR, 'timestamp=' || "timestamp"::VARCHAR) AS line
FROM d
UNION ALL
SELECT file_name, position, 0, 'alert', id, NULL, value, NULL, 'Sensor offset alert!', delta,
  concat_ws('|', 'id=' || id, 'value=' || value::VARCHAR, 'message=Sensor offset alert!', 'delta=' || delta::VARCHAR)
FROM d WHERE delta > 1.0
"""

READING_FILE_QUARANTINE_SQL = """
WITH f AS (
  SELECT file_name, body, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok
  FROM reading_files),
p AS (SELECT file_name, body, unnest(range(CASE WHEN ok THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END)) AS pos
      FROM f WHERE ok),
e AS (SELECT file_name, CAST(pos AS INTEGER) AS position, json_extract(body, '$[' || pos || ']') AS e FROM p),
reasons AS (
  SELECT file_name, position, unnest(list_filter([
    CASE WHEN NOT (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.id') = 'VARCHAR', false)
                   AND coalesce(json_type(e, '$.kind') = 'VARCHAR', false)) THEN 'missing_key' END,
    CASE WHEN json_type(e) = 'OBJECT' AND NOT coalesce(json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'bad_value' END,
    CASE WHEN json_type(e) = 'OBJECT' AND NOT coalesce(json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false) THEN 'bad_timestamp' END],
    lambda x: x IS NOT NULL)) AS reason
  FROM e)
SELECT file_name, NULL::INTEGER AS position, 'unparsable' AS reason FROM f WHERE NOT ok
UNION ALL
SELECT file_name, position, reason FROM reasons
"""
