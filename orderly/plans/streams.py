"""Streaming jobs: the keyed jobs run on input read as a stream.

Every job replays its stored table as a stream of files, slice after slice
(see ``orderly.streaming.runner.replay``); in production the same job reads the live
source instead.  Each slice is one micro-batch of a run that resumes from the checkpoint.  Results are written
to a file sink (exactly once, through its commit log) and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly import schemas
from orderly.functions.text import map_line, pair_line
from orderly.operators import lookup as L
from orderly.operators import sensors as ops
from orderly.operators.totals import running_sum
from orderly.plans import kafka as kafka_plans
from orderly.plans.files import FILE_EVENT_COLUMNS, file_alerts
from orderly.plans.kinesis import arrival_order, arrival_position, parsed_records
from orderly.plans.sensors import EVENT_COLUMNS
from orderly.session import new_run_dir
from orderly.sinks.console import print_stream
from orderly.sources import reading_files as RF
from orderly.sources.tables import kafka_records, keyed_counts, kinesis_records, reading_files, sensor_readings, tag_messages
from orderly.streaming.keyed import stream_total_and_largest
from orderly.streaming.runner import replay
from orderly.streaming.saved import saved_totals


def _file_sink(df: DataFrame, path: str, partition_by: str | None = None):
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    return writer.partitionBy(partition_by) if partition_by else writer


def sensor_alerts_stream(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Jump alerts over readings read as a stream; per-sensor state kept across micro-batches."""
    run = new_run_dir(spark, "sensor-alerts-stream")
    out = f"{run}/output"

    def job(stream: DataFrame):
        return _file_sink(ops.jump_alerts(stream).select(*EVENT_COLUMNS), out)

    replay(spark, sensor_readings(spark, tables_dir), "seq", schemas.SENSOR_READINGS, run, job, parts, keys=["id", "kind"])
    return spark.read.schema(schemas.SENSOR_EVENTS).parquet(out)


def sensor_alerts_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming alert job stopped twice and restarted from its checkpoint."""
    return sensor_alerts_stream(spark, tables_dir, parts=3)


def running_total_stream(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Running totals over keyed integers read as a stream, stopped and restarted once."""
    run = new_run_dir(spark, "running-total-stream")
    out = f"{run}/output"

    def job(stream: DataFrame):
        return _file_sink(running_sum(stream, ["key"], value="n", out="total").select("seq", "key", "total"), out)

    replay(spark, keyed_counts(spark, tables_dir), "seq", schemas.KEYED_COUNTS, run, job, parts, keys=["key"])
    return spark.read.schema("seq bigint, key string, total bigint").parquet(out)


def running_total_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals by a new version of their job, which takes over the old one's totals and adds each key's largest value.

    The old version stops halfway.  The new one reads the later rows only, on half as many state partitions.
    """
    run = new_run_dir(spark, "running-total-upgrade")
    counts = keyed_counts(spark, tables_dir)
    ends = [n or 0 for n in counts.agg(F.min("seq"), F.max("seq")).first()]
    middle = F.lit(sum(ends) // 2)

    def old(stream: DataFrame):
        return _file_sink(running_sum(stream, ["key"]).select("seq", "key", "total"), f"{run}/old/output")

    def new(stream: DataFrame):
        totals = stream_total_and_largest(stream, ["key"], [F.col("seq")], saved_totals(spark, f"{run}/old/checkpoint"))
        return _file_sink(totals.select("seq", "key", "total", "largest"), f"{run}/new/output")

    replay(spark, counts.where(F.col("seq") <= middle), "seq", schemas.KEYED_COUNTS, f"{run}/old", old, parts=1, keys=["key"])
    partitions = max(1, spark.sparkContext.defaultParallelism // 2)
    replay(spark, counts.where(F.col("seq") > middle), "seq", schemas.KEYED_COUNTS, f"{run}/new", new, keys=["key"], partitions=partitions)
    return spark.read.schema("seq bigint, key string, total bigint, largest bigint").parquet(f"{run}/new/output")


def _tag_lookup_job(out: str):
    def job(stream: DataFrame):
        keyed = stream.withColumn("key", L.tag("msg", L.KEY_TAG)).withColumn("msg_type", L.tag("msg", L.TYPE_TAG))
        lined = keyed.withColumn("line", map_line(F.col("msg")))
        looked = L.lookup_as_of(lined)
        return _file_sink(looked.select("seq", "key", "msg_type", "lookup", "line"), out)

    return job


def run_tag_lookup_stream(spark: SparkSession, tables_dir: str, parts: int = 2) -> tuple[str, str]:
    """Run the streaming lookup to the end; return (output folder, checkpoint folder)."""
    run = new_run_dir(spark, "tag-lookup-stream")
    out = f"{run}/output"
    replay(spark, tag_messages(spark, tables_dir), "seq", schemas.TAG_MESSAGES, run, _tag_lookup_job(out), parts,
           keys=[L.tag("msg", L.KEY_TAG)])
    return out, f"{run}/checkpoint"


def tag_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag lookup over messages read as a stream, with one stop and restart."""
    out, _ = run_tag_lookup_stream(spark, tables_dir)
    return spark.read.schema("seq bigint, key string, msg_type string, lookup string, line string").parquet(out)


def lookup_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender map state read out of a finished streaming lookup's checkpoint."""
    _, checkpoint = run_tag_lookup_stream(spark, tables_dir)
    state = spark.read.format("statestore").option("stateVarName", "lut").load(checkpoint)
    return state.select(
        F.col("key.key").alias("key"), F.col("user_map_key.tag").alias("tag"), F.col("user_map_value.value").alias("value")
    )


def kinesis_tag_lookup_stream(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Tag lines read as a stream, parsed, and looked up per sender with state across batches."""
    run = new_run_dir(spark, "kinesis-lookup-stream")
    out = f"{run}/output"

    def job(stream: DataFrame):
        parsed = parsed_records(stream)
        keyed = parsed.withColumn("key", L.tag("msg", L.KEY_TAG)).withColumn("msg_type", L.tag("msg", L.TYPE_TAG))
        looked = L.lookup_as_of(keyed.select("shard_id", "sequence_number", "approximate_arrival_timestamp", "msg",
                                             "key", "msg_type", "malformed"), order=arrival_order())
        return _file_sink(looked.select("shard_id", "sequence_number", "key", "msg_type", "lookup", "malformed"), out)

    replay(spark, kinesis_records(spark, tables_dir), arrival_position(), schemas.KINESIS_RECORDS, run, job, parts)
    return spark.read.schema(
        "shard_id string, sequence_number string, key string, msg_type string, lookup string, malformed boolean"
    ).parquet(out)


def kafka_sensor_alerts_stream(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Readings decoded from the raw topic as a stream, with jump alerts; other payloads are quarantined whole."""
    run = new_run_dir(spark, "kafka-alerts-stream")
    out = f"{run}/output"

    def job(stream: DataFrame):
        typed = kafka_plans.readings_and_quarantine(stream.filter(F.col("topic") == F.lit(kafka_plans.READINGS_TOPIC)))
        readings = typed.filter(F.col("sink") == F.lit("readings"))
        events = kafka_plans.readings_alerts(readings).withColumn("sink", F.lit("events"))
        quarantine = typed.filter(F.col("sink") == F.lit("quarantine")).select(
            "sink", "partition", "offset", "payload_kind", "payload"
        )
        return _file_sink(events.unionByName(quarantine, allowMissingColumns=True), out, "sink")

    replay(spark, kafka_records(spark, tables_dir), F.unix_micros("timestamp"), schemas.KAFKA_RECORDS, run, job, parts)
    return spark.read.parquet(f"{out}/sink=events").select(*kafka_plans.ALERT_COLUMNS)


def run_file_stream(spark: SparkSession, tables_dir: str) -> str:
    """Run the alert job over reading files that arrive in name order, with a stop halfway; return its output folder.

    The folder has two tables: the readings with their alerts (``sink=events``) and the
    problems found on the way (``sink=quarantine``).
    """
    run = new_run_dir(spark, "file-stream-alerts")
    out = f"{run}/output"

    def job(stream: DataFrame):
        events = file_alerts(RF.file_readings(stream)).withColumn("sink", F.lit("events"))
        problems = RF.file_problems(stream).withColumn("sink", F.lit("quarantine"))
        return _file_sink(events.unionByName(problems, allowMissingColumns=True), out, "sink")

    replay(spark, reading_files(spark, tables_dir), "file_name", schemas.READING_FILES, run, job)
    return out


def file_stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading files picked up as a stream in name order; alert state carried across files and batches."""
    events = spark.read.parquet(run_file_stream(spark, tables_dir)).filter(F.col("sink") == F.lit("events"))
    return events.select(*FILE_EVENT_COLUMNS)


def file_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable files and faulty readings that the streaming file job has recorded, with their reasons."""
    problems = spark.read.parquet(run_file_stream(spark, tables_dir)).filter(F.col("sink") == F.lit("quarantine"))
    return problems.select("file_name", "position", "reason", "body")


def running_total_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals printed as they are read, one ``('key', total)`` record per input row."""
    run = new_run_dir(spark, "running-total-print")

    def job(stream: DataFrame):
        totals = running_sum(stream, ["key"], value="n", out="total")
        return print_stream(totals.select(pair_line(F.col("key"), F.col("total")).alias("line")), f"{run}/printed")

    replay(spark, keyed_counts(spark, tables_dir), "seq", schemas.KEYED_COUNTS, run, job, keys=["key"])
    return spark.read.schema("line string").parquet(f"{run}/printed")
