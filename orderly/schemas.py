"""Explicit schemas of the input tables and of the job outputs.

Inputs are always read with a declared schema: nothing is inferred, so a job
fails loudly when a source drifts instead of silently changing types.
"""

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

READING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TAG_MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg", T.MapType(T.StringType(), T.StringType())),
    ]
)

KEYED_COUNTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

KAFKA_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

KINESIS_RECORDS = T.StructType(
    [
        T.StructField("shard_id", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("approximate_arrival_timestamp", T.TimestampType()),
    ]
)

ITEM_WRITES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reading", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SIMPLE_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "hub_readings": SENSOR_READINGS,
    "sensor_readings": SENSOR_READINGS,
    "reading_files": READING_FILES,
    "tag_messages": TAG_MESSAGES,
    "keyed_counts": KEYED_COUNTS,
    "kafka_records": KAFKA_RECORDS,
    "kinesis_records": KINESIS_RECORDS,
    "item_writes": ITEM_WRITES,
    "simple_rows": SIMPLE_ROWS,
}

# Reading and alert records emitted by the jump-alert jobs.
SENSOR_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("emit_idx", T.IntegerType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("line", T.StringType()),
    ]
)
