"""Message-bus sinks: records shaped for a Kafka topic, written live or to a folder.

A relayed record carries its payload as ``value`` and, as headers, where it
came from (``source_partition``, ``source_offset``), so a reader can drop the
duplicates an at-least-once retry may leave.  No key is written.

``write_kafka`` streams such records to a live topic (Spark's Kafka sink,
at least once, with the checkpoint as the position log).  ``write_topic_folder``
writes the same columns as Parquet files, for replays and for environments
without a broker; ``read_topic_folder`` reads them back with the headers
decoded.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderly.functions.text import utf8_bytes


def topic_records(topic: str, value: Column, headers: Mapping[str, Column]) -> list[Column]:
    """Columns of an outgoing record: topic, value as UTF-8 bytes, string headers as bytes."""
    hdrs = F.array(*[F.struct(F.lit(k).alias("key"), utf8_bytes(v.cast("string")).alias("value")) for k, v in headers.items()])
    return [F.lit(topic).alias("topic"), utf8_bytes(value).alias("value"), hdrs.alias("headers")]


def write_kafka(df: DataFrame, bootstrap_servers: str, options: Mapping[str, str] | None = None) -> DataStreamWriter:
    """A streaming writer to the live bus; the topic comes from the ``topic`` column."""
    writer = df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def write_topic_folder(df: DataFrame, path: str) -> DataStreamWriter:
    """A streaming writer of the same records to Parquet files under ``path``."""
    return df.writeStream.format("parquet").option("path", path).outputMode("append")


def header(name: str) -> Column:
    """The text of one header of a record read back."""
    return F.element_at(F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name)), 1)["value"].cast("string")


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Records written by ``write_topic_folder``: topic, value text and decoded headers."""
    df = spark.read.parquet(path)
    return df.select(
        "topic",
        F.col("value").cast("string").alias("value"),
        header("source_partition").cast("int").alias("source_partition"),
        header("source_offset").cast("long").alias("source_offset"),
        header("seq").cast("long").alias("seq"),
    )
