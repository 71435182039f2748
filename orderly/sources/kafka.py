"""Message-bus sources: a live Kafka topic, or stored records in the bus's own schema.

``kafka_stream`` subscribes to topics with a consumer group from the earliest
offsets (by default), without event-time watermarks: no record is late,
dropped or reordered for its timestamp.  Offsets are tracked in the query's
checkpoint, so a restarted query resumes after the last committed batch.

``kafka_file_stream`` reads stored records that have the same columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``) as a stream of files, for replays and for environments
without a broker.  Jobs downstream cannot tell the two apart.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly import schemas
from orderly.sources.replay import file_stream


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    group_id: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A live subscription; caller ``options`` override the defaults."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_file_stream(spark: SparkSession, root: str, topics: Sequence[str]) -> DataFrame:
    """Stored bus records under ``root`` read as a stream, restricted to ``topics``."""
    stream = file_stream(spark, root, schemas.KAFKA_RECORDS)
    return stream.filter(F.col("topic").isin(*topics))
