"""One history of all readings, whichever way they came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions import payloads as J
from orderly.functions.text import utf8_text, utf8_valid
from orderly.session import new_run_dir
from orderly.sinks.files import write_partitioned_in_one_job
from orderly.sources.tables import kafka_records, reading_files

DAY_MS = 86_400_000


def readings_and_quarantine(texts: DataFrame) -> DataFrame:
    """The readings in each JSON ``text``, alone or in an array, and whole rows for texts that are not valid JSON."""
    parsed = texts.withColumn("_v", J.parse_json(F.col("text")))
    bad = F.col("_v").isNull()
    items = F.coalesce(J.as_array(F.col("_v")), F.array("_v"))
    rows = parsed.select(
        "source", bad.alias("_bad"), *[F.when(bad, F.col(c)).alias(c) for c in ("origin", "raw")], F.explode(items).alias("_e")
    ).filter(F.col("_bad") | J.is_reading(F.col("_e")))
    sink = F.when(F.col("_bad"), F.lit("quarantine")).otherwise(F.lit("readings")).alias("sink")
    return rows.withColumn("_r", J.reading_struct(F.col("_e"))).select(sink, "source", "origin", "raw", "_r.*")


def utc_day(epoch_ms: Column) -> Column:
    """The UTC date of a time in epoch milliseconds; null outside the years 1 to 9999."""
    days = F.floor((epoch_ms - F.pmod(epoch_ms, F.lit(DAY_MS))) / F.lit(DAY_MS))
    return F.when(days.between(-719_162, 2_932_896), F.date_from_unix_date(days.try_cast("int")))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each distinct reading once, with its day and how often each source has it."""
    value = F.when(F.col("value") == 0.0, F.lit(0.0)).otherwise(F.col("value"))
    counted = readings.withColumn("value", value).groupBy("id", "kind", "value", "timestamp").agg(
        F.count_if(F.col("source") == F.lit("topic")).alias("topic_copies"),
        F.count_if(F.col("source") == F.lit("file")).alias("file_copies"),
    )
    return counted.withColumn("day", utc_day(F.col("timestamp")))


def reading_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All readings from topics and uploaded files, each distinct one once, as a table divided by day.

    One parse of every payload and body writes the readings and, whole, whatever is not
    valid JSON (``input/sink=quarantine``).  The history is built from the readings.
    """
    text = F.when(utf8_valid(F.col("value")), utf8_text(F.col("value")))
    origin = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    topics = kafka_records(spark, tables_dir).select(
        F.lit("topic").alias("source"), origin.alias("origin"), F.col("value").alias("raw"), text.alias("text")
    )
    files = reading_files(spark, tables_dir).select(
        F.lit("file").alias("source"), F.col("file_name").alias("origin"), F.col("body").cast("binary").alias("raw"),
        F.col("body").alias("text"),
    )
    target = out_dir or new_run_dir(spark, "reading-history")
    parsed = write_partitioned_in_one_job(readings_and_quarantine(topics.unionByName(files)), f"{target}/input", "sink")
    history = distinct_readings(parsed.filter(F.col("sink") == F.lit("readings")))
    # The hint gathers each day in few files and splits days that are too large for one.
    written = write_partitioned_in_one_job(history.hint("rebalance", "day"), f"{target}/history", "day")
    return written.select("id", "kind", "value", "timestamp", "day", "topic_copies", "file_copies")
