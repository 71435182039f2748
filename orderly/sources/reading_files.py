"""Uploaded JSON array files of readings, scanned as a table of documents.

Each file body is one pretty-printed JSON array, in arrival order.  Such an
array cannot be split, so the scan scales by file count: every file is parsed
where it is read, into VARIANT, and exploded with its array positions.  A
body that is not a JSON array is kept aside (quarantined) by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.functions import payloads as J


def parsed_files(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_items``: the body's elements as ``array<variant>``, null when not a JSON array."""
    return files.withColumn("_items", J.as_array(J.parse_json(F.col(body))))


def not_an_array() -> Column:
    """True for a parsed file whose body is not a JSON array (invalid or another JSON value)."""
    return F.col("_items").isNull()


def file_elements(parsed: DataFrame) -> DataFrame:
    """One row per array element: file columns (body dropped), ``position`` and ``_e``."""
    return parsed.drop("body").select("*", F.posexplode("_items").alias("position", "_e")).drop("_items")


def file_readings(files: DataFrame) -> DataFrame:
    """One typed reading row per JSON object in each file, with file name and position."""
    elements = file_elements(parsed_files(files).filter(~not_an_array()))
    return (
        elements.filter(J.is_object(F.col("_e")))
        .withColumn("_r", J.reading_struct(F.col("_e")))
        .select("file_name", F.col("position").cast("int").alias("position"), "_r.*")
    )


def readings_and_quarantine(files: DataFrame) -> DataFrame:
    """One parse per file: typed reading rows (``sink`` = ``readings``) and, for
    bodies that are not JSON arrays, the whole file (``sink`` = ``quarantine``).

    No shuffle: every file is handled where it is read.
    """
    bad = not_an_array()
    rows = parsed_files(files).select(
        "file_name",
        "received_at",
        bad.alias("_bad"),
        F.when(bad, F.col("body")).alias("body"),
        F.posexplode_outer("_items").alias("position", "_e"),
    ).filter(F.col("_bad") | J.is_object(F.col("_e")))
    fields = J.reading_struct(F.col("_e"))
    return rows.select(
        F.when(F.col("_bad"), F.lit("quarantine")).otherwise(F.lit("readings")).alias("sink"),
        "file_name",
        F.when(~F.col("_bad"), F.col("position")).cast("int").alias("position"),
        fields["id"].alias("id"),
        fields["kind"].alias("kind"),
        fields["value"].alias("value"),
        fields["timestamp"].alias("timestamp"),
        F.when(F.col("_bad"), F.col("received_at")).alias("received_at"),
        "body",
    )


def file_problems(files: DataFrame) -> DataFrame:
    """One row per problem: unparsable files, and objects with missing or mistyped fields.

    One parse, one explode: ``posexplode_outer`` keeps a row for a body that
    is not an array (its elements are null), which becomes the ``unparsable``
    problem and keeps the ``body``; an empty array yields nothing.
    """
    bad = not_an_array()
    body = F.when(bad, F.col("body")).alias("body")
    rows = parsed_files(files).select("file_name", bad.alias("_bad"), body, F.posexplode_outer("_items").alias("position", "_e"))
    reasons = F.when(F.col("_bad"), F.array(F.lit("unparsable"))).otherwise(J.reading_problems(F.col("_e")))
    kept = rows.filter(F.col("_bad") | F.col("_e").isNotNull())
    return kept.select(
        "file_name",
        F.when(~F.col("_bad"), F.col("position")).cast("int").alias("position"),
        F.explode(reasons).alias("reason"),
        "body",
    )


def file_order_ids(files: DataFrame) -> DataFrame:
    """A numeric id per file that rises with ``file_name`` order.

    A range-partitioned sort of the names alone (not the bodies), then
    ``monotonically_increasing_id``, which grows with partition index and row
    position, hence with name order.  No step gathers the names in one task.
    """
    return files.select("file_name").distinct().orderBy("file_name").withColumn("file_order", F.monotonically_increasing_id())


def json_array_files(spark, path: str) -> DataFrame:
    """Uploaded JSON array files under ``path`` as (file_name, received_at, body) rows.

    Each file is read whole (``wholetext``), one row per file, with its path
    and modification time from the file metadata; the rows then go through
    the same parsing as stored bodies.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def json_array_file_stream(spark, path: str, files_per_batch: int = 100) -> DataFrame:
    """New JSON array files under ``path`` as a stream, oldest first, each file read once.

    The file source keeps the list of files it has processed in the query's
    checkpoint, so a restarted job skips them.
    """
    stream = (
        spark.readStream.option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .text(path)
    )
    return stream.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
