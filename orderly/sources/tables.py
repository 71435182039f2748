"""Batch reads of the input tables, always with a declared schema.

Each table is a Parquet dataset (a file or a folder of files).  Reading with
the declared schema keeps the scan vectorized and lets Catalyst prune columns
and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderly import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one named table from ``tables_dir`` with its declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def reading_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_files")


def tag_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_messages")


def keyed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyed_counts")


def kafka_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kafka_records")


def kinesis_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kinesis_records")


def item_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_writes")


def simple_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "simple_rows")


def table_from_rows(spark: SparkSession, rows: list[tuple], names: list[str], schema: T.StructType | None = None) -> DataFrame:
    """A table from literal rows: column names given, types inferred unless a schema is given.

    For small, fixed inputs (set-up rows, examples).  Dictionaries are not
    accepted as rows: inference would turn each key into a column instead of
    keeping a map, so give a schema with a map column for those.
    """
    if schema is not None:
        return spark.createDataFrame(rows, schema)
    if any(isinstance(v, dict) for r in rows for v in r):
        raise TypeError("rows holding dicts need an explicit schema with a map column")
    return spark.createDataFrame(rows, names)
