"""Table jobs: schema reports and one source fanned out to typed sink tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly import schemas
from orderly.session import new_run_dir
from orderly.sinks.statements import StatementSet
from orderly.sources.tables import simple_rows

log = logging.getLogger(__name__)

SINK_DDL = "(id BIGINT, data STRING)"


def schema_report(df: DataFrame, view: str = "schema_source") -> DataFrame:
    """A table's columns as rows: 1-based position, name, lower-case type name, nullable.

    Names and types come from Spark's own ``DESCRIBE`` of a temporary view
    over the table; nullability from the table's schema.
    """
    df.createOrReplaceTempView(view)
    described = df.sparkSession.sql(f"DESCRIBE TABLE {view}").filter(~F.col("col_name").startswith("#"))
    nullable = [f.name for f in df.schema.fields if f.nullable]
    order = F.monotonically_increasing_id()
    return described.select(
        F.row_number().over(Window.orderBy(order)).cast("int").alias("position"),
        F.col("col_name").alias("column_name"),
        F.lower(F.col("data_type")).alias("data_type"),
        F.col("col_name").isin(*nullable).alias("nullable"),
    )


def table_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the simple table, read with its declared schema, as rows."""
    return schema_report(simple_rows(spark, tables_dir))


def declare_sink(spark: SparkSession, name: str, location: str, ddl: str = SINK_DDL) -> None:
    """Declare a typed Parquet sink table at ``location``."""
    spark.sql(f"CREATE TABLE {name} {ddl} USING parquet LOCATION '{location}'")


def fanout(spark: SparkSession, source: DataFrame, out_dir: str, view: str = "simple_source") -> tuple[str, str]:
    """Insert one source into two declared sinks in one statement set.

    Sink one receives the table object; sink two the result of
    ``INSERT INTO ... SELECT * FROM`` a temporary view over the same table.
    The source is read once for both.  Returns the two sink table names.
    """
    tag = uuid.uuid4().hex[:8]
    first, second = f"first_sink_{tag}", f"second_sink_{tag}"
    source.createOrReplaceTempView(view)
    log.info("source schema: %s", source.schema.simpleString())
    declare_sink(spark, first, f"{out_dir}/first")
    declare_sink(spark, second, f"{out_dir}/second")
    stmts = StatementSet(spark)
    stmts.share(source)
    stmts.add_insert(first, source).add_insert_sql(f"INSERT INTO {second} SELECT * FROM {view}")
    stmts.execute()
    return first, second


def table_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both sinks' contents after the fan-out, with the sink name."""
    source = spark.read.schema(schemas.SIMPLE_ROWS).parquet(f"{tables_dir.rstrip('/')}/simple_rows.parquet")
    first, second = fanout(spark, source, out_dir or new_run_dir(spark, "table-fanout"))
    return (
        spark.table(first)
        .select(F.lit("first").alias("sink"), "id", "data")
        .unionByName(spark.table(second).select(F.lit("second").alias("sink"), "id", "data"))
    )


# DuckDB statement of what the fan-out leaves in its sinks, as an independent check.

TABLE_FANOUT_SQL = """
SELECT 'first' AS sink, id, data FROM simple_rows
UNION ALL
SELECT 'second' AS sink, id, data FROM simple_rows
"""

TABLE_SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
  CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type, true AS nullable
FROM (DESCRIBE simple_rows)
"""
