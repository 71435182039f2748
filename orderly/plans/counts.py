"""Keyed integer jobs: running totals and the totals a running sum ends with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderly.operators.totals import final_totals as final_totals_op
from orderly.operators.totals import running_sum
from orderly.sources.tables import keyed_counts


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, in arrival order, the cumulative total of ``n`` on every row."""
    df = keyed_counts(spark, tables_dir)
    return running_sum(df, ["key"], value="n", out="total").select("seq", "key", "total")


def final_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: final total, row count and the last seq."""
    return final_totals_op(keyed_counts(spark, tables_dir), ["key"]).select("key", "total", "rows", "last_seq")


# DuckDB statements of what the jobs above return, as independent checks.

RUNNING_TOTAL_SQL = """
SELECT seq, key, CAST(sum(n) OVER (PARTITION BY key ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM keyed_counts
"""

FINAL_TOTALS_SQL = """
SELECT key, CAST(sum(n) AS BIGINT) AS total, count(*) AS rows, max(seq) AS last_seq FROM keyed_counts GROUP BY key
"""

RUNNING_TOTAL_UPGRADE_SQL = """
WITH halves AS (
  SELECT *, seq > (SELECT (min(seq) + max(seq)) // 2 FROM keyed_counts) AS later FROM keyed_counts
)
SELECT seq, key, CAST(sum(n) OVER w AS BIGINT) AS total, max(n) FILTER (later) OVER w AS largest
FROM halves WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
QUALIFY later
"""
