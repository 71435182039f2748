"""Replaying a stored table as a stream of files, one slice of its order after the other.

A streaming job needs its input in arrival order, micro-batch after micro-batch.
``cut_points`` divides the order into slices, ``stage_slice`` writes one slice as
new files, and ``file_stream`` reads all of them as a stream.  A job that runs over what is there
before the next slice is staged takes each slice as one micro-batch, whatever
its number of files.  Keyed processors sort a key's rows within a micro-batch, so files need no order.
"""

from __future__ import annotations

from typing import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cut_points(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts - 1`` values of ``column`` that cut ``df`` into ranges of about equal size.

    Text has no quantiles, so its distinct values are numbered in order first.
    Only the cut values reach the Spark driver.
    """
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    if not isinstance(df.schema[column].dataType, T.StringType):
        return sorted(set(df.approxQuantile(column, shares, 0.001)))
    numbered = df.select(column).distinct().orderBy(column).withColumn("_number", F.monotonically_increasing_id())
    numbers = numbered.approxQuantile("_number", shares, 0.001)
    if not numbers:
        return []
    values = numbered.agg(*[F.max(F.when(F.col("_number") <= n, F.col(column))) for n in numbers]).first()
    return sorted({v for v in values if v is not None})


def slices(df: DataFrame, split_by: str | Column, parts: int) -> list[DataFrame]:
    """``df`` cut into ranges of ``split_by``, in ascending order; nulls come first."""
    keyed = df.withColumn("_split", F.col(split_by) if isinstance(split_by, str) else split_by)
    bounds = [None, *cut_points(keyed, "_split", parts), None]
    out = []
    for low, high in zip(bounds, bounds[1:]):
        after = F.lit(True) if low is None else F.coalesce(F.col("_split") > F.lit(low), F.lit(False))
        upto = F.lit(True) if high is None else F.coalesce(F.col("_split") <= F.lit(high), F.lit(True))
        out.append(keyed.filter(after & upto).drop("_split"))
    return out


def keyed_slices(
    df: DataFrame, split_by: str | Column, parts: int, slice_rows: int, keys: Sequence[str | Column], key_rows: int, before: int = -1
) -> Iterator[DataFrame]:
    """Slices of at most ``slice_rows`` rows, and with at most ``key_rows`` rows of any one key.

    A stateful task handles all rows that a key has in a micro-batch, so a busy key calls for more slices
    where it is busy.  Rows with one and the same ``split_by`` stay together.  ``before`` is the number of rows of the slice that
    this one was cut from.
    """
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_rows")).agg(F.sum("_rows"), F.max("_rows")).first() if keys else (df.count(), 0)
    rows, most = (n or 0 for n in per_key)
    if rows == before:  # no cut was possible
        yield df
        return
    needed = max(parts, -(-rows // slice_rows), -(-most // key_rows))
    found = slices(df, split_by, needed)
    if most <= key_rows:
        yield from found
        return
    for part in found:
        yield from keyed_slices(part, split_by, 1, slice_rows, keys, key_rows, rows)


def stage_slice(df: DataFrame, root: str, number: int, order: Sequence[str | Column] = ()) -> None:
    """Write a slice as new files under ``root``, as many as ``df`` has partitions.

    With ``order`` each file holds one range of the order, sorted, for jobs that
    pass rows on as they read them.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/slice-{number:05d}")


def file_stream(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every slice under ``root`` as a stream; files already read are skipped."""
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/*")
