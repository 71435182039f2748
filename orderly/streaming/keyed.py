"""Streaming versions of the keyed operators, on ``transformWithStateInPandas``.

Each function takes a streaming DataFrame and returns one with the same
columns the batch operator adds, so the rest of a job is identical in both
modes.  Order columns are materialized as plain columns first so the
processor can sort a key's rows within a micro-batch by the same order the
batch window uses (ascending, nulls first).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderly.session import use_rocksdb_state
from orderly.streaming.processors import PreviousValueProcessor, RunningSumProcessor, TagLookupProcessor, TotalAndLargestProcessor


def with_order(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    """Add the order as plain columns; each has a flag before it that sorts nulls first."""
    names = []
    for i, column in enumerate(order):
        df = df.withColumns({f"ord{i}_set": column.isNotNull(), f"ord{i}": column})
        names += [f"ord{i}_set", f"ord{i}"]
    return df, names


def fill_integers(df: DataFrame, but: Sequence[str] = ()) -> tuple[DataFrame, dict[str, str]]:
    """Replace nulls of bigint columns by 0, and note them in flag columns (returned by column).

    Pandas turns an integer column with nulls into doubles, which changes integers over 2**53.
    """
    flags = {f.name: f"null{i}" for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.LongType) and f.name not in but}
    if not flags:
        return df, flags
    flagged = df.withColumns({flag: F.col(c).isNull() for c, flag in flags.items()})
    return flagged.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in flags}), flags


def _restore_integers(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    if not flags:
        return df
    return df.withColumns({c: F.when(~F.col(flag), F.col(c)) for c, flag in flags.items()}).drop(*flags.values())


def _schema_plus(schema: T.StructType, without: Sequence[str], *fields: T.StructField) -> T.StructType:
    kept = [T.StructField(f.name, f.dataType) for f in schema.fields if f.name not in without]
    return T.StructType(kept + list(fields))


# Hash buckets of keys per stateful call; fixed for the life of a checkpoint.
KEY_BUCKETS = 1024


def _bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add ``state_key`` (the key as JSON text, nulls kept distinct) and its hash ``bucket``."""
    cols = [F.col(k) for k in keys]
    return df.withColumn("state_key", F.to_json(F.array(*cols))).withColumn(
        "bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets))
    )


def stream_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str = "value",
    out: str = "prev_raw",
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add ``out``: the latest earlier non-null ``value`` of the key, kept in state across batches."""
    use_rocksdb_state(df.sparkSession)
    staged, names = with_order(_bucketed(df, keys, buckets), order)
    staged, flags = fill_integers(staged.withColumn("state_value", F.col(value).cast("double")), ["bucket"])
    schema = _schema_plus(staged.schema, ["bucket", "state_value"], T.StructField(out, T.DoubleType()))
    result = staged.groupBy("bucket").transformWithStateInPandas(PreviousValueProcessor(names, out), schema, "Append", "None")
    return _restore_integers(result, flags).drop(*names, "state_key")


def stream_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str = "n",
    out: str = "total",
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add ``out``: the key's running total of ``value``, kept in state across batches."""
    use_rocksdb_state(df.sparkSession)
    staged, names = with_order(_bucketed(df, keys, buckets), order)
    added = F.coalesce(F.col(value).cast("long"), F.lit(0))
    staged = staged.withColumns({"has_value": F.col(value).isNotNull(), "state_value": added})
    staged, flags = fill_integers(staged, ["bucket", "state_value"])
    schema = _schema_plus(staged.schema, ["bucket", "state_value", "has_value"], T.StructField(out, T.LongType()))
    result = staged.groupBy("bucket").transformWithStateInPandas(RunningSumProcessor(names, out), schema, "Append", "None")
    return _restore_integers(result, flags).drop(*names, "state_key")


def stream_total_and_largest(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], saved: DataFrame, value: str = "n", buckets: int = KEY_BUCKETS
) -> DataFrame:
    """Add ``total``, which goes on from ``saved`` totals, and ``largest``, the greatest ``value`` of the key in this stream.

    ``saved`` has a ``state_key`` and a ``total`` per key, as ``orderly.streaming.saved.saved_totals`` reads them from the
    checkpoint of a running sum.  The number of buckets and of state partitions may differ from that job's.
    """
    use_rocksdb_state(df.sparkSession)
    bucket = F.pmod(F.xxhash64("state_key"), F.lit(buckets))
    staged, names = with_order(_bucketed(df, keys, buckets).withColumn("bucket", bucket), order)
    added = F.coalesce(F.col(value).cast("long"), F.lit(0))
    staged = staged.withColumns({"has_value": F.col(value).isNotNull(), "state_value": added})
    staged, flags = fill_integers(staged, ["bucket", "state_value"])
    new = T.StructField("largest", T.LongType()), T.StructField("total", T.LongType())
    schema = _schema_plus(staged.schema, ["bucket", "state_value", "has_value"], *new)
    start = saved.select("state_key", "total", bucket.alias("bucket")).groupBy("bucket")
    result = staged.groupBy("bucket").transformWithStateInPandas(TotalAndLargestProcessor(names), schema, "Append", "None", start)
    return _restore_integers(result, flags).drop(*names, "state_key")


def stream_lookup(
    df: DataFrame,
    msg: str,
    key: str,
    order: Sequence[Column],
    lookup_tag: str,
    type_tag: str,
    update: str,
    probe: str,
    seed: str,
) -> DataFrame:
    """Add ``lookup`` from a per-key map state kept across batches; the map column is dropped.

    The message map does not enter the processor: its entries travel as two
    string arrays and the flags are computed here, natively.  Derive what
    the job needs from the map (its line, its tags) before calling this.
    """
    use_rocksdb_state(df.sparkSession)
    m = F.col(msg)
    mtype = F.try_element_at(m, F.lit(type_tag))
    is_update = F.coalesce(mtype == F.lit(update), F.lit(False))
    has = F.coalesce(F.map_contains_key(m, F.lit(lookup_tag)), F.lit(False))
    staged, names = with_order(df, order)
    staged = (
        staged.withColumn("is_update", is_update)
        .withColumn("is_probe", F.coalesce(mtype == F.lit(probe), F.lit(False)))
        .withColumn("sets_lookup", is_update & has)
        .withColumn("lookup_value", F.try_element_at(m, F.lit(lookup_tag)))
        .withColumn("tags", F.map_keys(m))
        .withColumn("vals", F.map_values(m))
        .drop(msg)
    )
    staged, flags = fill_integers(staged, [key])
    out_schema = _schema_plus(staged.schema, ["tags", "vals"], T.StructField("lookup", T.StringType()))
    looked = staged.groupBy(key).transformWithStateInPandas(
        TagLookupProcessor(names, lookup_tag, seed), out_schema, "Append", "None"
    )
    return _restore_integers(looked, flags).drop(*names, "is_update", "is_probe", "sets_lookup", "lookup_value")
