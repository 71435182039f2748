"""Callers' own record functions, run on executors over Arrow batches.

* ``record_map``: one record in, one out, with a declared output schema.
* ``flat_map``: one record in, any number out.
* ``keyed_process``: a ``KeyedFunction`` sees each key's records in order,
  with a set-up hook (``open``) and named per-key map states.

Records reach the caller's function as plain ``dict`` objects; outputs are
``dict`` objects with the output schema's field names.  This is the slow path
by design - prefer column expressions - but it is still batched: rows move
between the JVM and Python in Arrow batches, never one call per row.

``keyed_process`` on a batch frame hash-partitions by key and sorts each
partition by (key, order), then walks the partition once, holding only the
current key's state.  Memory does not grow with a key's size, but a key's
records are necessarily processed in one task, in order (the function may
carry any state).  On a streaming frame the same function runs inside a
stateful processor whose map states persist across micro-batches.
"""

from __future__ import annotations

import math
import sys
from typing import Any, Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderly.session import ship_package

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = dict


def _clean(v: Any) -> Any:
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    return v


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def integral_fields(schema: T.StructType) -> frozenset[str]:
    """Integer columns: pandas turns them into floats when they hold nulls."""
    return frozenset(f.name for f in schema.fields if isinstance(f.dataType, _INTEGRAL))


def _records(pdf: pd.DataFrame, ints: frozenset[str] = frozenset()) -> list[Record]:
    """Rows as dicts of plain Python values: nulls as None, integer columns as int.

    Nulls and integer columns are fixed per column (vectorized), not per value.
    """
    cols = {}
    for name in pdf.columns:
        col = pdf[name]
        if name in ints:
            cols[name] = [None if pd.isna(v) else int(v) for v in col.tolist()] if col.hasnans else col.tolist()
        elif col.dtype.kind == "f":
            cols[name] = col.astype(object).where(col.notna(), None).tolist()
        else:
            cols[name] = [_clean(v) for v in col.tolist()] if col.dtype == object else col.tolist()
    names = list(cols)
    return [dict(zip(names, row)) for row in zip(*cols.values())] if names else [{} for _ in range(len(pdf))]


def _frame(rows: list[Record], schema: T.StructType) -> pd.DataFrame:
    names = schema.fieldNames()
    return pd.DataFrame([[r.get(n) for n in names] for r in rows], columns=names, dtype=object)


def record_map(df: DataFrame, fn: Callable[[Record], Record], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every record; exactly one output record each."""
    out = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    ship_package(df.sparkSession)

    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(r) for r in batch.to_pylist()], arrow)

    return df.mapInArrow(run, out)


def flat_map(
    df: DataFrame,
    fn: Callable[..., Iterable[Record]],
    schema: T.StructType | str,
    keys: Sequence[str] | None = None,
    order: Sequence[str | Column] = (),
    map_states: dict[str, str] | None = None,
) -> DataFrame:
    """Apply ``fn`` to every record; any number of output records each.

    Without ``keys`` the function is stateless: ``fn(record)``.  With ``keys``
    it runs per key in ``order`` with named map states: ``fn(record, ctx)``,
    the same as a ``KeyedFunction`` whose ``process`` is ``fn``.
    """
    out = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if keys:
        return keyed_process(df, keys, order, _FlatMapFunction(fn, map_states or {}), out)
    ship_package(df.sparkSession)

    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([o for r in batch.to_pylist() for o in fn(r)], arrow)

    return df.mapInArrow(run, out)


class MapStateView:
    """A named map state of the current key: ``get``, ``put``, ``put_all``, ``items``."""

    def __init__(self, data: dict | None = None) -> None:
        self.data: dict = dict(data or {})
        self.dirty: set = set()

    def get(self, k: Any, default: Any = None) -> Any:
        return self.data.get(k, default)

    def contains(self, k: Any) -> bool:
        return k in self.data

    def put(self, k: Any, v: Any) -> None:
        self.data[k] = v
        self.dirty.add(k)

    def put_all(self, items: Iterable[tuple[Any, Any]]) -> None:
        for k, v in items:
            self.put(k, v)

    def items(self) -> list[tuple[Any, Any]]:
        return list(self.data.items())


class KeyContext:
    """What a ``KeyedFunction`` sees besides the record: the key and its map states."""

    def __init__(self, key: tuple, states: dict[str, MapStateView]) -> None:
        self.key = key
        self._states = states

    def map_state(self, name: str) -> MapStateView:
        return self._states[name]


class KeyedFunction:
    """Subclass to process each key's records in order with named map states.

    ``map_states`` names the states and their value types (DDL type strings;
    state keys are strings).  ``open`` runs once per key, before its first
    record ever (in a stream: the first record across all micro-batches).
    ``process`` returns or yields output records.
    """

    map_states: dict[str, str] = {}

    def open(self, ctx: KeyContext) -> None:
        pass

    def process(self, record: Record, ctx: KeyContext) -> Iterable[Record]:
        raise NotImplementedError


class _FlatMapFunction(KeyedFunction):
    def __init__(self, fn: Callable[[Record, KeyContext], Iterable[Record]], map_states: dict[str, str]) -> None:
        self.fn = fn
        self.map_states = dict(map_states)

    def process(self, record: Record, ctx: KeyContext) -> Iterable[Record]:
        return self.fn(record, ctx)


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    fn: KeyedFunction,
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``fn`` over each key's records in ``order``, with per-key map states."""
    out = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if df.isStreaming:
        from orderly.streaming.custom import stream_keyed_process

        return stream_keyed_process(df, keys, order, fn, out)
    ship_package(df.sparkSession)
    keys = list(keys)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        ctx: KeyContext | None = None
        for batch in batches:
            rows: list[Record] = []
            for r in batch.to_pylist():
                k = tuple(r[c] for c in keys)
                if ctx is None or k != current:
                    current = k
                    ctx = KeyContext(k, {name: MapStateView() for name in fn.map_states})
                    fn.open(ctx)
                rows.extend(fn.process(r, ctx))
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return ordered.mapInArrow(run, out)


def order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]
