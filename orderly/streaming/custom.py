"""A caller's ``KeyedFunction`` run on a stream, its map states in the state store."""

from __future__ import annotations

import sys
from typing import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from orderly.operators.custom import (
    KeyContext,
    KeyedFunction,
    MapStateView,
    _frame,
    _records,
    integral_fields,
    order_columns,
)
from orderly.session import use_rocksdb_state
from orderly.streaming.keyed import fill_integers, with_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# State keys are strings; a null map key is stored under this marker.
NULL_KEY = "\u0000"


class KeyedFunctionProcessor(StatefulProcessor):
    """Hosts a ``KeyedFunction``: loads the key's map states, feeds it the rows in order, saves changes."""

    def __init__(
        self, fn: KeyedFunction, order: Sequence[str], out: T.StructType, ints: frozenset[str], flags: dict[str, str]
    ) -> None:
        self.fn, self.order, self.out, self.ints, self.flags = fn, list(order), out, ints, flags

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.states = {
            name: handle.getMapState(name, "k string", f"v {vtype}") for name, vtype in self.fn.map_states.items()
        }
        self.opened = handle.getValueState("opened", "opened boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        chunks = [c for c in rows if len(c)]
        if not chunks:
            return
        pdf = pd.concat(chunks, ignore_index=True).sort_values(self.order, kind="stable", na_position="first")
        for column, flag in self.flags.items():
            pdf[column] = pdf[column].astype(object).where(~pdf[flag], None)
        views = {
            name: MapStateView({(None if k[0] == NULL_KEY else k[0]): v[0] for k, v in state.iterator()})
            for name, state in self.states.items()
        }
        ctx = KeyContext(tuple(key), views)
        if not self.opened.exists():
            self.fn.open(ctx)
            self.opened.update((True,))
        out = []
        for r in _records(pdf.drop(columns=[*self.order, *self.flags.values()], errors="ignore"), self.ints):
            out.extend(self.fn.process(r, ctx))
        for name, view in views.items():
            for k in view.dirty:
                self.states[name].updateValue((NULL_KEY if k is None else str(k),), (view.data[k],))
        yield _frame(out, self.out)

    def close(self) -> None:
        pass


def stream_keyed_process(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], fn: KeyedFunction, out: T.StructType
) -> DataFrame:
    use_rocksdb_state(df.sparkSession)
    staged, names = with_order(df, order_columns(order))
    staged, flags = fill_integers(staged, keys)
    processor = KeyedFunctionProcessor(fn, names, out, integral_fields(df.schema), flags)
    return staged.groupBy(*keys).transformWithStateInPandas(processor, out, "Append", "None")
