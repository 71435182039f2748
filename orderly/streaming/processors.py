"""Stateful processors: the keyed state of the streaming jobs.

Each processor keeps only what the rule needs per key - the previous value,
the running total, the lookup table - in Spark's state store (RocksDB), and
adds one derived column to every input row.  Everything else (alerts, text
lines, projections) is a native expression applied after the processor, the
same expression the batch jobs use.

Within a micro-batch a key's rows may arrive in several Arrow chunks and in
any order: they are joined and sorted by the order columns.  State is read
once and written once per group per micro-batch; the work in between is
vectorized pandas.  Across micro-batches order is the source's, so a stream
equals its batch job when the source delivers each key's rows in order.

Calling Python once per key per micro-batch has a fixed cost, so the value
processors group keys into hash buckets: one call handles all keys of a
bucket, and the bucket's state is a map from the key (as JSON text) to its
value.  The number of buckets is part of the state layout and must not
change for an existing checkpoint.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# The processors travel by value inside the pickled function, so the Python
# runners that host them need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _collect(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    """A key's rows of this micro-batch, in one frame, sorted by the order columns."""
    chunks = [c for c in rows if len(c)]
    if not chunks:
        return pd.DataFrame()
    pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    if len(pdf) > 1:
        pdf = pdf.sort_values(list(order), kind="stable", na_position="first", ignore_index=True)
    return pdf


class PreviousValueProcessor(StatefulProcessor):
    """Adds ``prev_raw``: the latest earlier non-null ``state_value`` of the row's key.

    Groups are hash buckets of keys; ``state_key`` names the key.  State: the
    last non-null value of every key of the bucket (``map<string,double>``).
    A row without a value leaves its key's entry unchanged.
    """

    def __init__(self, order: Sequence[str], out: str = "prev_raw") -> None:
        self.order, self.out = list(order), out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_values", "values map<string,double>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _collect(rows, ["state_key", *self.order])
        if pdf.empty:
            return
        stored = self.last.get()
        state = dict(stored[0]) if stored is not None and stored[0] is not None else {}
        keys = pdf["state_key"]
        v = pdf["state_value"].astype("float64")
        prev = v.groupby(keys, sort=False).shift(1).groupby(keys, sort=False).ffill()
        pdf[self.out] = prev.fillna(keys.map(state).astype("float64"))
        seen = v.notna()
        if seen.any():
            state.update(v[seen].groupby(keys[seen], sort=False).last().to_dict())
            self.last.update((state,))
        yield pdf.drop(columns=["bucket", "state_value"])

    def close(self) -> None:
        pass


class RunningSumProcessor(StatefulProcessor):
    """Adds ``total``: the key's sum of ``state_value`` up to and including the row.

    Groups are hash buckets of keys; ``state_key`` names the key.  State: the
    total of every key of the bucket that has had a non-null value
    (``map<string,bigint>``), so a total stays null until then.  Rows without a
    value come as 0 with ``has_value`` false, which keeps all integers exact.
    """

    def __init__(self, order: Sequence[str], out: str = "total") -> None:
        self.order, self.out = list(order), out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "totals map<string,bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _collect(rows, ["state_key", *self.order])
        if pdf.empty:
            return
        stored = self.totals.get()
        state = dict(stored[0]) if stored is not None and stored[0] is not None else {}
        keys = pdf["state_key"]
        present = pdf["has_value"].astype(bool)
        running = pdf["state_value"].astype("Int64").groupby(keys, sort=False).cumsum()
        start = pd.array([state.get(k) for k in keys], dtype="Int64")
        total = running + pd.Series(start, index=pdf.index).fillna(0)
        seen = pd.Series(start, index=pdf.index).notna() | (present.groupby(keys, sort=False).cumsum() > 0)
        pdf[self.out] = total.where(seen, pd.NA).astype("Int64")
        if present.any():
            last = total[present].groupby(keys[present], sort=False).last()
            state.update({k: int(t) for k, t in last.items()})
            self.totals.update((state,))
        yield pdf.drop(columns=["bucket", "state_value", "has_value"])

    def close(self) -> None:
        pass


class TotalAndLargestProcessor(RunningSumProcessor):
    """A running sum that can start from saved totals, and adds ``largest``: the key's greatest value that this job has read.

    The saved totals come as rows of ``state_key`` and ``total``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.greatest = handle.getValueState("greatest", "greatest map<string,bigint>")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        stored = self.totals.get()
        state = dict(stored[0]) if stored is not None else {}
        state.update(zip(initialState["state_key"], map(int, initialState["total"])))
        self.totals.update((state,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _collect(rows, ["state_key", *self.order])
        if pdf.empty:
            return
        stored = self.greatest.get()
        state = dict(stored[0]) if stored is not None else {}
        keys, present = pdf["state_key"], pdf["has_value"].astype(bool)
        least = np.iinfo(np.int64).min
        own = pdf["state_value"].astype("int64").where(present, least).groupby(keys, sort=False).cummax()
        largest = np.maximum(own, np.array([state.get(k, least) for k in keys], np.int64))
        seen = keys.isin(state.keys()) | (present.groupby(keys, sort=False).cumsum() > 0)
        pdf["largest"] = largest.astype("Int64").where(seen, pd.NA)
        if present.any():
            state.update({k: int(n) for k, n in largest[seen].groupby(keys[seen], sort=False).last().items()})
            self.greatest.update((state,))
        yield from super().handleInputRows(key, iter([pdf]), timerValues)


class TagLookupProcessor(StatefulProcessor):
    """Per-sender lookup table in map state; adds ``lookup`` to probe messages.

    Input columns (computed natively before the processor): the order
    columns, ``is_update`` and ``is_probe`` flags, ``sets_lookup`` (an update
    that carries the lookup tag), ``lookup_value`` (its value, possibly null),
    and ``tags``/``vals`` arrays with the message's entries.

    The map ``lut`` (tag -> value) is seeded with the default entry when a key
    first appears.  An update merges all its entries (last write wins, null
    stored as null, nothing deleted).  A probe reads the lookup tag as the
    table stands after all earlier messages of the key.
    """

    def __init__(self, order: Sequence[str], lookup_tag: str = "141", seed: str = "red alert") -> None:
        self.order, self.lookup_tag, self.seed = list(order), lookup_tag, seed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lut = handle.getMapState("lut", "tag string", "value string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _collect(rows, self.order)
        if pdf.empty:
            return
        if self.lut.exists():
            stored = self.lut.getValue((self.lookup_tag,))
            current = stored[0] if stored is not None else None
        else:
            self.lut.updateValue((self.lookup_tag,), (self.seed,))
            current = self.seed

        sets = pdf["sets_lookup"].fillna(False).to_numpy(dtype=bool)
        positions = np.where(sets, np.arange(len(pdf)), -1)
        last_set = np.maximum.accumulate(positions)
        values = pdf["lookup_value"].to_numpy(dtype=object)
        looked = np.where(last_set >= 0, values[np.maximum(last_set, 0)], current)
        probe = pdf["is_probe"].fillna(False).to_numpy(dtype=bool)
        pdf["lookup"] = np.where(probe, looked, None)

        merged: dict[str, object] = {}
        for tags, vals in pdf.loc[pdf["is_update"].fillna(False).astype(bool), ["tags", "vals"]].itertuples(index=False):
            for t, v in zip(tags, vals):
                merged[t] = v
        for t, v in merged.items():
            self.lut.updateValue((t,), (v,))
        yield pdf.drop(columns=["tags", "vals"])

    def close(self) -> None:
        pass
