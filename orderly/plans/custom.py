"""Jobs written as callers' record functions instead of column expressions."""

from __future__ import annotations

import math
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderly.operators.custom import KeyContext, KeyedFunction, Record, flat_map, keyed_process, record_map
from orderly.sources.tables import sensor_readings

RUN_SCHEMA = "seq bigint, id string, kind string, value double, rising bigint"
READING_FIELDS = ("id", "kind", "value", "timestamp")


class RisingRuns(KeyedFunction):
    """How many readings in a row have risen, per kind of one sensor.

    The first reading of a kind, and any that doesn't exceed the one before, starts at 0.
    Readings without a value are left out.
    """

    map_states = {"latest": "double", "length": "bigint"}

    def process(self, record: Record, ctx: KeyContext) -> Iterable[Record]:
        kind, value = record["kind"], record["value"]
        if value is not None:
            latest, length = ctx.map_state("latest"), ctx.map_state("length")
            rises = latest.contains(kind) and value > latest.get(kind)
            length.put(kind, length.get(kind) + 1 if rises else 0)
            latest.put(kind, value)
            yield {"seq": record["seq"], "id": record["id"], "kind": kind, "value": value, "rising": length.get(kind)}


def custom_keyed_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading, how long its sensor's values have been rising, for spotting drifts before they become alerts."""
    return keyed_process(sensor_readings(spark, tables_dir), ["id"], ["seq"], RisingRuns(), RUN_SCHEMA)


def python_text(v: object) -> str:
    """A value as Python writes it with ``str``."""
    return str(v)


def reading_line(r: Record) -> Record:
    """One reading as ``name=value`` pairs in Python's own text form; missing fields left out."""
    pairs = [f"{k}={python_text(r[k])}" for k in READING_FIELDS if r[k] is not None]
    return {"seq": r["seq"], "line": "|".join(pairs)}


def custom_record_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading formatted by a caller's one-in, one-out function with a declared output type."""
    return record_map(sensor_readings(spark, tables_dir), reading_line, "seq bigint, line string")


def reading_fields(r: Record) -> Iterable[Record]:
    """One output record per present field of a reading, with its position and Python text."""
    for i, k in enumerate(READING_FIELDS):
        v = r[k]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            continue
        yield {"seq": r["seq"], "position": i, "field": k, "text": python_text(v)}


def custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading split by a caller's one-in, many-out function into one record per present field."""
    out = flat_map(sensor_readings(spark, tables_dir), reading_fields, "seq bigint, position int, field string, text string")
    return out.select("seq", "position", "field", "text")
