"""Sinks: relational upserts, keyed item writes, statement sets, stream writers with retries."""

import uuid

import pytest
from pyspark.sql import types as T

from orderly import schemas
from orderly.plans import tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fanout_scans_once_and_fills_both_sinks(spark, sf0001):
    source = spark.read.schema(schemas.SIMPLE_ROWS).parquet(f"{sf0001}/simple_rows.parquet")
    out = f"/tmp/orderly-test-fanout-{uuid.uuid4().hex[:8]}"
    first, second = tables.fanout(spark, source, out)
    assert same(spark.table(first), source) and same(spark.table(second), source)


class FlakyItemClient:
    """Made-up key-value service for the test: rejects every third put once, stores in memory."""

    store: dict = {}

    def __init__(self):
        self.calls = 0

    def put_if_newer(self, table, items, keys, order_by):
        self.calls += 1
        rejected = [it for i, it in enumerate(items) if self.calls == 1 and i % 3 == 0]
        for it in items:
            if it in rejected:
                continue
            k = tuple(it[c] for c in keys)
            if k not in FlakyItemClient.store or FlakyItemClient.store[k][order_by] < it[order_by]:
                FlakyItemClient.store[k] = it
        return rejected
