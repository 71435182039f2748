"""Streams equal their batch jobs, across micro-batch splits and restarts."""

import uuid

import pytest

from orderly import schemas
from orderly.operators import sensors as ops
from orderly.operators.custom import flat_map, keyed_process
from orderly.operators.totals import running_sum
from orderly.plans import custom, streams
from orderly.session import checkpoint_root
from orderly.sources.replay import keyed_slices, slices
from orderly.streaming.runner import replay


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run_root(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("parts,slice_rows,files", [(1, 10**9, 3), (1, 1000, 2)])
def test_sensor_alerts_stream_equals_batch_for_any_split(spark, sf0001, parts, slice_rows, files):
    table = spark.read.schema(schemas.SENSOR_READINGS).parquet(f"{sf0001}/sensor_readings.parquet")
    run = run_root(spark, "alerts")

    def job(stream):
        return ops.jump_alerts(stream).writeStream.format("parquet").option("path", f"{run}/out")

    replay(spark, table.repartition(files), "seq", schemas.SENSOR_READINGS, run, job, parts, slice_rows=slice_rows)
    staged = spark.read.parquet(f"{run}/input/*")
    assert len(staged.inputFiles()) == files * max(parts, -(-table.count() // slice_rows))
    got = spark.read.parquet(f"{run}/out").select(*schemas.SENSOR_EVENTS.fieldNames())
    assert same(got, ops.jump_alerts(table).select(*schemas.SENSOR_EVENTS.fieldNames()))


def test_running_total_stream_survives_restart(spark, sf0001):
    table = spark.read.schema(schemas.KEYED_COUNTS).parquet(f"{sf0001}/keyed_counts.parquet")
    run = run_root(spark, "totals")

    def job(stream):
        return running_sum(stream, ["key"]).select("seq", "key", "total").writeStream.format("parquet").option(
            "path", f"{run}/out"
        )

    replay(spark, table, "seq", schemas.KEYED_COUNTS, run, job, parts=3)
    got = spark.read.schema("seq bigint, key string, total bigint").parquet(f"{run}/out")
    assert same(got, running_sum(table, ["key"]).select("seq", "key", "total"))


def test_keyed_function_stream_equals_batch(spark, sf0001):
    table = spark.read.schema(schemas.SENSOR_READINGS).parquet(f"{sf0001}/sensor_readings.parquet")
    run = run_root(spark, "keyed-fn")

    def job(stream):
        events = keyed_process(stream, ["id"], ["seq"], custom.RisingRuns(), custom.RUN_SCHEMA)
        return events.writeStream.format("parquet").option("path", f"{run}/out")

    replay(spark, table, "seq", schemas.SENSOR_READINGS, run, job)
    batch = keyed_process(table, ["id"], ["seq"], custom.RisingRuns(), custom.RUN_SCHEMA)
    assert same(spark.read.parquet(f"{run}/out"), batch)


def test_large_integers_beside_nulls_stay_exact_in_streams(spark):
    n = 9007199254740993
    table = spark.createDataFrame([(1, "k", n, n), (2, "k", None, None), (3, "k", 2, n)], "seq long, key string, n long, other long")

    def totals(stream):
        return running_sum(stream, ["key"]).select("seq", "total", "other")

    def passed_on(stream):
        return flat_map(stream, lambda r, ctx: [r], table.schema, keys=["key"], order=["seq"])

    expected = {totals: {(1, n, n), (2, n, None), (3, n + 2, n)}, passed_on: set(map(tuple, table.collect()))}
    for shape, rows in expected.items():
        run = run_root(spark, "integers")
        replay(spark, table, "seq", table.schema, run, lambda s: shape(s).writeStream.option("path", f"{run}/out"), parts=1)
        assert set(map(tuple, spark.read.parquet(f"{run}/out").collect())) == rows


def test_text_is_cut_in_its_order(spark):
    names = [f"file-{i:03d}" for i in range(100)]
    parts = slices(spark.createDataFrame([(n,) for n in names] + [(None,)], "name string").repartition(5), "name", 4)
    found = [sorted((r.name or "" for r in part.collect())) for part in parts]
    assert sum(found, []) == ["", *names] and max(map(len, found)) < 40


def test_printed_totals(spark, tmp_path):
    rows = [(1, "same_key", 0), (2, "same_key", 1), (3, None, None), (4, "same_key", 2), (5, "it's", 7), (6, None, 1)]
    spark.createDataFrame(rows, schemas.KEYED_COUNTS).write.parquet(f"{tmp_path}/keyed_counts.parquet")
    lines = sorted(r.line for r in streams.running_total_print(spark, str(tmp_path)).collect())
    assert lines == sorted(["('same_key', 0)", "('same_key', 1)", "('same_key', 3)", "(None, None)", "('it's', 7)", "(None, 1)"])


def test_file_stream_records_every_problem_once(spark, tmp_path):
    # Made-up uploads for the test.
    files = [
        ("a", '[{"id": "1", "kind": "t", "value": 1, "timestamp": 5}, 7]'), ("b", "[] []"), ("c", "[]"),
        ("d", '[{"id": 1, "kind": "t", "value": "n/a", "timestamp": 1.5}]'), ("e", '{"id": "1"}'),
    ]
    spark.createDataFrame([(n, None, b) for n, b in files], schemas.READING_FILES).write.parquet(f"{tmp_path}/reading_files.parquet")
    got = {tuple(r) for r in streams.file_stream_quarantine(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", 1, "missing_key", None), ("b", None, "unparsable", "[] []"), ("e", None, "unparsable", '{"id": "1"}'),
        ("d", 0, "missing_key", None), ("d", 0, "bad_value", None), ("d", 0, "bad_timestamp", None),
    }


def test_no_slice_has_too_many_rows_of_one_key(spark):
    # A key that is busy only for a while, among others that are never busy.
    rows = spark.range(4000).selectExpr("id AS seq", "IF(id BETWEEN 1000 AND 1999 OR id % 50 = 0, 'busy', string(id % 97)) AS key")
    found = list(keyed_slices(rows, "seq", 2, 10**9, ["key"], 300))
    assert max(p.groupBy("key").count().agg({"count": "max"}).first()[0] for p in found) <= 300
    ends = [p.selectExpr("min(seq)", "max(seq)").first() for p in found]
    assert ends[0][0] == 0 and ends[-1][1] == 3999 and all(a[1] + 1 == b[0] for a, b in zip(ends, ends[1:], strict=False))
    same = spark.range(400).selectExpr("1L AS seq", "'a' AS key")
    assert [p.count() for p in keyed_slices(same, "seq", 1, 10**9, ["key"], 300) if p.count()] == [400]
