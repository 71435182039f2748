"""Callers' record functions against the native plans they mirror."""

from pyspark.sql import functions as F

from orderly import schemas
from orderly.operators.custom import flat_map, keyed_process, record_map
from orderly.plans import custom, sensors


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_runs_of_rising_values(spark, odd):
    df = spark.read.schema(schemas.SENSOR_READINGS).parquet(f"{odd}/sensor_readings.parquet")
    rows = sorted((r for r in df.collect() if r.value is not None), key=lambda r: r.seq)
    series, expected = {}, []
    for r in rows:
        series.setdefault((r.id, r.kind), []).append(r)
    for own in series.values():
        for n, r in enumerate(own):
            start = next((k for k in range(n, 0, -1) if own[k].value <= own[k - 1].value), 0)
            expected.append((r.seq, r.id, r.kind, r.value, n - start))
    found = keyed_process(df, ["id"], ["seq"], custom.RisingRuns(), custom.RUN_SCHEMA).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_large_integers_beside_nulls_stay_exact(spark):
    n = 9007199254740993
    df = spark.createDataFrame([(1, n), (1, None)], "k bigint, n bigint")
    same_record = {"a": record_map(df, dict, df.schema), "b": flat_map(df, lambda r: [r], df.schema)}
    same_record["c"] = flat_map(df, lambda r, ctx: [r], df.schema, keys=["k"], order=["n"])
    for out in same_record.values():
        assert {r.n for r in out.collect()} == {n, None}


def test_record_map_formats_like_native_lines_on_these_values(spark, sf001):
    assert same(custom.custom_record_map(spark, sf001), sensors.reading_lines(spark, sf001))


def test_flat_map_emits_one_row_per_present_field(spark, odd):
    df = spark.read.schema(schemas.SENSOR_READINGS).parquet(f"{odd}/sensor_readings.parquet")
    present = sum(df.select(F.count(c)).first()[0] for c in ("id", "kind", "value", "timestamp"))
    out = flat_map(df, custom.reading_fields, "seq bigint, position int, field string, text string")
    assert out.count() == present


def test_flat_map_with_keyed_state_counts_per_key(spark):
    rows = [(0, "a", "t", 1.0, 1), (1, "a", "t", 2.0, 2), (2, "b", "t", 3.0, 3), (3, "a", "u", 4.0, 4)]
    df = spark.createDataFrame(rows, schemas.SENSOR_READINGS)

    def number_readings(r, ctx):
        seen = ctx.map_state("seen")
        n = (seen.get(r["kind"]) or 0) + 1
        seen.put(r["kind"], n)
        yield {"seq": r["seq"], "nth": n}

    out = flat_map(df, number_readings, "seq bigint, nth bigint", keys=["id"], order=["seq"], map_states={"seen": "bigint"})
    assert {r.seq: r.nth for r in out.collect()} == {0: 1, 1: 2, 2: 1, 3: 1}
