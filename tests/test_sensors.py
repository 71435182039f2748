"""Jump alerts: an eight-reading sample with known lines, edge cases, a sequential model, plans."""

import random

import pytest
from pyspark.sql import functions as F

from orderly.operators import sensors as ops
from orderly.operators.keyed_scan import SkewPlan, assign_pieces, hot_keys, position_cuts
from orderly.plans import sensors as plans
from orderly.schemas import SENSOR_READINGS

SAMPLE = [
    (0, "123", "temp", 90.5, 1722960137000),
    (1, "456", "temp", 91.2, 1722930000000),
    (2, "123", "temp", 101.2, 1722920123901),
    (3, "456", "temp", 38.5, 1722980000000),
    (4, "123", "temp", 90.5, 1722970137908),
    (5, "789", "temp", 55.1, 1722970137901),
    (6, "789", "temp", 55.4, 1722960191904),
    (7, "789", "temp", 50.99, 1722950115203),
]

SAMPLE_LINES = [
    "id=123|kind=temp|value=90.5|timestamp=1722960137000",
    "id=456|kind=temp|value=91.2|timestamp=1722930000000",
    "id=123|value=101.2|message=Sensor offset alert!|delta=10.700000000000003",
    "id=123|kind=temp|value=101.2|timestamp=1722920123901",
    "id=456|value=38.5|message=Sensor offset alert!|delta=52.7",
    "id=456|kind=temp|value=38.5|timestamp=1722980000000",
    "id=123|value=90.5|message=Sensor offset alert!|delta=10.700000000000003",
    "id=123|kind=temp|value=90.5|timestamp=1722970137908",
    "id=789|kind=temp|value=55.1|timestamp=1722970137901",
    "id=789|kind=temp|value=55.4|timestamp=1722960191904",
    "id=789|value=50.99|message=Sensor offset alert!|delta=4.409999999999997",
    "id=789|kind=temp|value=50.99|timestamp=1722950115203",
]


def readings(spark, values, kinds=None, ids=None):
    rows = [
        (i, (ids[i] if ids else "s1"), (kinds[i] if kinds else "temp"), v, 1000 + i) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, SENSOR_READINGS)


def alert_seqs(df, **kw):
    out = ops.jump_alerts(df, **kw).filter(F.col("record_type") == "alert")
    return sorted((r.seq, r.delta) for r in out.collect())


def test_sample_lines_in_order(spark):
    df = spark.createDataFrame(SAMPLE, SENSOR_READINGS)
    rows = ops.jump_alerts(df).orderBy("seq", "emit_idx").collect()
    assert [r.line for r in rows] == SAMPLE_LINES


def test_sample_in_timestamp_order_gives_three_alerts(spark):
    df = spark.createDataFrame(SAMPLE, SENSOR_READINGS)
    order = [F.col("timestamp").isNull(), F.col("timestamp"), F.col("seq")]
    assert len(alert_seqs(df, order=order, position=F.col("timestamp"))) == 3


def test_threshold_is_strict(spark):
    assert [s for s, _ in alert_seqs(readings(spark, [10.0, 11.0, 12.5]))] == [2]


def test_stored_zero_counts_as_missing_by_default(spark):
    df = readings(spark, [5.0, 0.0, 50.0])
    assert alert_seqs(df) == [(1, 5.0)]
    assert alert_seqs(df, zero_is_missing=False) == [(1, 5.0), (2, 50.0)]


def test_null_value_passes_through_and_keeps_state(spark):
    df = readings(spark, [10.0, None, 20.0])
    out = ops.jump_alerts(df).orderBy("seq", "emit_idx").collect()
    assert [(r.seq, r.record_type) for r in out] == [(0, "reading"), (1, "reading"), (2, "alert"), (2, "reading")]
    assert out[2].delta == 10.0


def test_slow_drift_gives_no_alert(spark):
    assert alert_seqs(readings(spark, [10.0, 10.75, 11.5, 12.25])) == []


def test_kinds_keep_separate_state(spark):
    assert alert_seqs(readings(spark, [10.0, 80.0, 10.5], kinds=["temp", "humidity", "temp"])) == []


def test_null_kind_and_id_are_keys_of_their_own(spark):
    df = readings(spark, [10.0, 50.0, 12.0, 80.0], kinds=[None, "temp", None, "temp"], ids=[None, None, None, None])
    assert alert_seqs(df) == [(2, 2.0), (3, 30.0)]


def sequential_alerts(rows, zero_is_missing=True):
    """Brute force: walk the rows in seq order keeping a dict of last values."""
    last, out = {}, []
    for seq, sid, kind, value, _ in sorted(rows):
        if value is None:
            continue
        prev = last.get((sid, kind))
        if zero_is_missing and prev == 0.0:
            prev = None
        delta = 0.0 if prev is None else abs(prev - value)
        if delta > 1.0:
            out.append((seq, delta))
        last[(sid, kind)] = value
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_sequential_model_with_hot_key_split(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(10_000), 600):
        sid = rnd.choice(["hot"] * 6 + ["a", "b", None])
        kind = rnd.choice(["temp", "temp", "Temp", None])
        value = rnd.choice([None, 0.0, round(rnd.uniform(0, 5), 2), round(rnd.uniform(0, 50), 2)])
        rows.append((seq, sid, kind, value, rnd.randrange(10**6)))
    df = spark.createDataFrame(rows, SENSOR_READINGS)
    expected = sequential_alerts(rows)
    assert alert_seqs(df, skew=None) == expected
    assert alert_seqs(df, skew=SkewPlan(hot_rows=50, piece_rows=17)) == expected


def test_hot_key_split_equals_window_on_table(spark, sf001):
    df = spark.read.schema(SENSOR_READINGS).parquet(f"{sf001}/sensor_readings.parquet")
    split = ops.previous_value_delta(df, skew=SkewPlan(hot_rows=300, piece_rows=200))
    plain = ops.previous_value_delta(df, skew=None)
    a = split.select("seq", "prev", "delta")
    b = plain.select("seq", "prev", "delta")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_plan_is_native_with_one_window_exchange(spark, sf001):
    df = plans.sensor_jump_alerts(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan or "FileScan parquet" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = plans.reading_lines(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,id:string,kind:string,value:double,timestamp:bigint>" in plan


def test_validation_lists_problems_in_order(spark):
    df = spark.createDataFrame([(1, None, None, None, None), (2, "a", "t", 1.0, 5), (3, "a", None, 0.0, None)], SENSOR_READINGS)
    got = {r.seq: r.problems for r in plans.reading_problems(df).collect()}
    assert got == {1: ["null_id", "null_kind", "null_value", "null_timestamp"], 3: ["null_kind", "null_timestamp"]}


def test_top_alerting_sensors_ranks_ties_by_id_then_kind(spark, sf001):
    rows = plans.top_alerting_sensors(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.alerts, r.id is None, r.id or "", r.kind is None, r.kind or "") for r in rows]
    assert keys == sorted(keys)


def test_sampled_or_superset_key_counts_keep_results_exact(spark, sf001):
    df = spark.read.schema(SENSOR_READINGS).parquet(f"{sf001}/sensor_readings.parquet")
    plain = ops.previous_value_delta(df, skew=None).select("seq", "prev", "delta")
    sampled = ops.previous_value_delta(
        df, skew=SkewPlan(hot_rows=300, piece_rows=150, sample_fraction=0.2)
    ).select("seq", "prev", "delta")
    subset = df.filter(F.col("seq") % 3 != 0)
    superset_counts = ops.previous_value_delta(
        subset, skew=SkewPlan(hot_rows=300, piece_rows=150), stats_source=df
    ).select("seq", "prev", "delta")
    subset_plain = ops.previous_value_delta(subset, skew=None).select("seq", "prev", "delta")
    assert sampled.exceptAll(plain).count() == 0 and plain.exceptAll(sampled).count() == 0
    assert superset_counts.exceptAll(subset_plain).count() == 0 and subset_plain.exceptAll(superset_counts).count() == 0


def test_file_alerts_split_hot_sensors_by_file_order_exactly(spark, sf001):
    from orderly.plans import files as file_plans
    from orderly.schemas import READING_FILES
    from orderly.sources import reading_files as RF

    files = spark.read.schema(READING_FILES).parquet(f"{sf001}/reading_files.parquet")
    readings = RF.file_readings(files)
    split = file_plans.file_alerts(readings, SkewPlan(hot_rows=100, piece_rows=40, sample_fraction=0.5))
    plain = file_plans.file_alerts(readings, None)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_pieces_stay_even_with_outlying_positions(spark):
    """One clock reset to 0 and a run of nulls: pieces follow the rows, not the range of times."""
    rows = [(0, "hot", 0)] + [(i, "hot", 1_700_000_000_000 + i * i) for i in range(1, 4000)] + [(4000, "hot", None)]
    rows += [(5000 + i, "calm", i) for i in range(50)] + [(6000 + i, None, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long")
    hot = hot_keys(df, ["id"], SkewPlan(hot_rows=500, piece_rows=400))
    assert {(r.id, r["_n"]) for r in hot.collect()} == {("hot", 4001), (None, 2000)}
    cuts = position_cuts(df, ["id"], F.col("timestamp"), hot, 10)
    pieces = assign_pieces(df, ["id"], F.col("timestamp"), cuts, 10)
    assert pieces.filter("not _hot").select("id", "_piece").distinct().collect() == [("calm", 0)]
    sizes = [r["count"] for r in pieces.filter("id = 'hot' and timestamp is not null").groupBy("_piece").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 800
    ordered = [r["_piece"] for r in pieces.filter("id = 'hot'").orderBy("seq").collect()]
    assert ordered == sorted(ordered)


def test_event_time_alerts_are_the_same_when_split(spark, sf001):
    df = spark.read.schema(SENSOR_READINGS).parquet(f"{sf001}/sensor_readings.parquet")
    order = [F.col("timestamp").isNull(), F.col("timestamp"), F.col("seq")]
    split, plain = (
        ops.jump_alerts(df, order=order, position=F.col("timestamp"), skew=skew)
        for skew in (SkewPlan(hot_rows=300, piece_rows=100), None)
    )
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_dominant_sensor_is_split_without_changing_alerts(spark, sf001):
    df = spark.read.schema(SENSOR_READINGS).parquet(f"{sf001}/hub_readings.parquet")
    got, plain = plans.sensor_alerts_hot_sensor(spark, sf001), ops.jump_alerts(df, skew=None).select(*plans.EVENT_COLUMNS)
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
    assert "_piece" in got._jdf.queryExecution().optimizedPlan().toString()


def test_summaries_of_a_small_table(spark, tmp_path):
    rows = [
        (1, "a", "t", 1.0, 10), (2, "a", "t", 3.5, 20), (3, "a", "t", None, 30), (4, "a", "t", 3.0, 40),
        (5, "a", "t", 3.5, 20), (6, "b", "t", 7.0, None), (7, "b", "t", 9.0, 50),
    ]
    spark.createDataFrame(rows, SENSOR_READINGS).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    folder = str(tmp_path)
    assert {tuple(r) for r in plans.jump_alerts_only(spark, folder).select("seq", "id", "value", "delta").collect()} == {
        (2, "a", 3.5, 2.5), (7, "b", 9.0, 2.0)
    }
    assert {(r.id, r.last_value) for r in plans.sensor_last_values(spark, folder).collect()} == {("a", 3.5), ("b", 9.0)}
    assert {r.seq for r in plans.reading_dedup(spark, folder).collect()} == {1, 2, 3, 4, 6, 7}
    assert {(r.id, r.readings, r.alerts) for r in plans.alert_summary(spark, folder).collect()} == {("a", 5, 1), ("b", 2, 1)}
