"""Stretches and versions against plain Python, with and without busy keys divided over tasks."""

from itertools import groupby

import pytest

from orderly import schemas
from orderly.operators.keyed_scan import SkewPlan
from orderly.operators.stretches import stretches, versions

SPLIT = SkewPlan(hot_rows=20, piece_rows=7)


@pytest.mark.parametrize("skew", [None, SPLIT])
def test_stretches_of_one_busy_sensor(spark, skew):
    values = [None if n % 11 == 0 else 0.0 if n % 13 == 0 else n // 40 * 5 + n % 3 * 0.5 for n in range(200)]
    rows = [(n, "a", v) for n, v in enumerate(values)] + [(900, None, 1.0), (901, None, 3.0), (902, "b", None)]
    expected, run = [], []
    for n, v in ((n, v) for n, v in enumerate(values) if v):
        if run and abs(v - run[-1][1]) > 1.0:
            expected.append(run)
            run = []
        run.append((n, v))
    expected.append(run)
    plain = {("a", r[0][0], r[-1][0], len(r), min(v for _, v in r), max(v for _, v in r), r[-1][1] - r[0][1]) for r in expected}
    plain |= {(None, 900, 900, 1, 1.0, 1.0, 0.0), (None, 901, 901, 1, 3.0, 3.0, 0.0)}
    found = stretches(spark.createDataFrame(rows, "seq long, id string, value double"), ["id"], skew=skew).collect()
    assert set(map(tuple, found)) == plain and len(found) == len(plain)


@pytest.mark.parametrize("skew", [None, SPLIT])
def test_versions_with_replays_and_nulls(spark, skew):
    writes = [(n, "a", None if n // 5 % 3 == 0 else f"s{n // 5 % 3}") for n in range(100)] + [(500, "a ", None)]
    df = spark.createDataFrame(writes + writes[::4], "seq long, id string, status string")
    starts = [next(g)[0] for _, g in groupby(writes[:100], key=lambda w: w[2])]
    expected = {("a", n, a, b) for n, (a, b) in enumerate(zip(starts, [*starts[1:], None]), 1)} | {("a ", 1, 500, None)}
    found = versions(df, ["id"], ["status"], skew=skew).select("id", "version", "from_seq", "to_seq").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_tables_without_rows(spark):
    readings = spark.createDataFrame([], schemas.SENSOR_READINGS)
    assert stretches(readings, ["id", "kind"]).count() == 0
    assert versions(readings, ["id"], ["value"]).count() == 0
