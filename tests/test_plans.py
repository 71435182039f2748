"""Plan shape of the batch keyed jobs, and properties against sequential models."""

from hypothesis import given, settings
from hypothesis import strategies as st
from orderly.operators.keyed_scan import SkewPlan
from orderly.operators.totals import running_sum
from orderly.plans import counts, sensors
from orderly.schemas import KEYED_COUNTS, TAG_MESSAGES

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_results_aggregate_before_the_shuffle(spark, sf001):
    for df in (sensors.sensor_last_values(spark, sf001), counts.final_totals(spark, sf001)):
        plan = plan_of(df)
        assert "partial_" in plan and plan.count("Exchange hashpartitioning") == 1, plan


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "A", "a ", None]), st.one_of(st.none(), st.integers(-50, 10**11))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 5), hot=st.booleans())
def test_running_sum_matches_sequential_model(spark, rows, parts, hot):
    data = [(i * 3 + 1, k, n) for i, (k, n) in enumerate(rows)]
    df = spark.createDataFrame(data, KEYED_COUNTS).repartition(parts)
    totals, expected = {}, {}
    for seq, key, n in data:
        if n is not None:
            totals[key] = totals.get(key, 0) + n
        expected[seq] = totals.get(key)
    skew = SkewPlan(hot_rows=3, piece_rows=2) if hot else None
    got = {r.seq: r.total for r in running_sum(df, ["key"], skew=skew).collect()}
    assert got == expected


msg_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k", "j", None]),
        st.sampled_from(["X", "P", "x", "D", None]),
        st.one_of(st.none(), st.sampled_from(["a", "b", ""]), st.just("<null>")),
    ),
    min_size=1,
    max_size=40,
)
