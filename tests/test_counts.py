"""Running totals: a small known example, null handling, laws, and the hot-key split."""

import random

from pyspark.sql import functions as F

from orderly.operators.keyed_scan import SkewPlan
from orderly.operators.totals import final_totals, running_sum
from orderly.schemas import KEYED_COUNTS


def test_example_totals(spark):
    df = spark.createDataFrame([(i, "same_key", i) for i in range(7)], KEYED_COUNTS)
    got = [r.total for r in running_sum(df, ["key"]).orderBy("seq").collect()]
    assert got == [0, 1, 3, 6, 10, 15, 21]


def test_null_values_carry_the_total_and_null_key_is_a_key(spark):
    rows = [(1, "a", None), (2, "a", 5), (3, "a", None), (4, None, 2), (5, None, -7), (6, "a ", 1)]
    got = {r.seq: r.total for r in running_sum(spark.createDataFrame(rows, KEYED_COUNTS), ["key"]).collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 2, 5: -5, 6: 1}


def test_hot_key_split_matches_sequential_sum(spark):
    rnd = random.Random(7)
    rows = [(s, rnd.choice(["hot"] * 8 + ["x", None]), rnd.choice([None, rnd.randint(-5, 200), 10**11]))
            for s in rnd.sample(range(100_000), 1500)]
    df = spark.createDataFrame(rows, KEYED_COUNTS)
    totals, expected = {}, {}
    for seq, key, n in sorted(rows):
        if n is not None:
            totals[key] = totals.get(key, 0) + n
        expected[seq] = totals.get(key)
    split = running_sum(df, ["key"], skew=SkewPlan(hot_rows=100, piece_rows=64))
    assert {r.seq: r.total for r in split.collect()} == expected


def test_final_totals_equal_last_running_total(spark, sf001):
    df = spark.read.schema(KEYED_COUNTS).parquet(f"{sf001}/keyed_counts.parquet")
    ends = final_totals(df, ["key"]).select("key", F.col("total").alias("final"), "last_seq")
    running = running_sum(df, ["key"]).select(F.col("seq").alias("last_seq"), F.col("total").alias("running"))
    joined = ends.join(running, "last_seq")
    assert joined.count() == ends.count()
    assert joined.filter(~F.col("final").eqNullSafe(F.col("running"))).count() == 0


def test_total_changes_by_the_row_value(spark, sf001):
    from pyspark.sql import Window

    df = spark.read.schema(KEYED_COUNTS).parquet(f"{sf001}/keyed_counts.parquet")
    out = running_sum(df, ["key"]).withColumn(
        "before", F.lag("total").over(Window.partitionBy("key").orderBy("seq"))
    )
    step = F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("before"), F.lit(0))
    assert out.filter(step != F.coalesce(F.col("n"), F.lit(0))).count() == 0
