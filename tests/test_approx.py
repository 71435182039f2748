"""Sketch-based answers stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from orderly import schemas
from orderly.plans import sensors


def test_distinct_sensors_within_five_percent(spark, sf001):
    df = spark.read.schema(schemas.SENSOR_READINGS).parquet(f"{sf001}/sensor_readings.parquet")
    exact = {r.kind: r.n for r in df.filter(F.col("kind").isNotNull()).groupBy("kind").agg(F.countDistinct("id").alias("n")).collect()}
    got = {r.kind: r.sensors for r in sensors.approx_distinct_sensors_per_kind(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0 if n < 100 else 0.05 * n)


def test_quantiles_within_one_percent_rank(spark, sf001):
    df = spark.read.schema(schemas.SENSOR_READINGS).parquet(f"{sf001}/sensor_readings.parquet").filter(
        F.col("kind").isNotNull() & F.col("value").isNotNull()
    )
    values = {}
    for r in df.select("kind", "value").collect():
        values.setdefault(r.kind, []).append(r.value)
    for r in sensors.approx_value_quantiles(spark, sf001).collect():
        xs = sorted(values[r.kind])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1
