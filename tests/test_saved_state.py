"""Totals that a changed job takes over from the checkpoint of the one before."""

import pytest
from pyspark.sql import functions as F

from orderly import schemas
from orderly.operators.totals import running_sum
from orderly.session import new_run_dir
from orderly.streaming.keyed import stream_total_and_largest
from orderly.streaming.runner import replay
from orderly.streaming.saved import saved_totals

BIG = 2**60 + 1


def test_totals_go_on_and_unknown_state_is_refused(spark):
    run = new_run_dir(spark, "saved-state")

    def table(*rows):
        return spark.createDataFrame(rows, schemas.KEYED_COUNTS)

    def sink(df, name):
        return df.writeStream.format("parquet").option("path", f"{run}/{name}/output")

    def old(stream):
        return sink(running_sum(stream, ["key"]), "old")

    def new(stream):
        saved = saved_totals(spark, f"{run}/old/checkpoint")
        return sink(stream_total_and_largest(stream, ["key"], [F.col("seq")], saved, buckets=3), "new")

    replay(spark, table((1, "a", BIG), (2, None, 5), (3, "idle", 7), (4, "b", None)), "seq", schemas.KEYED_COUNTS, f"{run}/old", old, 1, partitions=3)
    later = table((5, "a", None), (6, "a", -3), (7, None, 1), (8, "b", None), (9, "a", -4), (10, "c", BIG))
    replay(spark, later, "seq", schemas.KEYED_COUNTS, f"{run}/new", new, 2, partitions=2)
    found = {r.seq: (r.total, r.largest) for r in spark.read.parquet(f"{run}/new/output").collect()}
    assert found == {5: (BIG, None), 6: (BIG - 3, -3), 7: (6, 1), 8: (None, None), 9: (BIG - 7, -3), 10: (BIG, BIG)}

    with pytest.raises(ValueError, match="greatest"):
        saved_totals(spark, f"{run}/new/checkpoint")
    kept = saved_totals(spark, f"{run}/new/checkpoint", allow_dropped=True).collect()
    assert {r.state_key: r.total for r in kept} == {'["a"]': BIG - 7, "[null]": 6, '["idle"]': 7, '["c"]': BIG}
