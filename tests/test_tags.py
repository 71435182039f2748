"""Per-sender lookups, routing, formatting and filtering of tag/value messages."""

from pyspark.sql import functions as F

from orderly.functions.text import map_line
from orderly.schemas import TAG_MESSAGES


def test_lines_keep_order_skip_nulls_and_do_not_escape(spark):
    df = spark.createDataFrame([(0, {}), (1, {"b": "x=y|z", "a": None, "c": "ü"})], TAG_MESSAGES)
    assert [r.line for r in df.select(map_line(F.col("msg")).alias("line")).orderBy(F.length("line")).collect()] == [
        "", "b=x=y|z|c=ü"
    ]
