import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderly.llm import sharding


def loads(rows):
    out = Counter()
    for r in rows:
        out[r.shard] += r.size
    return out


def check_positions(rows):
    for s in {r.shard for r in rows}:
        found = sorted(r.position for r in rows if r.shard == s)
        assert found == list(range(len(found)))


def test_shards_have_near_equal_bytes_and_positions_without_gaps(make_docs):
    rows = [(i, "é" * (i * 7919 % 900)) for i in range(3000)]
    found = sharding.shard(make_docs(rows), 7).collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(rows)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode())) for r in found)
    sizes = loads(found)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) < 1000
    check_positions(found)


@pytest.mark.parametrize("id", [None, 5])
def test_a_third_of_all_rows_under_one_id(make_docs, id):
    rows = [(i + 10, "word " * 9) for i in range(2000)] + [(id, "word " * 9)] * 1000
    found = sharding.shard(make_docs(rows), 10).collect()
    sizes = loads(found)
    assert len(found) == 3000 and max(sizes.values()) < 1.1 * min(sizes.values())
    check_positions(found)


def test_null_and_empty_texts_and_an_empty_table(make_docs):
    docs = make_docs([(1, None), (2, ""), (2, ""), (None, "a")]).withColumnRenamed("source", "slot").withColumnRenamed("lang", "size")
    found = sharding.shard(docs, 3).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == [(0, 17, zlib.crc32(b"a")), (1, 16, 0), (2, 16, 0), (2, 16, 0)]
    assert sharding.shard(docs.limit(0), 3).count() == 0


def test_editing_a_map_moves_only_what_is_needed(spark):
    pieces = spark.range(400).select(F.col("id").cast("int").alias("slot"), F.lit(0).alias("piece"), F.lit(1).cast("long").alias("rows"), (100 + F.col("id") % 7).alias("bytes"))
    first = sharding.rebalance(pieces, sharding.even_map(pieces, 8), 8).cache()
    again = sharding.rebalance(pieces, first, 8)
    assert again.where("moved").count() <= 8  # what a shard has beyond its fair share
    more = {(r.slot, r.piece): r for r in sharding.rebalance(pieces, first, 10).collect()}
    moved = [r for r in first.collect() if more[r.slot, r.piece].shard != r.shard]
    assert len(moved) < 400 * 2 / 10 + 20  # two new shards of ten take a fifth
    fewer = sharding.rebalance(pieces, first, 7).collect()
    sizes = Counter()
    for r in fewer:
        sizes[r.shard] += r.bytes
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 107


def test_versions_of_a_map_stay_readable(spark):
    folder = sharding.new_run_dir(spark, "test-map")
    pieces = spark.sql("SELECT 3 AS slot, 0 AS piece, 1L AS rows, 5L AS bytes")
    sharding.save_map(sharding.even_map(pieces, 2), folder, 1)
    sharding.save_map(pieces.selectExpr("slot", "piece", "0 AS shard"), folder, 2)
    assert [sharding.read_map(spark, folder, v).first().shard for v in (1, 2)] == [1, 0]
