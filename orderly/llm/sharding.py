"""Shards of near-equal size from fixed virtual slots.

A record's hash puts it into one of some thousand slots, whatever the number of shards.  A
small table maps slots to shards.  When shards have grown apart, or their number changes,
only this table is edited: a new version moves as few slots as it can, and all records of
the other slots stay where they are.

Rows with equal keys share a slot.  If one holds too much, the map divides it into pieces
that go to different shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.session import new_run_dir

#: Virtual slots.  Fixed for the life of a map.
SLOTS = 4096

#: A slot is divided if it has more than this share of a shard's bytes, or more rows than this.
PIECE_SHARE, PIECE_ROWS = 0.125, 1_000_000


def slot_sizes(records: DataFrame, shards: int) -> DataFrame:
    """Pieces, rows and bytes per slot: ``slot, pieces, rows, bytes``.  ``records`` has columns ``slot`` and ``size``."""
    sizes = records.groupBy("slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    total = sizes.agg(F.sum("bytes").alias("total"))
    limit = F.greatest(F.col("total") * PIECE_SHARE / shards, F.lit(1))
    pieces = F.least("rows", F.greatest(F.ceil(F.col("bytes") / limit), F.ceil(F.col("rows") / PIECE_ROWS)))
    return sizes.crossJoin(F.broadcast(total)).select("slot", pieces.cast("int").alias("pieces"), "rows", "bytes")


def piece_sizes(records: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records with the piece that each is in, and the rows and bytes of every piece.

    There are at most ``SLOTS`` sizes, so they are sent to every task.
    """
    divided = records.join(F.broadcast(sizes.select("slot", "pieces")), "slot")
    placed = divided.withColumn("piece", F.pmod(F.xxhash64("place"), "pieces").cast("int")).drop("pieces")
    return placed, placed.groupBy("slot", "piece").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def even_map(pieces: DataFrame, shards: int) -> DataFrame:
    """A first map, made without a look at sizes: ``slot, piece, shard``."""
    return pieces.select("slot", "piece", F.pmod(F.col("slot") + F.col("piece"), F.lit(shards)).cast("int").alias("shard"))


def rebalance(pieces: DataFrame, current: DataFrame, shards: int) -> DataFrame:
    """Edit a map so that all shards get about the same bytes: ``slot, piece, shard, bytes, moved``.

    Each shard keeps its largest pieces up to its fair share of bytes.  What is left over, and
    pieces that are new or lie in a shard that is gone, go one by one, largest first, to the shard that holds least.
    """
    known = pieces.join(current.where(F.col("shard") < shards).select("slot", "piece", "shard"), ["slot", "piece"], "left")
    fair = F.expr("sum(bytes) OVER ()") / shards
    before = F.expr("sum(bytes) OVER (PARTITION BY shard ORDER BY bytes DESC, slot, piece)")
    marked = known.withColumn("fair", fair).withColumn("stays", F.col("shard").isNotNull() & (before <= F.col("fair")))
    item = F.struct((-F.col("bytes")).alias("order"), "slot", "piece", "bytes", "shard")
    lists = marked.agg(
        F.sort_array(F.collect_list(F.when(F.col("stays"), item))).alias("stay"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), item))).alias("move"),
    )
    # One row holds the map: its shards' loads are an array that each moved piece updates.
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.aggregate(F.filter("stay", lambda x: x["shard"] == s), F.lit(0).cast("long"), lambda a, x: a + x["bytes"]).alias("load"), s.alias("shard")),
    )

    def give(state: Column, piece: Column) -> Column:
        least = F.array_min(state["loads"])
        grown = F.struct((least["load"] + piece["bytes"]).alias("load"), least["shard"].alias("shard"))
        return F.struct(
            F.transform(state["loads"], lambda x: F.when(x["shard"] == least["shard"], grown).otherwise(x)).alias("loads"),
            F.concat(state["given"], F.array(least["shard"])).alias("given"),
        )

    given = F.aggregate("move", F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("given")), give)["given"]
    moved = F.zip_with("move", given, lambda x, s: F.struct(x["slot"], x["piece"], s.alias("shard"), x["bytes"], F.lit(True).alias("moved")))
    stayed = F.transform("stay", lambda x: F.struct(x["slot"], x["piece"], x["shard"], x["bytes"], F.lit(False).alias("moved")))
    return lists.select(F.inline(F.concat(stayed, moved)))


def save_map(slots: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a version of the map.  Versions are never changed, so readers of an older one are not disturbed."""
    slots.write.parquet(f"{folder}/version={version}")
    return read_map(slots.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def positions(records: DataFrame, slots: DataFrame) -> DataFrame:
    """The shard of every record and its position there, counted from 0 without gaps.

    A shard's pieces lie one after another, so each is numbered by a task of its own.
    """
    start = F.expr("sum(rows) OVER (PARTITION BY shard ORDER BY slot, piece) - rows")
    starts = slots.select("slot", "piece", "shard", start.alias("start"))
    within = F.expr("row_number() OVER (PARTITION BY slot, piece ORDER BY place) - 1")
    return records.withColumn("within", within).join(F.broadcast(starts), ["slot", "piece"]).withColumn("position", F.col("start") + F.col("within"))


def shard(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put all records into shards of near-equal bytes: ``id, size, text_crc32, slot, piece, shard, position, version``.

    A record's size is that of its text in UTF-8 and 16 bytes for the rest.  Null texts count as empty.  Records with
    null or equal ids share a slot and are divided if they are many; repeated rows are records of their own.  An empty
    table gives no rows.  Other columns are ignored.

    The map's first version knows no sizes, and the second is edited from it.  Both are in the
    shared work folder.  Only the figures of each record are written and shuffled, never its text.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text), F.lit(""))
    slot = F.pmod(F.xxhash64(F.col(id).cast("string"), F.isnull(id)), F.lit(SLOTS)).cast("int")
    columns = [F.col(id).alias("id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]
    docs.select(*columns, slot.alias("slot"), F.monotonically_increasing_id().alias("place")).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    placed, pieces = piece_sizes(records, slot_sizes(records, shards))
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    first = save_map(even_map(pieces, shards), f"{folder}/map", 1)
    second = save_map(rebalance(pieces, first, shards), f"{folder}/map", 2)
    found = positions(placed, second.join(pieces.drop("bytes"), ["slot", "piece"]))
    return found.select(F.col("id").alias(id), "size", "text_crc32", "slot", "piece", "shard", "position", F.lit(2).alias("version"))
