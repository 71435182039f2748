"""A prefix trie of conversations, for sharing the work on turns that many of them begin with.

The conversations lie in containers, one for each start that they share.  At first there is one
container for all.  An oversized container bursts: its conversations move on to containers for
the turn that follows what all of them share.  Containers are then dealt out to tasks, sorted, and
swept into nodes.  The few nodes above them are swept last, from one summary for each burst.

Equal conversations are merged first, so that a container holds different ones only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.session import new_run_dir, ship_package

#: A container bursts if it has more than this share of all different conversations, or more than ``MOST``, but never below ``FEWEST``.
SHARE, MOST, FEWEST = 0.002, 20_000, 100

#: It also bursts if its conversations have more turns than this.
MOST_TURNS = 200_000

TURNS = "array<struct<id: binary, size: long>>"
NODES = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends_sha256 string, under " + TURNS
NODE_COLUMNS = pa.schema(
    [
        ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
        ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends_sha256", pa.string()),
        ("under", pa.list_(pa.struct([("id", pa.binary()), ("size", pa.int64())]))),
    ]
)
NOTHING = hashlib.sha256().hexdigest()


class Node:
    """A start of conversations: its size is that of its last turn, and the sums are over all nodes from it on."""

    __slots__ = ("children", "depth", "ends", "leaves", "least", "members", "parent", "saved", "size")

    def __init__(self, depth: int, size: int, parent: Node | None):
        self.depth, self.size, self.parent = depth, size, parent
        self.least, self.members, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, NOTHING

    def add(self, least: int | None, members: int, leaves: int, saved: int) -> None:
        self.least = least if self.least is None else self.least if least is None else min(self.least, least)
        self.members += members
        self.leaves += leaves
        self.saved += saved


class Entry(NamedTuple):
    """A start of ``turns``, with what is known of the conversations that end there or go on from there."""

    turns: list[dict]
    least: int | None
    members: int
    children: int
    leaves: int
    saved: int
    ends: str | None


def sweep(entries: list[Entry], top: int) -> list[Node]:
    """The nodes from depth ``top`` on of entries that share the turns before it and are sorted by their turns."""
    found: list[Node] = []
    path: list[Node] = []
    before: list[dict] = []
    for entry in entries:
        same = next((i for i, (a, b) in enumerate(zip(before, entry.turns, strict=False)) if a["id"] != b["id"]), min(len(before), len(entry.turns)))
        del path[max(0, same - top + 1) :]
        for depth in range(top + len(path), len(entry.turns) + 1):
            path.append(Node(depth, entry.turns[depth - 1]["size"] if depth else 0, path[-1] if path else None))
            found.append(path[-1])
        node, before = path[-1], entry.turns
        node.add(entry.least, entry.members, entry.leaves, entry.saved)
        node.children += entry.children
        node.ends = entry.ends or node.ends
    for node in reversed(found):  # children before their parents
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.size
        if node.parent:
            node.parent.add(node.least, node.members, node.leaves, node.saved)
            node.parent.children += 1
    return found


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted containers.

    Columns are ``top``, the depth from which a container's nodes are wanted, ``above``, the smallest
    conversation of the node over it, and those of an entry.  A container's first node also gets ``under``, the turns before it.
    """
    rows = (r for batch in batches for r in batch.to_pylist())
    for (top, head), group in groupby(rows, key=lambda r: (r["top"], [t["id"] for t in r["turns"][: r["top"]]])):
        some = list(group)
        nodes = sweep([Entry(*(r[c] for c in Entry._fields)) for r in some], top)
        found = [(n.least, n.depth, n.parent.least if n.parent else None, n.members, n.children, n.leaves, n.saved, n.ends, None) for n in nodes]
        if top:
            found[0] = (*found[0][:2], some[0]["above"], *found[0][3:-1], some[0]["turns"][: len(head) - 1])
        for part in batched(found, 10_000):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*part, strict=True), NODE_COLUMNS.types, strict=True)], schema=NODE_COLUMNS)


def turn_lists(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each conversation's turns in order: ``id, turns``.

    A turn is known by a 128-bit hash of its role and text, and has the text's length.  Null roles and texts count as empty.
    Turns without a number come first, and those with equal numbers are ordered by role and hash.  Turns without
    a conversation id are one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    item = F.struct(F.col(turn).alias("turn"), role.alias("role"), name.alias("id"), F.length(text).cast("long").alias("size"))
    listed = turns.select(F.col(id).alias("id"), item.alias("item")).groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return listed.select("id", F.transform("items", lambda x: F.struct(x["id"], x["size"])).alias("turns"))


def end_hashes(ends: DataFrame) -> DataFrame:
    """Per ``path``, the hash of its ids in ascending order, joined by commas: ``path, ends``.

    The ids of one path may be a large part of all.  They are sorted and written in pieces by many tasks, and
    the last task runs over the pieces of a path one after another.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            found = [(path, [i for _, i in ids]) for path, ids in groupby(rows, key=lambda r: r[0])]
            columns = ([p for p, _ in found], [i[0] for _, i in found], [",".join(map(str, i)) for _, i in found])
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.string()), strict=True)], names=["path", "first", "piece"])

    def hashed(rows: Iterator[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
        for path, pieces in groupby(rows, key=lambda r: r[0]):
            state = hashlib.sha256(next(pieces)[1].encode())
            for _, piece in pieces:
                state.update(b"," + piece.encode())
            yield path, state.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p.as_py(), s.as_py()) for b in batches for p, s in zip(*b.columns, strict=True))
        for some in batched(hashed(rows), 10_000):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*some, strict=True), (pa.binary(), pa.string()), strict=True)], names=["path", "ends"])

    pieces = ends.where("id IS NOT NULL").repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    pieces = pieces.mapInArrow(write, "path binary, first long, piece string")
    ordered = pieces.repartition("path").sortWithinPartitions("path", "first").select("path", "piece")
    return ordered.mapInArrow(digest, "path binary, ends string")


def shared_turns(low: str, high: str) -> Column:
    """How many turns the least and the greatest of some conversations begin with alike; all others between them do so too."""
    alike = F.zip_with(low, high, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.concat(alike, F.array(F.lit(False))), False) - 1).cast("int")


def burst(conversations: DataFrame, folder: str) -> DataFrame:
    """Put different conversations into containers: adds ``top``, the number of turns that a container shares, and ``above``.

    A conversation that ends above all containers has fewer turns than ``top``.  Every
    round bursts less than ``1 / SHARE + conversations / MOST + turns / MOST_TURNS`` containers, and each of them into two at least.
    """
    spark = conversations.sparkSession
    limit = max(FEWEST, min(MOST, SHARE * conversations.count()))
    held, number = conversations.withColumn("top", F.lit(0)).withColumn("above", F.lit(None).cast("long")), 0
    head = F.slice("turns", F.lit(1), F.col("top"))
    while True:
        inside = held.where(F.size("turns") >= F.col("top"))
        sizes = inside.groupBy(head.alias("head")).agg(
            F.count("*").alias("n"), F.sum(F.size("turns") - F.col("top")).alias("n_turns"),
            F.min("turns").alias("low"), F.max("turns").alias("high"), F.min("least").alias("smallest"),
        )
        full = sizes.where((F.col("n") > limit) | ((F.col("n") > 1) & (F.col("n_turns") > MOST_TURNS)))
        full.select("head", shared_turns("low", "high").alias("shared"), "smallest").write.parquet(f"{folder}/burst-{number}")
        full = spark.read.parquet(f"{folder}/burst-{number}")
        if full.isEmpty():
            return held
        moved = held.join(full, (head == F.col("head")) & (F.size("turns") >= F.col("top")), "left")
        new_top = F.coalesce(F.col("shared") + 1, "top").alias("top")
        above = F.when(F.col("shared").isNull(), F.col("above")).otherwise(F.col("smallest")).alias("above")
        held, number = moved.select(*conversations.columns, new_top, above), number + 1


def trie(conversations: DataFrame) -> DataFrame:
    """All starts of conversations: one row per node of their prefix trie.

    ``conversations`` has columns ``id`` and ``turns``, as ``turn_lists`` gives them; ``turns`` may be empty.  Returns ``conv_id`` (the
    smallest conversation that begins so), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved`` (characters that needn't be processed again, from this node on) and ``ends_sha256`` (hash of the conversations
    that end here).

    A conversation without an id is counted, but not named; equal ids are listed as often as they occur.  No conversations give no nodes.
    """
    spark, folder = conversations.sparkSession, new_run_dir(conversations.sparkSession, "conversation-trie")
    ship_package(spark)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    path = F.unhex(F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")))
    named = written(conversations.select("id", "turns", path.alias("path")), "conversations")
    merged = named.groupBy("path").agg(F.first("turns").alias("turns"), F.min("id").alias("least"), F.count("*").alias("members"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    merged = merged.join(end_hashes(named.select("path", "id")), "path", "left").select("turns", "least", "members", *zero, "ends")
    held = burst(written(merged, "different"), folder)
    columns = ["top", "above", *Entry._fields]

    inside = held.where(F.size("turns") >= F.col("top")).repartition(F.slice("turns", F.lit(1), F.col("top")))
    nodes = written(inside.sortWithinPartitions("turns").select(columns).mapInArrow(sweep_containers, NODES), "nodes")

    below = nodes.where("under IS NOT NULL").groupBy(F.col("under").alias("turns")).agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("members"), F.count("*").alias("children"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"),
    )
    ended = held.where(F.size("turns") < F.col("top")).select(*Entry._fields)
    summaries = below.withColumn("ends", F.lit(None).cast("string")).unionByName(ended)
    last = summaries.select(F.lit(0).alias("top"), F.lit(None).cast("long").alias("above"), *Entry._fields)
    above = last.repartition(1).sortWithinPartitions("turns").mapInArrow(sweep_containers, NODES)
    return nodes.union(above).drop("under")
