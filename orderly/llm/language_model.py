"""Word n-gram scores of whole texts with a weighted backoff automaton.

The automaton's states are the word sequences that the training texts continue.  An
arc stands for a next word and carries its smoothed log-probability.  Where a state has no arc for a word,
its failure arc leads to the state without the first word, at the cost of the share that smoothing left for unseen words.

Every sequence seen twice or more is kept, so the automaton grows with the training texts
and is never held in one place.  Texts are scored in blocks.  Each block asks for the
counts of its own states and arcs, which are summed in shards by state, gets them back
in the order in which it asked, and builds its part of the automaton.  It then takes all its texts from left to right at once, one
word further at a time, each with the state that it is in.

Words and states are 64-bit hashes, and the next word after a state is a 31-bit hash.  Two
next words of one state share it with a chance of one in two billion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderly.llm.words import as_strings, find_words, slices, sum_per_text, text_bytes
from orderly.session import new_run_dir, ship_package

#: Least count of a sequence of two words or more.
LEAST = 2

#: Taken off the count of each sequence of two words or more, and given to the shorter context.
DISCOUNT = 0.75

#: Text bytes of a block, and about the text bytes whose sequences a shard sums.
BLOCK_BYTES = 14 << 20

#: A state with this share of the words in a sample of so many bytes is spread over all shards by its next words.
WIDE_SHARE, SAMPLE_BYTES = 1e-4, 16 << 20

#: Words of a text that are taken one after another.  Longer texts are divided, and each part starts in the state that the words before it lead to.
STRETCH = 512

#: The token after a text's last word.  No word contains a line feed.
END = "\n"

#: Marks the place of a wide state where other arcs have their next word.
WIDE = 1 << 31

#: Words of the states, and one more for their arcs.
LEVELS = (1, 2)

ASKED = "block long, level int, shard int, states binary, opens binary, words binary, counts binary"
ANSWERED = "block long, level int, shard int, data binary, total long, kept long, arcs long"


class Tokens(NamedTuple):
    """Hashes of a text column's words and ends; text i has those from ``first[i]`` to ``first[i + 1]``."""

    keys: np.ndarray
    first: np.ndarray


class Arcs(NamedTuple):
    """The distinct arcs of a block, by state and next word."""

    #: Per step of a text: its place among the tokens, the place of its arc, and that of its state if it is wide (or -1).
    steps: np.ndarray
    arc: np.ndarray
    wide: np.ndarray
    #: Per arc: its state, its next word, and whether it is the first of its state.
    states: np.ndarray
    words: np.ndarray
    opens: np.ndarray


class Level(NamedTuple):
    """The automaton's states with a certain number of words.

    ``arc`` has the arc for each token of the block.  An arc has a state and a log-probability, which is not a number
    if the training texts lack it.  A state has the weight of its failure arc.
    """

    arc: np.ndarray
    state: np.ndarray
    weight: np.ndarray
    failure: np.ndarray


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pack(values: np.ndarray) -> bytes:
    """Integers byte by byte of their place value, compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def tokenize(texts: pa.ChunkedArray) -> Tokens:
    """The tokens of a column, found chunk by chunk: finding words takes many times the memory of their hashes."""
    keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for chunk in texts.chunks:
        words = find_words(text_bytes(chunk), lower=True)
        found = as_strings(words).dictionary_encode()
        names = np.array([*found.dictionary.to_pylist(), END], object)
        hashes = pd.util.hash_array(names, categorize=False)
        keys.append(np.insert(hashes[found.indices.to_numpy(zero_copy_only=False)], words.first[1:], hashes[-1]))
        sizes.append(np.diff(words.first) + 1)
    return Tokens(np.concatenate(keys), np.cumsum(np.concatenate(sizes)))


def steps(tokens: Tokens, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all tokens with ``level`` words before them in their text, and the states of these words."""
    inside = np.ones(len(tokens.keys), bool)
    for n in range(level):
        at = tokens.first[:-1] + n
        inside[at[at < tokens.first[1:]]] = False
    at = np.flatnonzero(inside).astype(np.int32)
    return at, tokens.keys[at - 1] if level == 1 else mix(tokens.keys[at - 2], tokens.keys[at - 1])


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1, np.int32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1).astype(np.int32)
    at[keys[at] != wanted] = -1
    return at


def firsts(states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a new state and where a new arc begins in sorted arcs."""
    opens = np.ones(len(states), bool)
    opens[1:] = states[1:] != states[:-1]
    new = opens.copy()
    new[1:] |= words[1:] != words[:-1]
    return opens, new


def arcs(tokens: Tokens, level: int, wide: np.ndarray) -> Arcs:
    at, states = steps(tokens, level)
    place = find(wide, states)
    words = (tokens.keys[at] >> np.uint64(33)).astype(np.uint32)
    hot = np.flatnonzero(place >= 0)
    words[hot] = np.uint32(WIDE) | place[hot].astype(np.uint32)
    states[hot] = mix(states[hot], tokens.keys[at[hot]])
    del hot
    order = np.lexsort((words, states)).astype(np.int32)
    states, words = states[order], words[order]
    opens, new = firsts(states, words)
    arc = np.empty(len(order), np.int32)
    arc[order] = np.cumsum(new) - 1
    return Arcs(at, arc, place, states[new], words[new], opens[new])


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """A partition's texts in blocks, with a number for each.  Equal partitions give equal blocks."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in slices(batches, 1, max(1, BLOCK_BYTES // 8)):
        held.append(batch)
        size += int(text_bytes(batch.column(1)).offsets[-1])
        if size >= BLOCK_BYTES:
            yield number, pa.Table.from_batches(held)
            number, held, size = number + 1, [], 0
    if held:
        yield number, pa.Table.from_batches(held)


def walk(first: np.ndarray, levels: dict[int, Level], root: np.ndarray) -> np.ndarray:
    """The log-probability of each text; ``root`` has that of each token without the words before it."""
    sizes = np.diff(first)
    parts = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), parts)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
    length = np.minimum(sizes[text] - offset, STRETCH)
    order = np.argsort(-length)
    text, offset, length = text[order], offset[order], length[order]
    start, total = first[text] + offset, np.zeros(len(text))
    words = np.minimum(offset, max(levels))  # words of the state that each text is in
    for step in range(length[0] if len(length) else 0):
        active = np.searchsorted(-length, -step)  # the longest come first
        at, state = start[:active] + step, words[:active]
        for n in sorted(levels, reverse=True):
            level, here = levels[n], np.flatnonzero(state == n)
            arc = level.arc[at[here]]
            weight = level.weight[arc]
            missing = np.isnan(weight)
            total[here] += np.where(missing, level.failure[level.state[arc]], weight)
            state[here[missing]] -= 1
        here = np.flatnonzero(state == 0)
        total[here] += root[at[here]]
        np.minimum(state + 1, max(levels), out=state)
    return np.bincount(text, total, len(sizes))


def add_up(asked: pa.Table) -> pa.Table:
    """The counts of a shard's states and arcs, for each block that asked."""
    level, shard = asked["level"][0].as_py(), asked["shard"][0].as_py()
    opens = [unpack(x.as_py(), np.uint8) for x in asked["opens"]]
    states = np.concatenate([np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64)[np.cumsum(o, dtype=np.int64) - 1] for x, o in zip(asked["states"], opens, strict=True)])
    words = np.concatenate([unpack(x.as_py(), np.uint32) for x in asked["words"]])
    counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in asked["counts"]])
    order = np.lexsort((words, states))
    states, words = states[order], words[order]
    first, new = firsts(states, words)
    arc = np.empty(len(order), np.int64)
    arc[order] = np.cumsum(new) - 1
    n = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
    words, first = words[new], first[new]
    kept = np.where(n >= LEAST, n, 0)
    begin, state = np.flatnonzero(first), np.cumsum(first) - 1
    sums = [np.add.reduceat(x, begin) for x in (n, kept, (kept > 0).astype(np.int64))]

    rows, at = [], 0
    for block, o in zip(asked["block"].to_pylist(), opens, strict=True):
        own = arc[at : at + len(o)]
        at += len(o)
        own_states = state[own[o > 0]]
        rows.append((block, level, shard, pack(np.concatenate([kept[own], *(x[own_states] for x in sums)])), None, None, None))
    wide = words >= WIDE
    plain = ~wide[begin]
    rows.append((-1, level, shard, None, int(sums[0][plain].sum()), 0, int((sums[0][plain] > 0).sum())))
    places, which = np.unique(words[wide] - np.uint32(WIDE), return_inverse=True)
    of_wide = [np.bincount(which, x[wide], len(places)).astype(np.int64).tolist() for x in (n, kept, kept > 0)]
    rows += [(-2 - p, level, shard, None, *x) for p, *x in zip(places.tolist(), *of_wide, strict=True)]
    names = [x.split()[0] for x in ANSWERED.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files when the query ends, instead of keeping them for another run of its plan."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def score(docs: DataFrame, trained_on: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every text under a model of the texts for which ``trained_on`` is true.

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``.  The tokens are
    the text's words, with A to Z in lower case, and one end; a null text has the end only.  ``score`` is the
    model's log10 probability of the text, ``base_score`` that of single words.  Null and repeated ids are passed through, one
    row per input row; an empty table gives no rows.

    ``docs`` must be read from files: it is read several times, and blocks follow
    its partitions.  A block that doesn't get the counts of its own words stops the job.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    ship_package(spark)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(trained_on, F.lit(False)).alias("trains"))
    size, n_ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("trains")).first()
    shards = max(1, -(-size // BLOCK_BYTES))
    sample = tokenize(docs.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=0).select("text").toArrow()["text"])
    wide = {}
    for level in LEVELS:
        keys, n = np.unique(steps(sample, level)[1], return_counts=True)
        wide[level] = keys[n >= max(LEAST, WIDE_SHARE * len(sample.keys))]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            tokens = tokenize(texts["text"])
            trains = np.repeat(texts["trains"].to_numpy(), np.diff(tokens.first))
            for level in LEVELS:
                own = arcs(tokens, level, wide[level])
                counts = np.bincount(own.arc, trains[own.steps], len(own.words)).astype(np.uint32)
                shard = (own.states >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
                edges = np.flatnonzero(np.diff(shard, prepend=shards, append=shards)) if len(shard) else []
                for a, b in zip(edges, edges[1:], strict=False):
                    opens = own.opens[a:b]
                    states = np.diff(own.states[a:b][opens], prepend=np.uint64(0))
                    row = (block, level, int(shard[a]), pack(states), pack(opens.view(np.uint8)), pack(own.words[a:b]), pack(counts[a:b]))
                    kinds = (pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4)
                    yield pa.record_batch([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names=[x.split()[0] for x in ASKED.split(", ")])
                del own, counts, shard  # before the next level takes as much again
            pa.default_memory_pool().release_unused()

    with brief_shuffles(spark):  # what the blocks ask takes more room than the answers
        docs.mapInArrow(ask, ASKED).groupBy("level", "shard").applyInArrow(add_up, ANSWERED).write.parquet(folder)
    answers = spark.read.schema(ANSWERED).parquet(folder)
    of_wide = {level: np.zeros((3, len(wide[level])), np.int64) for level in LEVELS}
    total, distinct = n_ends, int(n_ends > 0)
    for level, place, *sums in answers.where("block < 0").groupBy("level", "block").agg(F.sum("total"), F.sum("kept"), F.sum("arcs")).collect():
        if place < -1:
            of_wide[level][:, -2 - place] = sums
        if level == 1:
            total += sums[0]
            distinct += sums[2] if place == -1 else int(sums[0] > 0)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(texts)
            yield pa.record_batch([pa.array([block]), pa.array([0], pa.int32()), pa.array([0], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], names=["block", "level", "shard", "data"])

    def counted(own: Arcs, level: int, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        """The counts of a block's arcs, and the three sums of its states."""
        shard = (own.states >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        n, sums = np.zeros(len(shard), np.int64), np.zeros((3, int(own.opens.sum())), np.int64)
        at = of = 0
        for s, size in zip(*(x.tolist() for x in np.unique(shard, return_counts=True)), strict=True):
            states = int(own.opens[at : at + size].sum())
            data = unpack(answers.pop((level, s)), np.int64) if (level, s) in answers else ()
            if len(data) != size + 3 * states:
                raise RuntimeError("a block lacks counts of its own words: the texts' partitions changed between two reads")
            n[at : at + size], sums[:, of : of + states] = data[:size], data[size:].reshape(3, states)
            at, of = at + size, of + states
        return n, sums

    def rate(rows: pa.Table) -> pa.Table:
        answers = {(level, shard): data for level, shard, data in zip(*(rows[c].to_pylist() for c in ("level", "shard", "data")), strict=True)}
        del rows
        texts = pa.ipc.open_stream(answers.pop((0, 0))).read_all()
        tokens, ids = tokenize(texts["text"]), texts["id"]
        del texts
        pa.default_memory_pool().release_unused()
        times, levels = np.full(len(tokens.keys), n_ends), {}
        for level in LEVELS:
            own = arcs(tokens, level, wide[level])
            n, sums = counted(own, level, answers)
            # The wide states' sums follow those of the block's other states.
            state = np.cumsum(own.opens, dtype=np.int32) - np.int32(1)
            spread = own.wide >= 0
            state[own.arc[spread]] = sums.shape[1] + own.wide[spread]
            sums = np.concatenate([sums, of_wide[level]], 1)
            if level == 1:
                times[own.steps - 1] = sums[0][state[own.arc]]
                lower = (times + 1) / (total + distinct + 1)
                root = np.log10(lower)
            seen = np.maximum(sums[0], 1)
            failure = 1 - (sums[1] - DISCOUNT * sums[2]) / seen
            del sums
            place = np.zeros(len(n), np.int32)
            place[own.arc] = own.steps  # any token with this arc
            chance = np.where(n > 0, n - DISCOUNT, 0) / seen[state] + failure[state] * lower[place]
            arc = np.zeros(len(tokens.keys), np.int32)
            arc[own.steps] = own.arc
            levels[level] = Level(arc, state, np.where(n > 0, np.log10(chance), np.nan), np.log10(failure))
            if level < max(LEVELS):
                lower[own.steps] = chance[own.arc]
            del own, n, seen, place, chance
            pa.default_memory_pool().release_unused()
        first = tokens.first
        return pa.table(
            {
                id: ids,
                "n_tokens": np.diff(first),
                "n_known": sum_per_text(times > 0, first),
                "train_tokens": np.full(len(first) - 1, total, np.int64),
                "base_score": np.add.reduceat(root, first[:-1]),
                "score": walk(first, levels, root),
            }
        )

    schema = T.StructType([T.StructField(id, docs.schema["id"].dataType)])
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        schema.add(name, kind)
    carried = docs.mapInArrow(carry, "block long, level int, shard int, data binary")
    return carried.union(answers.where("block >= 0").select(carried.columns)).groupBy("block").applyInArrow(rate, schema)
