"""Which tokens of one tokenizer stand where those of another do, over a whole collection.

Both tokenizers encode the same text.  Offsets at which a token of each ends cut the text
into groups, and all tokens of a group are linked with each other.  How many documents
link two ids says how well one can take the other's place, for moving embeddings or
teacher scores from one vocabulary to another.

Most groups hold one token of each side with the same bytes.  An array built once from both
vocabularies gives the second id for the first, so such links are counted in a vector as
long as the vocabulary.  Only the links that are left are shuffled as pairs of ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.encoding import encoder
from orderly.llm.words import Bytes, slices, text_bytes
from orderly.session import new_run_dir, ship_package

#: Text bytes of the texts that are linked at a time.
SLICE_BYTES = 2 << 20

FIGURES = ("n_a", "n_b", "n_groups", "n_links")
LINKS = "same array<int>, same_times array<long>, pairs array<long>, pair_times array<long>"


class Vocabulary(NamedTuple):
    """The bytes of each token: those of token i are ``data[start[i]:start[i] + size[i]]``."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray


class Side(NamedTuple):
    """Token ids of a text column, with the text of each and the offset at which it ends."""

    ids: np.ndarray
    text: np.ndarray
    ends: np.ndarray


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level tokenizers write the 256 byte values."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level ``.json`` file or of a ``.model`` file; special tokens have their own text."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    letters, found = byte_letters(), {i: n for n, i in settings["model"]["vocab"].items()}
    special = {t["id"]: t["content"].encode() for t in settings.get("added_tokens") or []}
    tokens = {i: bytes(letters[c] for c in n) for i, n in found.items() if i not in special} | special
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    tokens = token_bytes(path)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)


@lru_cache(maxsize=1)
def same_bytes(path_a: str, path_b: str) -> np.ndarray:
    """For each token of A, the token of B with the same bytes, or -1.  A piece goes before a token for a single raw byte."""
    tokens = token_bytes(path_b)
    of_bytes = {t: i for i, t in reversed(list(enumerate(tokens)))} | {t: i for i, t in enumerate(tokens)}
    return np.fromiter((of_bytes.get(t, -1) if t else -1 for t in token_bytes(path_a)), np.int64)


def spread(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, one after another."""
    return values[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)]


def encode(texts: Bytes, path: str, words: Vocabulary) -> tuple[Side, np.ndarray]:
    """The tokens of each text, and the bytes that they stand for per text."""
    ids, counts = encoder(path, plain=True).encode(texts)
    side = Side(ids.astype(np.int64), np.repeat(np.arange(len(counts)), counts), np.cumsum(words.size[ids]))
    return side, np.bincount(side.text, words.size[ids], len(counts)).astype(np.int64)


def kept(side: Side, words: Vocabulary, texts: np.ndarray) -> Side:
    """The tokens of some texts only, with offsets in these alone."""
    held = texts[side.text]
    ids = side.ids[held]
    return Side(ids, side.text[held], np.cumsum(words.size[ids]))


def per_group(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct id of a group once, with its number of times there."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


def linked(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, one: np.ndarray, size_a: int, size_b: int) -> tuple[np.ndarray, ...]:
    """Text, pair of ids and times of the links between different ids of a text.

    Groups of one token on each side are read off; in the others, ids that repeat are taken together first.
    """
    few_a, few_b = one[group_a], one[group_b]
    left, id_a, times_a = per_group(group_a[~few_a], a.ids[~few_a], size_a)
    right, id_b, times_b = per_group(group_b[~few_b], b.ids[~few_b], size_b)
    first, last = np.searchsorted(right, left), np.searchsorted(right, left, "right")
    partner = spread(np.arange(len(right)), first, last - first)
    own = np.repeat(np.arange(len(left)), last - first)
    text_of = np.zeros(len(one), np.int64)
    text_of[group_a] = a.text
    pairs = size_a * size_b
    read, read_times = np.unique(a.text[few_a] * pairs + a.ids[few_a] * size_b + b.ids[few_b], return_counts=True)
    keys = np.concatenate([read, text_of[left[own]] * pairs + id_a[own] * size_b + id_b[partner]])
    order = np.argsort(keys)
    keys, times = keys[order], np.concatenate([read_times, times_a[own] * times_b[partner]])[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new] // pairs, keys[new] % pairs, np.add.reduceat(times, new) if len(new) else times


@lru_cache(maxsize=1)
def written_ids(size: int) -> tuple[np.ndarray, ...]:
    """All ids below ``size`` with the mark that follows: one for each of the three marks."""
    return tuple(np.array([f"{i}{mark}" for i in range(size)], object) for mark in ",|;")


def digests(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, n_texts: int) -> list[str]:
    """Per text, the hash of its groups written as ``a1,a2|b1;a3|b2,b3``, or an empty string without tokens."""
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
    names = written_ids(1 + int(max(a.ids.max(initial=0), b.ids.max(initial=0))))
    parts = np.empty(len(a.ids) + len(b.ids), object)
    parts[np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)] = np.where(last_a, names[1][a.ids], names[0][a.ids])
    parts[np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, "right")] = np.where(last_b, names[2][b.ids], names[0][b.ids])
    edges = np.searchsorted(a.text, np.arange(n_texts + 1)) + np.searchsorted(b.text, np.arange(n_texts + 1))
    return [hashlib.sha256("".join(parts[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:], strict=False)]


def lists(texts: np.ndarray, values: np.ndarray, n_texts: int, kind: pa.DataType) -> pa.Array:
    """Values, sorted by text, as one list per text."""
    return pa.ListArray.from_arrays(np.searchsorted(texts, np.arange(n_texts + 1)).astype(np.int32), pa.array(values, kind))


def link(batch: pa.RecordBatch, tokenizer_a: str, tokenizer_b: str) -> pa.RecordBatch:
    """The figures, group hash and links of each text in the batch's second column."""
    words_a, words_b, same = vocabulary(tokenizer_a), vocabulary(tokenizer_b), same_bytes(tokenizer_a, tokenizer_b)
    size_a, size_b = len(words_a.size), len(words_b.size)
    data, offsets = text_bytes(batch.column(1))
    n, filled = batch.num_rows, np.diff(offsets) > 0
    starts = offsets[:-1][filled]
    spaced = Bytes(np.insert(data, starts, 0x20), offsets + np.append(0, np.cumsum(filled)))
    (a, bytes_a), (b, bytes_b) = encode(spaced, tokenizer_a, words_a), encode(Bytes(data, offsets), tokenizer_b, words_b)
    length = np.diff(spaced.offsets)
    whole = (bytes_a == length) & (bytes_b == length)
    source = spread(spaced.data, spaced.offsets[:-1][whole], length[whole])
    a, b = kept(a, words_a, whole), kept(b, words_b, whole)
    wrong = np.zeros(len(source), bool)
    for side, words in ((a, words_a), (b, words_b)):
        wrong |= spread(words.data, words.start[side.ids], words.size[side.ids]) != source
    whole[np.repeat(np.flatnonzero(whole), length[whole])[wrong]] = False
    a, b = kept(a, words_a, whole), kept(b, words_b, whole)

    borders = np.intersect1d(a.ends, b.ends, assume_unique=True)
    group_a, group_b = np.searchsorted(borders, a.ends), np.searchsorted(borders, b.ends)
    in_a, in_b = np.bincount(group_a, minlength=len(borders)), np.bincount(group_b, minlength=len(borders))
    owner = a.text[np.cumsum(in_a) - 1]
    texts, codes, times = linked(a, b, group_a, group_b, (in_a == 1) & (in_b == 1), size_a, size_b)
    plain = same[codes // size_b] == codes % size_b
    return pa.record_batch(
        [
            batch.column(0),
            *(pa.array(np.bincount(x, minlength=n)) for x in (a.text, b.text, owner)),
            pa.array(np.bincount(owner, in_a * in_b, n).astype(np.int64)),
            pa.array(digests(a, b, group_a, group_b, n), pa.string()),
            lists(texts[plain], codes[plain] // size_b, n, pa.int32()),
            lists(texts[plain], times[plain], n, pa.int64()),
            lists(texts[~plain], codes[~plain], n, pa.int64()),
            lists(texts[~plain], times[~plain], n, pa.int64()),
        ],
        names=["id", *FIGURES, "groups_sha256", "same", "same_times", "pairs", "pair_times"],
    )


def align(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text.

    A is a byte-level ``.json`` file and gets each text with a space before it; B is a ``.model`` file that adds this space
    itself.  Every executor must be able to read both.  Returns one row per input row: ``id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  A pair's count is the number of rows that link its two ids.  ``count_sum`` adds the
    counts of a row's links, and ``n_best`` says how many of these have the highest count of their A id.

    Null and empty texts have no tokens, nor do texts that one side can't give back byte by byte; their figures are zero.
    Null and repeated ids are passed through; other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token-links")
    ship_package(spark)
    size_a, size_b = (len(vocabulary(p).size) for p in (tokenizer_a, tokenizer_b))

    def link_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (link(batch, tokenizer_a, tokenizer_b) for batch in slices(batches, 1, SLICE_BYTES))

    figures = ", ".join(f"{c} long" for c in FIGURES)
    kind = docs.schema[id].dataType.simpleString()
    found = docs.select(id, text).mapInArrow(link_all, f"id {kind}, {figures}, groups_sha256 string, {LINKS}")
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size_a, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size_a)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["a", "n"])

    rows.select("same").mapInArrow(count_same, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/same")
    left = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    left.withColumn("a", F.expr(f"pair div {size_b}")).write.parquet(f"{folder}/pairs")
    same, pairs = (spark.read.parquet(f"{folder}/{name}") for name in ("same", "pairs"))
    most = same.union(pairs.select("a", "n")).groupBy("a").agg(F.max("n").alias("most"))

    def vector(table: pa.Table) -> np.ndarray:
        """Figures by token of A.  The table has no more rows than the vocabulary has tokens."""
        out = np.zeros(size_a, np.int64)
        out[table["a"].to_numpy()] = table.column(1).to_numpy()
        return out

    counts, best = vector(same.select("a", "n").toArrow()), vector(most.toArrow())

    def add_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = ["row", "id", *FIGURES, "groups_sha256"]
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times"))
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("same")))
            sums = (np.bincount(text, times * x[ids], batch.num_rows) for x in (counts == best, counts))
            yield pa.record_batch([*map(batch.column, carried), *(pa.array(x.astype(np.int64)) for x in sums)], names=[*carried, "best", "total"])

    schema = f"row long, id {kind}, {figures}, groups_sha256 string, best long, total long"
    plain = rows.drop("pairs", "pair_times").mapInArrow(add_same, schema)
    rated = pairs.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("is_best"))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.pair_times")
    sums = links.join(rated, "pair").groupBy("row").agg(
        F.sum(F.col("pair_times") * F.col("is_best")).alias("more_best"), F.sum(F.col("pair_times") * F.col("n")).alias("more")
    )
    n_best = F.col("best") + F.coalesce("more_best", F.lit(0))
    count_sum = F.col("total") + F.coalesce("more", F.lit(0))
    return plain.join(sums, "row", "left").select(
        F.col("id").alias(id), *FIGURES, n_best.alias("n_best"), count_sum.alias("count_sum"), "groups_sha256"
    )
