"""Fingerprints, links and groups against plain comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from orderly.llm import near_duplicates as nd
from orderly.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, k=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(keys, near):
    """The smallest key that each reaches, comparing all pairs."""
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in keys:
        for b in keys:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices("The one  Two three\tfour five\nSix été Ño 日本 nine.".split(" "), k=n)) for n in (400, 300, 30, 5)]
    rows = [None, "", " \n ", "one", "one TWO", "one two  three", "a b c d"]
    for text in base:
        for _ in range(12):
            words = text.split(" ")
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            rows.append(" ".join(words))
    rows += [base[0]] * 5 + ["word " * 40_000]
    return [(1000 - i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("shard_rows", [40_000, 4])
def test_groups_equal_a_comparison_of_all_pairs(make_docs, monkeypatch, shard_rows):
    monkeypatch.setattr(nd, "SHARD_ROWS", shard_rows)
    rows = texts()
    plain = {i: plain_fingerprint(t) for i, t in rows}
    expected = groups(sorted(plain), lambda a, b: (plain[a] ^ plain[b]).bit_count() <= 3)
    found = nd.near_duplicates(make_docs(rows).selectExpr("*", "1 AS fingerprint", "2 AS least")).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == plain
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(found) == len(rows)


def test_null_and_repeated_ids(make_docs):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "lonely words here"), (7, None)]
    found = nd.near_duplicates(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 7)]
    assert nd.near_duplicates(make_docs(rows).limit(0)).count() == 0


@pytest.mark.parametrize("leaf", [2, 16, 10_000])
def test_tree_links_every_near_pair(monkeypatch, leaf):
    monkeypatch.setattr(nd, "LEAF_ROWS", leaf)
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 400), dtype=np.uint64)
    points = np.unique(np.concatenate([points, rng.choice(points, 400) ^ flips[0] ^ flips[1], points[:1] ^ flips[2]]))
    for depth in (0, 3):
        index, shard = nd.shards(points, depth, 3)
        pairs = [p for s in set(shard) for p in nd.links(points[index[shard == s]], 3, depth)]
        a, b = np.concatenate(pairs, axis=1).tolist()
        assert all((x ^ y).bit_count() for x, y in zip(a, b))
        joined = set(zip(a, b)) | set(zip(b, a))
        keys = points.tolist()
        assert groups(keys, lambda x, y: (x, y) in joined) == groups(keys, lambda x, y: (x ^ y).bit_count() <= 3)


def test_components_of_a_path_a_star_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(200, 240)] + [(200, 500)] * 3
    links = spark.createDataFrame([*path, *star, (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([*range(200, 240), 500], 200)}
    assert connected_components(links.limit(0)).count() == 0
