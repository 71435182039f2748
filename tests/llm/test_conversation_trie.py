"""Tries against a plain version that looks at every start of every conversation."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from orderly.llm import conversation_trie as ct
from orderly.llm.queries import conversation_starts


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for id, turns in conversations:
        ends[tuple(turns)].append(id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    for node, ids in members.items():
        parts = list(below(node))
        saved = sum((len(members[n]) - 1) * (len(n[-1][1]) if n else 0) for n in parts)
        listed = ",".join(map(str, sorted(ends[node])))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
               sum(not children[n] for n in parts), saved, hashlib.sha256(listed.encode()).hexdigest())


def lists(spark, conversations):
    rows = [(i, n, role, text) for i, turns in conversations for n, (role, text) in enumerate(turns)]
    return ct.turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))


def order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("fewest", [100, 1, 3])
def test_nodes_equal_the_plain_version(spark, monkeypatch, fewest):
    # Made-up turns from a small set, so that many conversations begin alike, some end early, and some are equal.
    monkeypatch.setattr(ct, "FEWEST", fewest)
    pick = random.Random(3)
    words = [("user", "é" * n) for n in range(1, 4)]
    conversations = [(i, [("system", "Be brief."), ("user", "hi")] * (i % 3 > 0) + [pick.choice(words) for _ in range(pick.randint(1, 5))]) for i in range(150)]
    conversations += [(200 + i, [("user", "again")] * 30 + [("user", "end")] * (i % 2)) for i in range(20)]
    assert order(ct.trie(lists(spark, conversations)).collect()) == order(plain(conversations))


def test_turnless_conversations_and_an_empty_table(spark):
    turns = lists(spark, [(1, [("user", "a")]), (2, [("user", "b")])]).selectExpr("id", "slice(turns, 1, int(id) - 1) AS turns")
    assert order(ct.trie(turns).collect()) == order(plain([(1, []), (2, [("user", "b")])]))
    assert ct.trie(turns.limit(0)).count() == 0


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 0, "", ""), (None, 1, "user", "b")]
    listed = ct.turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = order(ct.trie(listed).collect())
    assert [r[:2] + (r[3],) for r in found] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]
    assert found[2][-1] == ct.NOTHING  # a conversation without an id ends there


def test_the_job_on_conversations_with_shared_heads(spark, sf001):
    own = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/conversations.parquet").orderBy("conv_id", "turn").collect():
        own[r.conv_id].append((r.role or "", r.text or ""))
    taken = {i: zlib.crc32(str(i).encode()) % 6 for i in own}
    rebuilt = [(i, own.get(i - i % 100, [])[: taken[i]] + turns[taken[i] :]) for i, turns in list(own.items())]
    assert order(conversation_starts(spark, sf001).collect()) == order(plain(rebuilt))
