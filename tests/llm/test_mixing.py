"""Targets against repeated resharing, and roundings against what they must keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderly.llm import mixing


def reshared(sizes, share=1.5, most=2.0, weights=(5, 2, 1)):
    """Share by weight, stop sources at their limits, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        above = {s for s in names if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 10, "b": 500, "c": 3, "d": 40, None: 77, "é": 5},
        {"a": 1, "b": 1, "c": 10_000},
        {"a": 0, "b": 5},
        {None: 8},
    ],
)
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes))
    assert {r.source: r.source_size for r in found} == sizes


def test_pivot_keeps_words_and_chances():
    rng = np.random.default_rng(3)
    sizes, shares = rng.integers(1, 200, 60).astype(float), rng.random(60)
    mean = np.zeros(60)
    for _ in range(3000):
        out, left = mixing.pivot(sizes, shares, rng.random(60))
        assert all(x in (0, 1) or i == left for i, x in enumerate(out))
        assert out @ sizes == pytest.approx(shares @ sizes)
        mean += out / 3000
    assert np.abs(mean - shares).max() < 0.06


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(4)
    sources = ["big"] * 300 + ["b", "c", None, "d"] * 25
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 90))), s) for i, s in enumerate(sources)]
    rows += [(900, None, "b"), (901, "", "c"), (902, "w " * 3000, "big"), (7, rows[7][1], "big"), (None, "w w", "d")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("group_rows", [2_000, 7])
def test_mix_meets_targets(docs, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    key = F.xxhash64("doc_id", "text")
    found = mixing.copies(docs.selectExpr("*", "1 AS size", "2 AS copies"), key).collect()
    assert len(found) == docs.select(key).distinct().count()
    assert all(0 <= r.copies <= 2 for r in found)
    equal = {r.key: r.n for r in docs.groupBy(key.alias("key")).agg(F.count("*").alias("n")).collect()}
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        taken = sum(r.copies * r.size * equal[r.key] for r in own)
        assert abs(taken - own[0].target) <= max(r.size * equal[r.key] for r in own)
    again = mixing.copies(docs.repartition(5), key).collect()
    assert {r.key: r.copies for r in again} == {r.key: r.copies for r in found}


def test_rows_without_a_key_of_their_own(spark):
    rows = [(None, "w w w", "a"), (None, "w w w", "a"), (None, "w", None), (2**53 + 1, "w w", "a"), (2**53 + 1, "w", "a")]
    found = mixing.copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("doc_id")).collect()
    expected = [(None, "a", 3, 2), (None, None, 1, 1), (2**53 + 1, "a", 2, 1), (2**53 + 1, "a", 1, 1)]
    assert sorted([tuple(r[:4]) for r in found], key=str) == sorted(expected, key=str)


def test_empty_table(docs):
    assert mixing.copies(docs.limit(0), F.xxhash64("doc_id")).count() == 0
