"""Scores against a plain backoff model that looks up every context anew."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderly.llm import language_model as lm

TEXTS = ["the cat sat on the mat", "The cat sat on the hat", "a dog sat on the mat", "", None, "the the the cat",
         "Été the cat\tsat", "on the mat the cat sat on the mat " * 500, "unseen words here", "the cat sat"]


def plain(rows):
    """The base score and the model's score of each text, with every context looked up from its start."""
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in rows}
    train = [tokens[i] for i, _ in rows if i % 3 != 2]
    counts = Counter(tuple(t[i : i + n]) for t in train for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(map(len, train))
    distinct = sum(len(k) == 1 for k in counts)

    def frequent(s):
        return counts[s] >= (1 if len(s) == 1 else 2)

    kept = {s: n for s, n in counts.items() if frequent(s)}

    def chance(s):
        if len(s) == 1:
            return (counts[s] + 1) / (total + distinct + 1)
        if s[:-1] not in kept:
            return chance(s[1:])
        rest = 1 - sum((n - lm.DISCOUNT) / kept[s[:-1]] for k, n in kept.items() if k[:-1] == s[:-1])
        return max(0, kept.get(s, lm.DISCOUNT) - lm.DISCOUNT) / kept[s[:-1]] + rest * chance(s[1:])

    memo = {}
    out = {}
    for i, t in tokens.items():
        windows = [tuple(t[max(0, k - 2) : k + 1]) for k in range(len(t))]
        for s in windows:
            memo.setdefault(s, math.log10(chance(s)))
        known = sum(counts[(w,)] > 0 for w in t)
        out[i] = (len(t), known, total, sum(math.log10(chance((w,))) for w in t), sum(memo[s] for s in windows))
    return out


@pytest.mark.parametrize(("block_bytes", "wide_share"), [(32 << 20, 1), (32 << 20, 0.05), (40, 1), (40, 0.05)])
def test_scores_equal_the_plain_model(spark, make_docs, monkeypatch, block_bytes, wide_share):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm, "WIDE_SHARE", wide_share)
    rows = list(enumerate(TEXTS))
    folder = lm.new_run_dir(spark, "test-documents")
    make_docs(rows).selectExpr("*", "1 AS score", "2 AS block").write.parquet(folder)
    found = lm.score(spark.read.parquet(folder), F.col("doc_id") % 3 != 2).collect()
    expected = plain(rows)
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(expected[r.doc_id])


def test_nothing_to_learn_from_and_empty_tables(spark, make_docs):
    folder = lm.new_run_dir(spark, "test-documents")
    make_docs([(1, "a b"), (None, None), (1, "a b")]).write.parquet(folder)
    docs = spark.read.parquet(folder)
    found = lm.score(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in found) == [(1, 0, 0, 0), (3, 0, 0, 0), (3, 0, 0, 0)]
    assert lm.score(docs.limit(0), F.lit(True)).count() == 0


def test_a_repeated_phrase_counts_in_a_large_collection(spark, make_docs):
    # The texts are made up: a phrase that occurs a few times among 900,000 other words.
    def gain(filler):
        folder = lm.new_run_dir(spark, "test-documents")
        make_docs([(0, "amber birch cedar"), (1, "amber birch cedar"), (2, "cedar amber birch"), (3, "word " * filler)]).write.parquet(folder)
        found = {r.doc_id: r.score - r.base_score for r in lm.score(spark.read.parquet(folder), F.lit(True)).collect()}
        return found[0] - found[2]

    assert gain(900_000) > 1
