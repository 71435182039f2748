"""Held-out accuracy on texts made for the test."""

import random

import pytest

from orderly.llm.toxicity import toxicity, train


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 9))) for _ in range(600)]
    insults = ["blockhead", "nitwit", "rotter", "scoundrel"]  # stand-ins for real insults
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randrange(20, 200))
        toxic = i % 3 == 0
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4, "doc_id")


def test_unseen_texts_are_told_apart(labelled):
    model = train(labelled, labelled.where("doc_id % 4 <> 2"))
    found = toxicity(labelled.where("doc_id % 4 = 2"), model).collect()
    assert sum(r.predicted == r.toxic for r in found) > 0.95 * len(found)
    assert all((r.score >= 0.3) == r.predicted and 0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, labelled):
    model = train(labelled, labelled)
    rows = [(1, None), (1, ""), (None, "x" * 100_000), (2, "  \n"), (3, "nitwit " * 30_000), (3, "nitwit " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS score", "'a' AS extra")
    found = toxicity(docs, model).collect()
    assert len(found) == 6 and found[0].asDict().keys() == {"doc_id", "extra", "score", "predicted"}
    assert all(r.predicted == (r.doc_id == 3) for r in found)
    assert toxicity(docs.limit(0), model).count() == 0


def test_without_labels_every_text_scores_alike(spark, labelled):
    model = train(labelled, labelled.where("toxic = 0"))
    found = toxicity(labelled, model).collect()
    assert len({r.score for r in found}) == 1 and found[0].predicted == 0
    assert 0 <= toxicity(labelled, train(labelled, labelled.limit(0))).first().score <= 1
