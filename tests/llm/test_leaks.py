"""Benchmark passages planted in made-up texts."""

import random

import pytest

from orderly.llm.leaks import leaks


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 8))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    items = {i: text(rng.randrange(18, 70)) for i in range(30)} | {30: text(4), 31: "", 32: None, 33: text(12)}
    docs, expected = {}, set()
    for d in range(300):
        body = text(rng.randrange(0, 300)).split()
        if d % 3 == 0:
            i = d // 3 % 30
            passage = items[i].split()
            for k in range(5, len(passage), 9):  # one word in nine replaced
                passage[k] = "replaced"
            at = rng.randrange(len(body) + 1)
            body[at:at] = [w.upper() + "," if k % 4 == 0 else w for k, w in enumerate(passage)]
            expected.add((d, i))
        docs[d] = " ".join(body)
    docs |= {400: None, 401: "", 402: items[33], 403: " ".join(items[5].split()[:12]), 404: text(50_000) + " " + items[7]}
    expected |= {(402, 33), (404, 7)}
    rows = [(i, t) for i, t in docs.items()] + [(404, docs[404])]
    make = spark.createDataFrame
    return (
        make(rows, "doc_id long, text string").repartition(4).selectExpr("*", "1 AS item_id", "2 AS seed"),
        make(list(items.items()), "item_id long, text string"),
        expected,
    )


def test_planted_passages_are_found_and_nothing_else(planted):
    docs, items, expected = planted
    found = leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.words >= 12 for r in found)


def test_text_that_repeats_an_item(planted):
    docs, items, _ = planted
    item = items.where("item_id = 3").first().text
    long = docs.sparkSession.createDataFrame([(1, f"{item} " * 3000)], "doc_id long, text string")
    found = leaks(long, items).collect()
    assert [(r.item_id, r.words, r.start_word) for r in found] == [(3, len(item.split()), 0)]


def test_empty_tables(planted):
    docs, items, _ = planted
    assert leaks(docs.limit(0), items).count() == 0
    assert leaks(docs, items.limit(0)).count() == 0
