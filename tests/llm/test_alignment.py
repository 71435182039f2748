"""Alignments against a plain version that walks each text token by token."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from orderly.llm.alignment import align, same_bytes, token_bytes

# Made-up texts with strings that a tokenizer may treat specially.
TEXTS = ["The quick brown fox jumps over the lazy dog", "Rindfleischetikettierung and naïve café", None, "", " ", "a", "a▁b",
         "<|endoftext|> and <s> </s> <0x41>", "日本語の文章 and العربية", "aaaa" * 300, "x" + " " * 90 + "y\n\n\tz\x01\x00", "🙂🙃 emoji 🏳️‍🌈",
         "The quick brown fox", "The quick brown fox", "unhappiness unhappily unhappy " * 40]


def plain(texts, path_a, path_b):
    a, b = tokenizers.Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    bytes_a, bytes_b = token_bytes(path_a), token_bytes(path_b)
    groups, links = [], []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        if any(b"".join(t[i] for i in side) != whole for side, t in zip(ids, (bytes_a, bytes_b), strict=True)):
            ids = [[], []]
        ends = []
        for side, t in zip(ids, (bytes_a, bytes_b), strict=True):
            at, found = 0, {}
            for i in side:
                at += len(t[i])
                found[at] = i
            ends.append(found)
        own, start = [], 0
        for border in sorted(set(ends[0]) & set(ends[1])):
            own.append([[i for e, i in side.items() if start < e <= border] for side in ends])
            start = border
        groups.append((len(ids[0]), len(ids[1]), own))
        links.append([(x, y) for left, right in own for x in left for y in right])
    counts = Counter(p for found in links for p in set(found))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for (n_a, n_b, own), found in zip(groups, links, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        digest = hashlib.sha256(written.encode()).hexdigest() if own else ""
        yield n_a, n_b, len(own), len(found), sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), digest


@pytest.fixture(scope="module")
def files(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


def test_alignments_equal_the_plain_version(make_docs, files):
    found = {r[0]: tuple(r)[1:] for r in align(make_docs(list(enumerate(TEXTS))), *files).collect()}
    assert found == dict(enumerate(plain(TEXTS, *files)))


def test_alignments_of_a_sample_table(spark, files, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("doc_id % 4 = 0").select("doc_id", "text")
    rows = docs.orderBy("doc_id").collect()
    found = {r[0]: tuple(r)[1:] for r in align(docs, *files).collect()}
    assert found == dict(zip((r.doc_id for r in rows), plain([r.text for r in rows], *files), strict=True))


def test_repeated_and_missing_ids_and_an_empty_table(make_docs, files):
    docs = make_docs([(None, "one two"), (1, "one two"), (1, "one two"), (None, None)]).withColumnRenamed("n_chars", "row")
    found = align(docs, *files).collect()
    assert sorted((r.doc_id is None, r.n_a) for r in found) == [(False, 2), (False, 2), (True, 0), (True, 2)]
    assert align(docs.limit(0), *files).count() == 0


def test_tokens_with_the_same_bytes(files):
    same, a, b = same_bytes(*files), token_bytes(files[0]), token_bytes(files[1])
    assert all(a[i] == b[j] for i, j in enumerate(same) if j >= 0)
    assert {x for x in a if x} & set(b) == {a[i] for i, j in enumerate(same) if j >= 0}
