"""Token counts and token files against the tokenizer libraries on whole texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderly.llm import encoding
from orderly.llm.encoding import encoder
from orderly.llm.token_counts import token_counts
from orderly.llm.token_files import SequenceFile, read_token_files, write_token_files
from orderly.llm.words import text_bytes
from orderly.session import new_run_dir

#: Made-up texts with unusual white space, marks and special strings.
ODD = [
    "", " ", "\n", "a", "a b", " a  b ", "a \n b", "  a \n b", "é ́e x", "<s> </s> <|endoftext|> a<|endoftext|> b",
    "don't  stop's 12 34\t56", "日本語 テキスト　です", "été à la\nplage ça", "a  b  c", "x" * 5000, "the same words " * 3000, "👍🏽 ok 👍🏽",
]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=st.lists(st.text(st.sampled_from("ab é́ \n\t.'<s>|1日 "), max_size=30), max_size=5))
@settings(max_examples=30, deadline=None)
def test_pieces_give_the_tokens_of_whole_texts(tokenizers, name, texts):
    path = f"{tokenizers}/{name}"
    texts = texts + ODD
    if name.endswith(".model"):
        expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    column = text_bytes(pa.array([*texts, None]))
    found = encoder(path).encode(column)
    assert found.counts.tolist() == [*map(len, expected), 0]
    assert found.ids.tolist() == [i for ids in expected for i in ids]
    assert encoder(path).counts(column).tolist() == found.counts.tolist()


def test_small_batches_change_nothing(tokenizers, monkeypatch):
    column, model = text_bytes(pa.array(ODD)), encoder(f"{tokenizers}/byte_bpe_50k.json")
    whole = model.encode(column)
    monkeypatch.setattr(encoding, "BATCH_BYTES", 7)
    monkeypatch.setattr(encoding, "KNOWN_PIECES", 5)
    assert model.encode(column).ids.tolist() == whole.ids.tolist()


def test_counts_per_row(make_docs, tokenizers):
    rows = [*enumerate(ODD), (3, None), (None, "a b"), (4, "a b"), (4, "a b")]
    path = f"{tokenizers}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts(make_docs(rows), path, limit=100).collect()
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_counts_of_an_empty_table_with_a_clashing_column(make_docs, tokenizers):
    docs = make_docs([(1, "a")]).selectExpr("*", "1 AS n_tokens")
    assert token_counts(docs, f"{tokenizers}/piece_bpe_32k.model").collect()[0].n_tokens == 1
    assert token_counts(docs.limit(0), f"{tokenizers}/piece_bpe_32k.model").count() == 0


def test_files_give_back_every_text(spark, make_docs, tokenizers):
    rows = [(7 * i % 17, t) for i, t in enumerate(ODD)] + [(40, None), (None, "no id")]
    path, folder = f"{tokenizers}/byte_bpe_50k.json", new_run_dir(spark, "test-token-files")
    write_token_files(make_docs(rows), folder, path, end_id=2, length=16)
    found = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    model, at = Tokenizer.from_file(path), 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert len(found) == len(rows)
    for part in spark.read.parquet(f"{folder}/manifest").collect():
        file = SequenceFile(part.sequences)
        last = (part.n_tokens - 1) // 16
        tokens, mask = file.sequence(last)
        assert len(tokens) == 16 and sum(mask.to_pylist()) == part.n_tokens - 16 * last
        assert file.tokens(16 * last, part.n_tokens)[-1] == 2
        file.close()


def test_files_of_an_empty_table(spark, make_docs, tokenizers):
    folder = new_run_dir(spark, "test-token-files")
    write_token_files(make_docs([(1, "a")]).limit(0), folder, f"{tokenizers}/byte_bpe_50k.json", end_id=2)
    assert read_token_files(spark, folder).count() == 0
