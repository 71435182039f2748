"""Quality figures against a plain count over each text."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderly.llm.repetition import Rules, measure, quality

RULES = Rules(min_words=3, repeated_chars=((2, 0.5), (4, 0.3)), repeated_line_chars=0.3)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words, n):
    """The places of words inside n-word windows found twice or more."""
    windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    seen = Counter(windows)
    return {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(n)}


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    dup = [line for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]]
    total = max(1, sum(map(len, words)))
    n_repeat = len(repeated_words(words, 3))
    shares = {n: sum(len(words[i]) for i in repeated_words(words, n)) / total for n in (2, 4)}
    line_share = sum(len(w) for line in dup for w in WORD.findall(line)) / total
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 3 or 100 * n_repeat > 50 * len(words)
    kept = not (failed or shares[2] > 0.5 or shares[4] > 0.3 or line_share > 0.3 or symbols > 0.1 * len(words))
    return [len(words), sum(map(len, words)), symbols, len(dup), n_repeat, failed, kept, shares[2], shares[4], line_share]


texts = st.lists(st.none() | st.text(st.sampled_from("ab \n\té# 日"), max_size=60), max_size=6)


@given(texts)
@settings(max_examples=400, deadline=None)
def test_figures_equal_a_plain_count(column):
    found = measure(pa.array(column, pa.string()), RULES)
    for i, text in enumerate(column):
        assert [v[i] for v in found.values()] == plain(text)


def test_rows_and_other_columns_stay(make_docs):
    long = "one two three four five six seven. " * 2000
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, None), (None, ""), (3, long)]
    docs = make_docs(rows).selectExpr("*", "'x' AS quality", "1 AS kept")
    found = quality(docs, RULES)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept", "quality"]
    assert sorted((r.doc_id or 0, r.text or "", r.quality.kept) for r in found.collect()) == sorted(
        (i or 0, t or "", plain(t)[6]) for i, t in rows
    )
    assert quality(docs.limit(0)).count() == 0
