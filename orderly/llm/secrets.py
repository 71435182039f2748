"""Secrets in whole texts: passwords, keys and tokens, found with a trigram index.

Each slice of texts is indexed by the trigrams that the rules need.  A rule's
expression then runs only over the texts that its trigram query leaves.  Rules
without any trigram that a match must have run over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderly.llm.trigrams import TrigramIndex, required
from orderly.llm.words import slices, text_bytes
from orderly.session import ship_package


class Rule(NamedTuple):
    """A kind of secret.  Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

FOUND = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))


@cache
def _prepared(rules: tuple[Rule, ...]) -> tuple[list[re.Pattern], TrigramIndex]:
    compiled = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)) for r in rules]
    return compiled, TrigramIndex([required(r.pattern) for r in rules])


def scan(column: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """The secrets of each text by start, then in the rules' order; positions count characters, the end is exclusive."""
    patterns, index = _prepared(rules)
    texts: dict[int, str] = {}
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    for order, (rule, pattern, maybe) in enumerate(zip(rules, patterns, index.candidates(text_bytes(column)), strict=True)):
        for i in maybe.nonzero()[0].tolist():
            if i not in texts:
                texts[i] = column[i].as_py() or ""
            for match in pattern.finditer(texts[i]):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[i].append((match.start(), order, match.end()))
    return [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(some)] for some in found]


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with an array column ``secrets`` of ``kind, start, end`` in place of the text.

    Matches of one kind don't overlap; those of different kinds may.  A null text
    has none, like an empty one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, place):
            kept = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scan(batch.column(place), rules), kind)], [*names, "secrets"])

    docs = docs.drop("secrets")
    place = docs.columns.index(text)
    names = [c for c in docs.columns if c != text]
    ship_package(docs.sparkSession)
    fields = [f for f in docs.schema.fields if f.name != text]
    return docs.mapInArrow(find, T.StructType([*fields, T.StructField("secrets", FOUND)]))
