"""Which trigrams a regular expression needs, and an index of texts by trigram.

The expression's syntax tree gives a Boolean query over trigrams that is true for
every text with a match.  Texts for which it is false need no search.  Case is
ignored throughout, which only lets more texts through.
"""

from __future__ import annotations

import re._parser as syntax
from re._constants import AT, BRANCH, IN, LITERAL, MAX_REPEAT, MIN_REPEAT, RANGE, SUBPATTERN
from typing import NamedTuple

import numpy as np

from orderly.llm.words import LOWER, Bytes

#: Sets of possible strings are followed up to this size.
MOST_STRINGS = 32


class Query(NamedTuple):
    """True if all (or any) of the parts are; a part is a trigram or a query.  All of nothing is always true."""

    all: bool
    parts: frozenset


ALWAYS = Query(True, frozenset())


def both(*queries: Query) -> Query:
    parts = frozenset(q for q in queries if q != ALWAYS)
    return next(iter(parts)) if len(parts) == 1 else Query(True, parts)


def either(*queries: Query) -> Query:
    return ALWAYS if ALWAYS in queries else queries[0] if len(set(queries)) == 1 else Query(False, frozenset(queries))


def one_of(strings: set[bytes]) -> Query:
    """True for texts with all trigrams of one of the strings at least."""
    return either(*(both(*(Query(True, frozenset([s[i : i + 3]])) for i in range(len(s) - 2))) for s in strings))


def required(pattern: str) -> Query:
    """The trigrams that every match of a regular expression has."""
    strings, query = _walk(syntax.parse(pattern))
    return both(query, one_of(strings)) if strings is not None else query


def _walk(tree) -> tuple[set[bytes] | None, Query]:
    """All strings that a part can match, if they are few, and a query for the rest."""
    run, query, whole = {b""}, ALWAYS, True
    for kind, value in tree:
        strings, needs = _item(kind, value)
        query = both(query, needs)
        joined = {a + b for a in run for b in strings or ()}
        if 0 < len(joined) <= MOST_STRINGS:
            run = joined
        else:  # the strings so far end here, and new ones begin
            query, run, whole = both(query, one_of(run)), strings or {b""}, False
    return (run, query) if whole else (None, both(query, one_of(run)))


def _item(kind, value) -> tuple[set[bytes] | None, Query]:
    if kind is LITERAL:
        return {chr(value).encode().lower()}, ALWAYS
    if kind is AT:
        return {b""}, ALWAYS
    if kind is IN and all(k is LITERAL or k is RANGE and v[1] - v[0] < MOST_STRINGS for k, v in value):
        codes = {c for k, v in value for c in ([v] if k is LITERAL else range(v[0], v[1] + 1))}
        strings = {chr(c).encode().lower() for c in codes}
        return (strings, ALWAYS) if len(strings) <= 4 else (None, ALWAYS)
    if kind is SUBPATTERN:
        return _walk(value[-1])
    if kind is BRANCH:
        found = [_walk(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found) and all(needs == ALWAYS for _, needs in found):
            strings = set().union(*(strings for strings, _ in found))
            if len(strings) <= MOST_STRINGS:
                return strings, ALWAYS
        return None, either(*(both(needs, one_of(strings) if strings is not None else ALWAYS) for strings, needs in found))
    if kind in (MAX_REPEAT, MIN_REPEAT):
        least, most, inner = value
        strings, needs = _walk(inner)
        if (least, most) == (0, 1) and strings is not None and needs == ALWAYS:
            return strings | {b""}, ALWAYS
        if least == 0:
            return None, ALWAYS
        return None, both(needs, one_of(strings) if strings is not None else ALWAYS)
    return None, ALWAYS


def trigrams(query: Query) -> set[bytes]:
    return set().union(*(trigrams(p) if isinstance(p, Query) else {p} for p in query.parts))


class TrigramIndex:
    """For a fixed set of queries: which texts have each of their trigrams."""

    def __init__(self, queries: list[Query]):
        self.queries = queries
        self.number = {t: i for i, t in enumerate(sorted(set().union(*map(trigrams, queries))))}
        self.table = np.full(1 << 24, -1, np.int16)
        for trigram, i in self.number.items():
            self.table[int.from_bytes(trigram, "big")] = i

    def candidates(self, texts: Bytes) -> list[np.ndarray]:
        """For each query, whether each text may match."""
        n = len(texts.offsets) - 1
        postings = np.zeros((len(self.number), n), bool)
        if len(texts.data) >= 3:
            data = LOWER[texts.data].astype(np.int32)
            found = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            at = np.flatnonzero(found >= 0)
            postings[found[at], np.searchsorted(texts.offsets, at, "right") - 1] = True
        return [self._holds(query, postings, n) for query in self.queries]

    def _holds(self, query: Query, postings: np.ndarray, n: int) -> np.ndarray:
        parts = [self._holds(p, postings, n) if isinstance(p, Query) else postings[self.number[p]] for p in query.parts]
        return (np.logical_and if query.all else np.logical_or).reduce([np.full(n, query.all), *parts])
