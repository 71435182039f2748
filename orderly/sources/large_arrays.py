"""One huge JSON array file read by many tasks.

A byte range of such a file may begin anywhere: inside a string, after a backslash or within nested objects.  So the
file is read twice.  First, every range reports how it would change the state of a parser, for each state that it may begin in.
These short reports are put together from first to last, which gives the true state at each border.  Then every
range finds the elements that begin in it, and reads on beyond its end to complete the last one.
"""

from __future__ import annotations

from ast import literal_eval
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from orderly.session import ship_package

#: Bytes of the file that one task handles, and that it holds at a time.
RANGE_BYTES, BLOCK_BYTES = 64 << 20, 4 << 20

#: Where a range may begin: outside strings, inside one, or inside one after a backslash.
OUTSIDE, INSIDE, ESCAPED = range(3)

QUOTE, BACKSLASH, COMMA, OPEN, CLOSE = b'"\\,[]'
STEP = np.zeros(256, np.int8)
STEP[[*b"[{"]], STEP[[*b"]}"]] = 1, -1


class Marks(NamedTuple):
    """Brackets and commas outside strings: places, bytes, and nesting depths after them; and the state at the end."""

    places: np.ndarray
    kinds: np.ndarray
    depths: np.ndarray
    state: int


class Report(NamedTuple):
    """What a range does to a parser: state and depth after it, and its commas and closing brackets by the depth there."""

    state: int
    depth: int
    commas: dict[int, int]
    closes: dict[int, int]


class Range(NamedTuple):
    """Bytes of the file, and the parser's state, depth and number of elements ended before them."""

    start: int
    end: int
    state: int = OUTSIDE
    depth: int = 0
    ended: int = 0


def marks(data: np.ndarray, state: int, depth: int = 0) -> Marks:
    slashes = np.flatnonzero(data == BACKSLASH)
    if state == ESCAPED:
        slashes = np.insert(slashes, 0, -1)
    # A byte is escaped if an odd number of backslashes stands right before it.
    new = np.append(True, np.diff(slashes) != 1)[: len(slashes)]
    run = slashes[new][np.cumsum(new) - 1]

    def escaped(places: np.ndarray) -> np.ndarray:
        if not len(slashes):
            return np.zeros(len(places), bool)
        last = np.maximum(np.searchsorted(slashes, places) - 1, 0)
        return (slashes[last] == places - 1) & ((places - run[last]) % 2 == 1)

    quotes = np.flatnonzero(data == QUOTE)
    quotes = quotes[~escaped(quotes)]
    places = np.flatnonzero((STEP[data] != 0) | (data == COMMA))
    places = places[(np.searchsorted(quotes, places) + (state != OUTSIDE)) % 2 == 0]
    inside = (len(quotes) + (state != OUTSIDE)) % 2
    after = OUTSIDE if not inside else ESCAPED if escaped(np.array([len(data)]))[0] else INSIDE
    return Marks(places, data[places], depth + np.cumsum(STEP[data[places]], dtype=np.int64), after)


def report(blocks: Iterator[np.ndarray], state: int) -> Report:
    depth, commas, closes = 0, Counter(), Counter()
    for data in blocks:
        found = marks(data, state, depth)
        for counts, chosen in ((commas, found.kinds == COMMA), (closes, STEP[found.kinds] < 0)):
            counts.update(dict(zip(*(x.tolist() for x in np.unique(found.depths[chosen], return_counts=True)), strict=True)))
        state, depth = found.state, int(found.depths[-1]) if len(found.depths) else depth
    return Report(state, depth, dict(commas), dict(closes))


def chain(ranges: list[Range], reports: list[list[Report]]) -> list[Range]:
    """The ranges with the true state at the start of each; an incomplete array is an error."""
    found, state, depth, ended, closed = [], OUTSIDE, 0, 0, 0
    for r, by_state in zip(ranges, reports, strict=True):
        found.append(Range(r.start, r.end, state, depth, ended))
        does = by_state[state]
        ended += does.commas.get(1 - depth, 0)
        closed += does.closes.get(-depth, 0)
        state, depth = does.state, depth + does.depth
    if (state, depth, closed) != (OUTSIDE, 0, 1):
        raise ValueError("the file does not hold one complete JSON array")
    return found


def elements(read: Callable[[int, int], bytes], size: int, r: Range) -> Iterator[tuple[int, bytes]]:
    """Position and text of every element that begins in a range."""
    at, state, depth, position, held = r.start, r.state, r.depth, r.ended, None
    while at < size and (at < r.end or held is not None):
        text = read(at, min(BLOCK_BYTES, (r.end if at < r.end else size) - at))
        found = marks(np.frombuffer(text, np.uint8), state, depth)
        if depth == 0 and text[: found.places[0] if len(found.places) else None].strip():
            raise ValueError("the file holds something beside its JSON array")
        border = ((found.depths == 1) & ((found.kinds == COMMA) | (STEP[found.kinds] > 0))) | ((found.depths == 0) & (found.kinds != COMMA))
        begin = 0
        for place, kind in zip(found.places[border].tolist(), found.kinds[border].tolist(), strict=True):
            if held is not None:
                element = (held + text[begin:place]).strip()
                if element:
                    yield position, element
                elif kind == COMMA or position:
                    raise ValueError(f"element {position} of the JSON array is empty")
            held, begin = None, place + 1
            position += kind == COMMA
            if kind == CLOSE:
                if text[begin:].strip():
                    raise ValueError("the file holds something beside its JSON array")
            elif kind not in (COMMA, OPEN):
                raise ValueError("the file holds another JSON value than an array")
            elif at + place >= r.end:
                return
            else:
                held = b""
        if held is not None:
            held += text[begin:]
        at, state, depth = at + len(text), found.state, int(found.depths[-1]) if len(found.depths) else depth


def large_array(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The elements of a JSON array file: ``position`` (from 0) and ``element`` (its JSON text).

    ``path`` is a local path or a URI that Arrow can open, and every executor must reach it.  The file may be cut anywhere, and
    its layout doesn't matter.  An array that is incomplete, or anything beside it, is an error.  The Spark driver holds one
    short report for each range.
    """
    ship_package(spark)
    store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    size = store.get_file_info(name).size
    ranges = [Range(a, min(a + range_bytes, size)) for a in range(0, size, range_bytes)]

    def reader(file: pa.NativeFile) -> Callable[[int, int], bytes]:
        return lambda at, n: file.read_at(n, at)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with store.open_input_file(name) as file:
            for row in (row for batch in batches for row in batch.to_pylist()):
                blocks = [range(a, min(a + BLOCK_BYTES, row["end"])) for a in range(row["start"], row["end"], BLOCK_BYTES)]
                found = [report((np.frombuffer(file.read_at(len(b), b.start), np.uint8) for b in blocks), s) for s in (OUTSIDE, INSIDE, ESCAPED)]
                yield pa.record_batch([pa.array([row["start"]]), pa.array([repr([tuple(f) for f in found])])], names=["start", "reports"])

    def divided(rows: list[Range]) -> DataFrame:
        table = spark.createDataFrame(rows or [Range(0, 0)], "start long, end long, state int, depth long, ended long")
        return table.repartitionByRange(max(1, len(rows)), "start")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with store.open_input_file(name) as file:
            for row in (Range(**row) for batch in batches for row in batch.to_pylist()):
                for some in in_batches(elements(reader(file), size, row)):
                    places, texts = zip(*some, strict=True)
                    yield pa.record_batch([pa.array(places, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=["position", "element"])

    rows = divided(ranges).mapInArrow(summarise, "start long, reports string").orderBy("start").collect() if ranges else []
    reports = [[Report(*f) for f in literal_eval(r.reports)] for r in rows]
    return divided(chain(ranges, reports)).mapInArrow(extract, "position long, element string")


def in_batches(found: Iterator[tuple[int, bytes]]) -> Iterator[list[tuple[int, bytes]]]:
    """Lists of elements with about ``BLOCK_BYTES`` bytes of text."""
    some, size = [], 0
    for item in found:
        some.append(item)
        size += len(item[1])
        if size >= BLOCK_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some
