"""Column expressions for payload text and pipe-joined ``name=value`` lines.

Everything here is a native Spark expression (string functions and
higher-order functions over arrays and maps), so it runs inside the JVM with
the rest of the plan; no row ever goes through Python.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_SEP = "|"
KV_SEP = "="


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each ill-formed part with U+FFFD.

    Spark's replacement follows Unicode's maximal-subpart practice, the same
    rule as Python's ``bytes.decode("utf-8", "replace")``.  Null stays null.
    """
    return F.make_valid_utf8(payload.cast("string"))


def utf8_valid(payload: Column) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(payload.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes for a message value."""
    return F.encode(text, "UTF-8")


def field_pair(name: str, value: Column) -> Column:
    """``name=value`` in the engine's default text form, or null when value is null."""
    return F.concat(F.lit(name + KV_SEP), value.cast("string"))


def record_line(fields: Sequence[tuple[str, Column]], sep: str = PAIR_SEP) -> Column:
    """Join ``name=value`` pairs of the given fields with ``sep``; null fields drop out.

    Numbers use Spark's cast to string (``90.5``, ``1.0E7``); strings are
    written as they are, with no escaping.  All fields null gives ``''``.
    """
    return F.concat_ws(sep, *[field_pair(n, c) for n, c in fields])


def pair_line(key: Column, value: Column) -> Column:
    """``('key', value)``; nulls are written as ``None``, and the key is not escaped."""
    quoted = F.coalesce(F.concat(F.lit("'"), key, F.lit("'")), F.lit("None"))
    return F.concat(F.lit("("), quoted, F.lit(", "), F.coalesce(value.cast("string"), F.lit("None")), F.lit(")"))


def map_line(msg: Column, sep: str = PAIR_SEP) -> Column:
    """``tag=value`` entries of a string map, in stored entry order.

    Entries with a null value are left out; an empty map gives ``''``.
    """
    kept = F.filter(F.map_entries(msg), lambda e: e["value"].isNotNull())
    return F.array_join(F.transform(kept, lambda e: F.concat(e["key"], F.lit(KV_SEP), e["value"])), sep)


def split_pairs(line: Column, sep: str = PAIR_SEP) -> Column:
    """Parse a ``tag=value`` line into an array of ``struct(tag, value, ok)``.

    Empty segments are skipped.  A segment splits at its first ``=``: the value
    may itself contain ``=``.  Nothing is trimmed.  ``ok`` is false for a
    segment with no ``=`` or with an empty tag.
    """
    pattern = "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep
    segs = F.filter(F.split(line, pattern), lambda s: F.length(s) > 0)

    def to_pair(s: Column) -> Column:
        at = F.instr(s, KV_SEP)
        return F.struct(
            F.when(at > 1, F.substring(s, F.lit(1), at - 1)).alias("tag"),
            F.when(at > 1, F.substring(s, at + 1, F.lit(1 << 30))).alias("value"),
            (at > 1).alias("ok"),
        )

    return F.transform(segs, to_pair)


def _fold_pairs(pairs: Column) -> Column:
    """One left fold over parsed pairs: ``struct(tags, vals, bad)``.

    ``tags`` holds each well-formed tag once, in first-seen order, and
    ``vals`` its last value; ``bad`` is true when any segment was malformed.
    The pairs array is evaluated once; the lambdas only touch the fold's
    accumulator (higher-order functions are interpreted, and an expression
    referenced inside a lambda would be re-evaluated for every element).
    """
    empty = F.array().cast("array<string>")
    init = F.struct(empty.alias("tags"), empty.alias("vals"), F.lit(False).alias("bad"))

    def merge(acc: Column, p: Column) -> Column:
        at = F.array_position(acc["tags"], p["tag"]).cast("int")
        replaced = F.transform(acc["vals"], lambda v, i: F.when(i == at - 1, p["value"]).otherwise(v))
        tags = F.when(~p["ok"] | (at > 0), acc["tags"]).otherwise(F.concat(acc["tags"], F.array(p["tag"])))
        vals = (
            F.when(~p["ok"], acc["vals"])
            .when(at > 0, replaced)
            .otherwise(F.concat(acc["vals"], F.array(p["value"])))
        )
        return F.struct(tags.alias("tags"), vals.alias("vals"), (acc["bad"] | ~p["ok"]).alias("bad"))

    return F.aggregate(pairs, init, merge)


def parse_tag_line(line: Column, sep: str = PAIR_SEP) -> Column:
    """``struct(msg map, n_pairs int, malformed boolean)`` parsed from a line.

    A repeated tag keeps its last value.  A non-empty segment with no ``=`` or
    an empty tag is dropped and marks the line malformed.  Null or empty text
    gives an empty map.
    """
    folded = _fold_pairs(split_pairs(F.coalesce(line, F.lit("")), sep))
    return F.aggregate(
        F.array(folded),
        F.lit(None).cast("struct<msg:map<string,string>,n_pairs:int,malformed:boolean>"),
        lambda _, f: F.struct(
            F.map_from_arrays(f["tags"], f["vals"]).alias("msg"),
            F.size(f["tags"]).cast("int").alias("n_pairs"),
            f["bad"].alias("malformed"),
        ),
    )


def normalize_tag_line(line: Column, sep: str = PAIR_SEP) -> Column:
    """Canonical form of a line: one pair per tag, first-seen order, last value."""
    folded = _fold_pairs(split_pairs(F.coalesce(line, F.lit("")), sep))
    return F.aggregate(
        F.array(folded),
        F.lit(None).cast("string"),
        lambda _, f: F.array_join(F.zip_with(f["tags"], f["vals"], lambda t, v: F.concat(t, F.lit(KV_SEP), v)), sep),
    )
