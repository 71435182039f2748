"""Decoding, parsing and classifying text, checked against plain Python on whole tables."""

import json

import pytest
from pyspark.sql import functions as F
from orderly.functions.text import normalize_tag_line, parse_tag_line, utf8_text
from orderly.schemas import KAFKA_RECORDS, KINESIS_RECORDS, READING_FILES
from orderly.sources import reading_files as RF


def py_parse(line):
    pairs, malformed = {}, False
    for seg in line.split("|"):
        if not seg:
            continue
        tag, eq, value = seg.partition("=")
        if not eq or not tag:
            malformed = True
            continue
        if tag in pairs:
            del pairs[tag]
            pairs_order = list(pairs)
            pairs = {k: pairs[k] for k in pairs_order}
        pairs[tag] = value
    return pairs, malformed


def py_normalize(line):
    first, last = [], {}
    for seg in line.split("|"):
        tag, eq, value = seg.partition("=")
        if not seg or not eq or not tag:
            continue
        if tag not in last:
            first.append(tag)
        last[tag] = value
    return "|".join(f"{t}={last[t]}" for t in first)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tag_lines_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    df = spark.read.schema(KINESIS_RECORDS).parquet(f"{folder}/kinesis_records.parquet")
    text = utf8_text(F.col("data"))
    out = df.select("data", parse_tag_line(text).alias("p"), normalize_tag_line(text).alias("n")).collect()
    for r in out:
        line = bytes(r.data).decode("utf-8", "replace")
        pairs, malformed = py_parse(line)
        assert r.p.msg == pairs and r.p.malformed == malformed and r.p.n_pairs == len(pairs)
        assert r.n == py_normalize(line)


def test_normalizing_twice_changes_nothing(spark, sf001):
    df = spark.read.schema(KINESIS_RECORDS).parquet(f"{sf001}/kinesis_records.parquet")
    once = normalize_tag_line(utf8_text(F.col("data")))
    twice = normalize_tag_line(once)
    parsed = parse_tag_line(once)
    assert df.filter((once != twice) | parsed["malformed"]).count() == 0


def py_kind(b):
    if b is None:
        return "null"
    if len(b) == 0:
        return "empty"
    try:
        text = bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        v = json.loads(text)
    except ValueError:
        return "text"

    def reading(o):
        return isinstance(o, dict) and isinstance(o.get("id"), str) and isinstance(o.get("kind"), str)

    if reading(v):
        return "reading"
    if isinstance(v, list) and all(reading(e) for e in v):
        return "batch"
    return "json_other"


def py_number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def py_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_file_readings_match_python(spark, odd):
    files = spark.read.schema(READING_FILES).parquet(f"{odd}/reading_files.parquet")
    got = sorted(tuple(r) for r in RF.file_readings(files).collect())
    expected, bad = [], []
    for r in files.collect():
        try:
            arr = json.loads(r.body)
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            bad.append(r.file_name)
            continue
        for i, e in enumerate(arr):
            if isinstance(e, dict):
                sid = e.get("id") if isinstance(e.get("id"), str) else None
                kind = e.get("kind") if isinstance(e.get("kind"), str) else None
                expected.append((r.file_name, i, sid, kind, py_number(e.get("value")), py_int(e.get("timestamp"))))
    assert got == sorted(expected)
    assert sorted(r.file_name for r in RF.file_problems(files).filter("reason = 'unparsable'").collect()) == sorted(bad)
