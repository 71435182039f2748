"""The reading history and positions in message sequences, against plain Python."""

import json
from collections import Counter
from datetime import date

from orderly import schemas
from orderly.plans import history


def reading(e):
    if not isinstance(e, dict) or not all(isinstance(e.get(k), str) for k in ("id", "kind")):
        return None
    value, time = e.get("value"), e.get("timestamp")
    number = type(value) in (int, float)
    return e["id"], e["kind"], float(value) + 0.0 if number else None, time if type(time) is int else None


def test_history_counts_every_distinct_reading(spark, tmp_path):
    a = {"id": "a", "kind": "t", "value": 1, "timestamp": 86_400_000}
    b = {"id": "b", "kind": "t", "value": -0.0, "timestamp": -1}
    c = {"id": "c", "kind": "t", "value": "n/a", "timestamp": 1.5}
    # Made-up payloads and uploads for the test.
    payloads = [json.dumps(a), json.dumps([a, b, 7]), json.dumps(a) + json.dumps(b), "", "7", "[]", None]
    bodies = [json.dumps([dict(a, value=1.0), dict(b, value=0)]), json.dumps([c, {"id": "x"}]), json.dumps(c) + " x", json.dumps(c)]
    records = [("t", 0, i, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)]
    topics = spark.createDataFrame(records, "topic string, partition int, offset long, value binary")
    topics.write.parquet(f"{tmp_path}/kafka_records.parquet")
    files = spark.createDataFrame([(str(i), None, body) for i, body in enumerate(bodies)], schemas.READING_FILES)
    files.write.parquet(f"{tmp_path}/reading_files.parquet")

    got = {tuple(r) for r in history.reading_history(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {
        ("a", "t", 1.0, 86_400_000, date(1970, 1, 2), 2, 1), ("b", "t", 0.0, -1, date(1969, 12, 31), 1, 1),
        ("c", "t", None, None, None, 0, 2),
    }
    rejected = spark.read.parquet(f"{tmp_path}/out/input/sink=quarantine")
    assert {(r.origin, None if r.raw is None else bytes(r.raw).decode()) for r in rejected.collect()} == {
        ("t/0/2", payloads[2]), ("t/0/3", ""), ("t/0/6", None), ("2", bodies[2])
    }


def test_history_of_the_tables(spark, sf0001):
    found = {"topic": Counter(), "file": Counter()}
    texts = [("topic", r.value) for r in spark.read.parquet(f"{sf0001}/kafka_records.parquet").select("value").collect()]
    texts += [("file", r.body) for r in spark.read.parquet(f"{sf0001}/reading_files.parquet").select("body").collect()]
    for source, text in texts:
        try:
            parsed = json.loads(text.decode() if source == "topic" else text)
        except (ValueError, AttributeError):
            continue
        found[source].update(filter(None, map(reading, parsed if isinstance(parsed, list) else [parsed])))
    got = {tuple(r)[:4]: (r.topic_copies, r.file_copies) for r in history.reading_history(spark, sf0001).collect()}
    assert got == {key: (found["topic"][key], found["file"][key]) for key in found["topic"] | found["file"]}
