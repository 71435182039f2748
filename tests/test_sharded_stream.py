"""The sharded stream's reader and writer, against a small stream kept in files."""

import hashlib
import json
import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from orderly.sources.kinesis import END, Shard, lanes, micros

TOP = 2**128
START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def shard(name, low, high, parents=(), closed=False):
    """A shard for keys whose hash starts with the hex digits from ``low`` to ``high``."""
    return Shard(name, low * TOP // 16, (high + 1) * TOP // 16 - 1, parents, closed)


# A splits into C and D after 30 s; B and D merge into E after 60 s.
CHANGES = [
    (0, [shard("A", 0, 7), shard("B", 8, 15)]),
    (30, [shard("A", 0, 7, (), True), shard("B", 8, 15), shard("C", 0, 3, ("A",)), shard("D", 4, 7, ("A",))]),
    (60, [shard("A", 0, 7, (), True), shard("B", 8, 15, (), True), shard("C", 0, 3, ("A",)), shard("D", 4, 7, ("A",), True), shard("E", 4, 15, ("B", "D"))]),
]


def arrived(n, total=90):
    return START + timedelta(seconds=90 * n / total)


def shards_at(seconds):
    return [s for t, s in CHANGES if t <= seconds][-1]


def made_up_records(total):
    """Records of 7 keys, one after another, with the open shard that takes each."""
    for n in range(total):
        key = f"gateway-{n % 7}"
        number = int.from_bytes(hashlib.md5(key.encode()).digest())
        open_shards = [s for s in shards_at(90 * n / total) if not s.closed]
        yield next(s.id for s in open_shards if s.first_hash <= number <= s.last_hash), key, n


def client_factory(folder, total=90):
    """Clients of a stream that has grown by ``step`` seconds each time it is asked for the time, up to ``until``."""
    rows = list(made_up_records(total))

    class Client:
        def __init__(self, options):
            self.now, self.step, self.until = (int(options.get(k, d)) for k, d in (("from", 90), ("step", 0), ("until", 90)))
            self.rejects = options.get("rejects") == "some"
            self.refused = set()

        def list_shards(self, stream):
            return shards_at(self.now)

        def settled_until(self, stream):
            self.now = min(self.now + self.step, self.until)
            return micros(START + timedelta(seconds=self.now)) - 1

        def records(self, stream, shard, since):
            for name, key, n in rows:
                if name == shard and (since is None or micros(arrived(n, total)) >= since):
                    yield {"sequence_number": f"{n:056}", "partition_key": key, "data": b"\xffn=%d" % n, "approximate_arrival_timestamp": arrived(n, total)}

        def put_records(self, stream, records):
            failed = [i for i, r in enumerate(records) if self.rejects and r["sequence_number"][-1] == "3" and r["sequence_number"] not in self.refused]
            self.refused |= {records[i]["sequence_number"] for i in failed}
            kept = [{**r, "data": r["data"].decode(), "approximate_arrival_timestamp": None} for i, r in enumerate(records) if i not in failed]
            with open(f"{folder}/{stream}-{datetime.now().timestamp():.6f}-{uuid.uuid4().hex}", "w") as file:
                json.dump(kept, file)
            return failed

    return Client


def put(folder):
    return [r for name in sorted(os.listdir(folder)) if name.startswith("out-") for r in json.load(open(f"{folder}/{name}"))]


def test_related_shards_are_divided_by_key_hashes():
    found = lanes(shards_at(60), {}, {"A": END, "B": END, "C": 5, "D": END, "E": 5})
    assert [[s.shard.id for s in lane.stretches] for lane in found] == [["A", "C"], ["A", "D", "E"], ["B", "E"]]
    assert [[s.shard.id for s in lane.stretches] for lane in lanes(shards_at(60), {"A": END, "B": END, "D": END, "C": 5, "E": 5}, {"A": END, "B": END, "D": END, "C": 9, "E": 9})] == [["C"], ["E"]]
