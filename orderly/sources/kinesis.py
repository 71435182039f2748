"""A sharded record stream (Kinesis-style) as a Spark streaming source and sink.

The service is reached through a *client* object made by a factory on the Spark driver (to list
shards) and on every executor (to read or put records).  ``boto3_client_factory`` builds one over
boto3 when it is installed; any object with the same methods works.

Reading.  Positions are arrival times, so the Spark driver lists shards but reads no records.  The offset of
the stream is ``{shard_id: time}``, or ``"end"`` for a shard that is closed and is read to its end.  It goes to the
query's checkpoint, and a restart resumes right after it.  The default start is the present (``LATEST``);
``TRIM_HORIZON`` starts with the oldest records.

Shards split and merge while the stream is read.  New ones are found with every micro-batch and read from their first record.
If a micro-batch holds a shard and one that it came from, tasks read ranges of key hashes instead of shards: the older
shard to its end, then the newer one.  So the records of a partition key stay in order.

Writing.  Each writer task sends its rows in batches of up to 500 records, all with one partition key per task
(so a task's records land on one shard), or with each row's own (``keys=record``).  It re-sends the
records that the service rejects, with back-off; these then come after the others of their batch.
Caller options override the client defaults (region, endpoint, credentials).
"""

from __future__ import annotations

import hashlib
import sys
import time
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property
from graphlib import TopologicalSorter
from itertools import dropwhile, pairwise, takewhile
from typing import Any, Callable, Iterator, NamedTuple, Protocol, Sequence

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Sources and sinks run inside Python runners that may not have this package
# on their path; the classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "shard_id string, sequence_number string, partition_key string, data binary, approximate_arrival_timestamp timestamp"
)
DEFAULT_OPTIONS = {"region": "us-east-1", "initial_position": "LATEST"}
MAX_PUT_RECORDS = 500


#: The position in a closed shard whose records are all read.
END = "end"


class Shard(NamedTuple):
    """A shard, the range of partition key hashes that it takes, and the shards that it came from."""

    id: str
    first_hash: int
    last_hash: int
    parents: tuple[str, ...] = ()
    closed: bool = False


class StreamClient(Protocol):
    """What the source and sink need from the service."""

    def list_shards(self, stream: str) -> list[Shard]:
        """All shards that still have records or take new ones."""

    def settled_until(self, stream: str) -> int:
        """A time in microseconds up to which no more records will arrive."""

    def records(self, stream: str, shard: str, since: int | None) -> Iterator[dict]:
        """The shard's records in order, from the first that arrived at ``since`` or later (or from the oldest) to the last one present."""

    def put_records(self, stream: str, records: Sequence[dict]) -> list[int]:
        """Put records (``data`` bytes, ``partition_key``); return the indexes rejected."""


def micros(time: datetime) -> int:
    """Microseconds since 1970; a time without a zone is local, as in Spark rows."""
    return (time.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


class Stretch(NamedTuple):
    """Records of a shard that arrived after one position and up to another."""

    shard: Shard
    after: int | None
    upto: int | str

    def read(self, client: StreamClient, stream: str) -> Iterator[dict]:
        records = client.records(stream, self.shard.id, self.after)
        if self.after is not None:
            records = dropwhile(lambda r: micros(r["approximate_arrival_timestamp"]) <= self.after, records)
        if self.upto != END:
            records = takewhile(lambda r: micros(r["approximate_arrival_timestamp"]) <= self.upto, records)
        return records


@dataclass
class Lane(InputPartition):
    """What one task reads: stretches one after another, of these only keys with hashes from ``first_hash`` to ``last_hash``."""

    stretches: list[Stretch]
    first_hash: int
    last_hash: int

    def takes(self, shard: Shard, key: str) -> bool:
        """Whether the shard's record is this lane's.  A hash set by the producer may lie outside the shard and counts as its nearest one."""
        if self.first_hash <= shard.first_hash and shard.last_hash <= self.last_hash:
            return True
        number = int.from_bytes(hashlib.md5(key.encode()).digest())
        return self.first_hash <= min(max(number, shard.first_hash), shard.last_hash) <= self.last_hash


def lanes(shards: Sequence[Shard], start: dict, end: dict) -> list[Lane]:
    """Divide what lies between two offsets among tasks, so that older shards are read before those that came from them."""
    unread = {s.id: s for s in shards if s.id in end and start.get(s.id) != end[s.id]}
    older = {i: [p for p in s.parents if p in unread] for i, s in unread.items()}
    families: dict[str, list[str]] = {}
    for id in TopologicalSorter(older).static_order():
        family = [*dict.fromkeys(x for p in older[id] for x in families[p]), id]
        families.update(dict.fromkeys(family, family))
    found = []
    for family in {id: members for id, members in families.items() if members[-1] == id}.values():
        members = [unread[i] for i in family]
        borders = sorted({s.first_hash for s in members} | {s.last_hash + 1 for s in members})
        for first, after in pairwise(borders):
            own = [Stretch(s, start.get(s.id), end[s.id]) for s in members if s.first_hash < after and first <= s.last_hash]
            if own:
                found.append(Lane(own, first, after - 1))
    return found


class _Reader(DataSourceStreamReader):
    def __init__(self, factory: Callable[[dict], StreamClient], options: dict) -> None:
        self.factory, self.options = factory, {**DEFAULT_OPTIONS, **options}
        self.stream = self.options["stream_name"]

    @cached_property
    def client(self) -> StreamClient:
        return self.factory(self.options)

    def initialOffset(self) -> dict:
        return {} if self.options["initial_position"].upper() == "TRIM_HORIZON" else self.latestOffset()

    def latestOffset(self) -> dict:
        now = self.client.settled_until(self.stream)  # before the shards: those listed as open have no records left out up to then
        return {s.id: END if s.closed else now for s in self.client.list_shards(self.stream)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return lanes(self.client.list_shards(self.stream), start, end)

    def read(self, partition: Lane) -> Iterator[tuple]:
        client = self.factory(self.options)
        for stretch in partition.stretches:
            for r in stretch.read(client, self.stream):
                if partition.takes(stretch.shard, r["partition_key"]):
                    yield (stretch.shard.id, r["sequence_number"], r["partition_key"], r["data"], r["approximate_arrival_timestamp"])


@dataclass
class PutCount(WriterCommitMessage):
    records: int
    retries: int


class _Writer(DataSourceStreamWriter):
    def __init__(self, factory: Callable[[dict], StreamClient], options: dict) -> None:
        self.factory, self.options = factory, {**DEFAULT_OPTIONS, **options}
        self.stream = self.options["stream_name"]
        self.max_attempts = int(self.options.get("max_attempts", "8"))

    def write(self, iterator: Iterator[Any]) -> PutCount:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task_key = self.options.get("partition_key") or f"{self.stream}-{ctx.partitionId() if ctx else 0}"
        own_keys = self.options.get("keys", "task") == "record"
        client = self.factory(self.options)
        sent = retries = 0
        batch: list[dict] = []
        for row in iterator:
            rec = row.asDict()
            data = rec.pop("data")
            rec["data"] = data.encode("utf-8") if isinstance(data, str) else bytes(data)
            rec["partition_key"] = rec["partition_key"] if own_keys else task_key
            batch.append(rec)
            if len(batch) == MAX_PUT_RECORDS:
                retries += self._put(client, batch)
                sent += len(batch)
                batch = []
        if batch:
            retries += self._put(client, batch)
            sent += len(batch)
        return PutCount(sent, retries)

    def _put(self, client: StreamClient, batch: list[dict]) -> int:
        pending, retries = batch, 0
        for attempt in range(self.max_attempts):
            failed = client.put_records(self.stream, pending)
            if not failed:
                return retries
            pending = [pending[i] for i in failed]
            retries += len(pending)
            time.sleep(min(2.0, 0.02 * (2**attempt)))
        raise RuntimeError(f"{len(pending)} records still rejected after {self.max_attempts} attempts")

    def commit(self, messages: list, batchId: int) -> None:
        pass

    def abort(self, messages: list, batchId: int) -> None:
        pass


def stream_source_class(name: str, factory: Callable[[dict], StreamClient]) -> type:
    """A Spark Python data source class named ``name`` that reaches the service through ``factory``."""

    class _Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return RECORD_SCHEMA

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _Reader(factory, dict(self.options))

        def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
            return _Writer(factory, dict(self.options))

    return _Source


def register(spark, name: str, factory: Callable[[dict], StreamClient]) -> str:
    """Register the source/sink with the session under ``name``; returns the format name."""
    from orderly.session import ship_package

    ship_package(spark)
    cloudpickle.register_pickle_by_value(sys.modules[factory.__module__])
    spark.dataSource.register(stream_source_class(name, factory))
    return name


def boto3_client_factory(options: dict) -> StreamClient:
    """A client over boto3 (imported only when used; not available in every environment)."""
    return Boto3StreamClient(options)


class Boto3StreamClient:
    """``StreamClient`` over boto3's Kinesis client.  Records count as settled after ``settle_seconds`` (default 2)."""

    def __init__(self, options: dict) -> None:
        import boto3

        kwargs = {"region_name": options.get("region")}
        if options.get("endpoint"):
            kwargs["endpoint_url"] = options["endpoint"]
        if options.get("access_key_id"):
            kwargs["aws_access_key_id"] = options["access_key_id"]
            kwargs["aws_secret_access_key"] = options.get("secret_access_key")
        self.kinesis = boto3.client("kinesis", **kwargs)
        self.settle = float(options.get("settle_seconds", "2"))

    def list_shards(self, stream: str) -> list[Shard]:
        shards, request = [], {"StreamName": stream}
        while request:
            resp = self.kinesis.list_shards(**request)
            for s in resp["Shards"]:
                parents = tuple(s[k] for k in ("ParentShardId", "AdjacentParentShardId") if s.get(k))
                hashes = (int(s["HashKeyRange"][k]) for k in ("StartingHashKey", "EndingHashKey"))
                shards.append(Shard(s["ShardId"], *hashes, parents, "EndingSequenceNumber" in s["SequenceNumberRange"]))
            request = {"NextToken": resp["NextToken"]} if resp.get("NextToken") else None
        return shards

    def settled_until(self, stream: str) -> int:
        return int((time.time() - self.settle) * 1e6)

    def records(self, stream: str, shard: str, since: int | None) -> Iterator[dict]:
        start = {"ShardIteratorType": "TRIM_HORIZON"} if since is None else {"ShardIteratorType": "AT_TIMESTAMP", "Timestamp": since / 1e6}
        it = self.kinesis.get_shard_iterator(StreamName=stream, ShardId=shard, **start)["ShardIterator"]
        while it:
            resp = self.kinesis.get_records(ShardIterator=it, Limit=10000)
            for r in resp["Records"]:
                yield {
                    "sequence_number": r["SequenceNumber"],
                    "partition_key": r["PartitionKey"],
                    "data": r["Data"],
                    "approximate_arrival_timestamp": r["ApproximateArrivalTimestamp"],
                }
            it = resp.get("NextShardIterator")
            if not resp["Records"] and resp.get("MillisBehindLatest", 0) == 0:
                return

    def put_records(self, stream: str, records: Sequence[dict]) -> list[int]:
        resp = self.kinesis.put_records(
            StreamName=stream, Records=[{"Data": r["data"], "PartitionKey": r["partition_key"]} for r in records]
        )
        return [i for i, r in enumerate(resp["Records"]) if r.get("ErrorCode")]
