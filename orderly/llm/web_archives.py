"""Legacy ARC web archives converted to WARC.

An ARC file begins with a version block that names the fields of its record
headers.  Each record is one header line followed by as many bytes as the line
declares.  The converter reads both versions of the format, plain or compressed, and
writes for each record the WARC headers that ARC lacks: an identifier, an ISO time, a
record type, and digests.

A payload found several times is stored once.  The record with the largest id keeps
it, and the others become revisits of that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.session import new_run_dir, ship_package

#: Header fields after the URL, by version.  A URL may contain spaces, so fields are counted from the line's end.
ARC_FIELDS = {
    "1": ("ip", "date", "type", "length"),
    "2": ("ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}


class Record(NamedTuple):
    url: str
    ip: str
    date: str
    type: str
    content: bytes


def opened(path: str) -> BinaryIO:
    """A file on any storage that Arrow reaches, decompressed if its name ends in .gz."""
    store, name = fs.FileSystem.from_uri(path)
    source = store.open_input_stream(name, compression=None)
    return io.BufferedReader(gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source, 1 << 20)


def _line(source: BinaryIO) -> bytes:
    """The next line that isn't empty, or nothing at the end."""
    while (line := source.readline()) in (b"\n", b"\r\n"):
        pass
    return line.rstrip(b"\r\n")


def read_arc(source: BinaryIO) -> Iterator[Record]:
    """The records of an ARC file, without its version block."""
    first = _line(source)
    if not first:
        return
    if not first.startswith(b"filedesc:"):
        raise ValueError("an ARC file begins with a version block")
    version = source.read(int(first.rsplit(b" ", 1)[1])).split(b" ", 1)[0].decode()
    names = ARC_FIELDS[version]
    while line := _line(source):
        url, *values = line.decode("utf-8", "surrogateescape").rsplit(" ", len(names))
        fields = dict(zip(names, values, strict=True))
        length = int(fields["length"])
        content = source.read(length)
        if len(content) < length:
            raise ValueError(f"the record of {url} ends after {len(content)} of {length} bytes")
        yield Record(url, fields["ip"], fields["date"], fields["type"], content)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its last empty line, and the payload.  Other content has no head."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, gap, payload = content.partition(b"\r\n\r\n")
    return head + gap, payload


def header(head: bytes, name: str) -> str | None:
    """The value of a header field."""
    for line in head.split(b"\r\n")[1:]:
        field, _, value = line.partition(b":")
        if field.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "surrogateescape")
    return None


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(url: str, date: str, id: int | None) -> str:
    """An identifier that is the same whenever an archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{id}/{url}'.encode('utf-8', 'surrogateescape'))}>"


def iso_time(date: str) -> str:
    """A 14-digit ARC date in WARC's format."""
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(record: Record, id: int | None, original: int | None, original_id: str | None) -> bytes:
    """A compressed WARC record: a revisit without payload if ``original_id`` is given, else the whole content."""
    head, payload = split_http(record.content)
    kind = "revisit" if original_id else "response" if head else "resource"
    block = head if original_id else record.content
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(record.url, record.date, id),
        "WARC-Date": iso_time(record.date),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response" if head else record.type,
        "Content-Length": str(len(block)),
    }
    if id is not None:
        fields["X-Source-Id"] = str(id)
    if original_id:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original_id,
            "X-Payload-Length": str(len(payload)),
        }
        if original is not None:
            fields["X-Refers-To-Source-Id"] = str(original)
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogateescape") + block + b"\r\n\r\n", 5, mtime=0)


def read_warc(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record."""
    while _line(source):
        fields = {}
        while line := source.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode()] = value.strip().decode("utf-8", "surrogateescape")
        yield fields, source.read(int(fields["Content-Length"]))


def convert(archives: DataFrame, id_field: str = "X-Page-Id", least_bytes: int = 0) -> DataFrame:
    """Convert ARC files and return the paths of the new WARC files: ``path``.

    ``archives`` has a column ``path``; other columns are ignored, and a repeated path
    is converted once.  The id of a record is the number in its HTTP field ``id_field``, if it
    has one.  Among records with equal payloads of at least ``least_bytes`` bytes, that
    with the largest id keeps the payload; one without an id does only if none has any.
    An empty table gives no files.
    """
    spark = archives.sparkSession
    folder = new_run_dir(spark, "warc")
    ship_package(spark)
    paths = archives.select("path").where("path IS NOT NULL").distinct()
    tasks = max(1, min(paths.count(), 100_000))  # the rows are tiny, the files aren't
    paths = paths.repartitionByRange(tasks, "path")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for place, record in enumerate(read_arc(opened(path))):
                    head, payload = split_http(record.content)
                    id = int(found) if (found := header(head, id_field)) else None
                    if len(payload) >= least_bytes:
                        rows.append((path, place, digest(payload), id, record_id(record.url, record.date, id)))
                names = ["path", "place", "digest", "id", "record_id"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)], names)

    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    found = paths.mapInArrow(summarise, "path string, place long, digest string, id long, record_id string")
    found.write.parquet(f"{folder}/records")
    found = spark.read.parquet(f"{folder}/records")
    kept = found.groupBy("digest").agg(F.max(F.struct("id", "path", "place", "record_id")).alias("kept"), F.count("*").alias("n"))
    revisits = found.join(kept.where("n > 1"), "digest").where("path <> kept.path OR place <> kept.place")
    # As many entries as the file has records.
    revisits = revisits.groupBy("path").agg(F.collect_list(F.struct("place", "kept.id", "kept.record_id")).alias("revisits"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                originals = {r["place"]: (r["id"], r["record_id"]) for r in known or ()}
                target = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
                store, name = fs.FileSystem.from_uri(target)
                with store.open_output_stream(name, compression=None) as sink:
                    for place, record in enumerate(read_arc(opened(path))):
                        id = header(split_http(record.content)[0], id_field)
                        sink.write(warc_record(record, int(id) if id else None, *originals.get(place, (None, None))))
                yield pa.record_batch([pa.array([target])], ["path"])

    todo = paths.join(revisits, "path", "left").repartitionByRange(tasks, "path")
    todo.mapInArrow(write, "path string").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def records(files: DataFrame) -> DataFrame:
    """The records of WARC files: ``id, url, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are those of the full payload, also for revisits, which refer to
    the id of the record that has it.
    """
    ship_package(files.sparkSession)
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for fields, block in read_warc(opened(path)):
                    payload = split_http(block)[1]
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(fields["X-Payload-Length"]) if revisit else len(payload)
                    found = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload)
                    ids = (int(v) if (v := fields.get(k)) else None for k in ("X-Source-Id", "X-Refers-To-Source-Id"))
                    own, original = ids
                    rows.append((own, fields["WARC-Target-URI"], size, found, fields["WARC-Type"], original))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    tasks = max(1, min(files.count(), 100_000))
    return files.select("path").repartitionByRange(tasks, "path").mapInArrow(read, schema)
