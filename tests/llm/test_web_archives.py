"""ARC files made for the test, converted and read back."""

import base64
import gzip
import hashlib
import io

import pytest

from orderly.llm.web_archives import convert, read_arc, records

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def arc(pages, version):
    block = f"{version} 0 test\n{FIELDS[version]}\n".encode()
    out = b"filedesc://x 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(block), block)
    for id, url, payload in pages:
        head = b"HTTP/1.0 200 OK\r\n" + (b"X-Page-Id: %d\r\n" % id if id is not None else b"") + b"\r\n"
        more = " 200 - - 0 x" if version == 2 else ""
        out += f"{url} 192.0.2.1 20200102030405 text/html{more} {len(head) + len(payload)}\n".encode() + head + payload + b"\n"
    return out


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", b"same"), (2, "http://b/", b""), (3, "http://c/", b"\r\n\r\nWARC/1.0\nx"), (4, "http://é/", b"same"),
             (None, "http://d/", b"same"), (5, "http://e/", b"same"), (6, "http://f/", b""), (7, "http://g/", "日".encode() * 500_000)]
    (tmp_path / "one.arc").write_bytes(arc(pages[:4], 1))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(pages[4:], 2)))
    (tmp_path / "empty.arc").write_bytes(b"")
    paths = [(str(tmp_path / n), n) for n in ("one.arc", "two.arc.gz", "two.arc.gz", "empty.arc")] + [(None, "x")]
    found = records(convert(spark.createDataFrame(paths, "path string, revisits string"))).collect()
    keeper = {b"same": 5, b"": 6}
    expected = []
    for id, url, payload in pages:
        original = keeper.get(payload) if keeper.get(payload) != id else None
        sha = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((id, url, len(payload), sha, "revisit" if original else "response", original))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_damaged_and_missing_archives(spark):
    with pytest.raises(ValueError):
        list(read_arc(io.BytesIO(arc([(1, "u", b"abc")], 1)[:-3])))
    with pytest.raises(ValueError):
        list(read_arc(io.BytesIO(b"no archive")))
    assert records(convert(spark.createDataFrame([], "path string"))).count() == 0
