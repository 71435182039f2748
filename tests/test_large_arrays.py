import json

import numpy as np
import pytest

from orderly.sources import large_arrays as la

# Made-up values with brackets, commas, quotes and backslashes inside strings.
VALUES = [{"a": 'x"],[{', "b": [1, [2, {"c": "\\"}]]}, "é\\\\", [], {}, None, -1.5e3, "\\\"", [[["]"]]], {"a": 'x"],[{'}, "🙂,"]


def read(text, borders):
    """The elements of a text cut at the given places."""
    edges = [0, *borders, len(text)]
    ranges = [la.Range(a, b) for a, b in zip(edges, edges[1:], strict=False)]
    data = np.frombuffer(text, np.uint8)
    reports = [[la.report(iter([data[r.start : r.end]]), s) for s in (la.OUTSIDE, la.INSIDE, la.ESCAPED)] for r in ranges]
    return [e for r in la.chain(ranges, reports) for e in la.elements(lambda at, n: text[at : at + n], len(text), r)]


@pytest.mark.parametrize("layout", [{"indent": 2}, {"separators": (",", ":")}, {"ensure_ascii": False}])
def test_a_cut_at_any_byte_changes_nothing(layout, monkeypatch):
    text = b" \n" + json.dumps(VALUES, **layout).encode() + b"\n"
    for block in (1 << 20, 7):
        monkeypatch.setattr(la, "BLOCK_BYTES", block)
        for cut in range(1, len(text) - 3):
            found = read(text, [cut, cut + 2])
            assert [p for p, _ in found] == list(range(len(VALUES)))
            assert [json.loads(e) for _, e in found] == VALUES


@pytest.mark.parametrize("text", [b"[1, 2", b'[1, "2]', b"[1, 2]]", b"[1] [2]", b"[1] x", b"x [1]", b"[1, ]", b"[, 1]", b'{"a": 1}', b"12", b"", b"[{]"])
def test_incomplete_or_other_files_are_errors(text):
    for cut in range(len(text) + 1):
        with pytest.raises(ValueError):
            read(text, [cut])


def test_an_empty_array_has_no_elements():
    assert read(b" [ \n ] ", [3]) == []


def test_a_file_read_by_many_tasks(spark, tmp_path):
    from orderly.plans.files import large_array_readings

    rows = [{"id": f'"{n}]', "kind": None if n % 5 == 0 else "temp\\", "value": n / 7, "timestamp": n * 10**9} for n in range(500)]
    (tmp_path / "export.json").write_text(json.dumps(rows, indent=1))
    table = large_array_readings(spark, str(tmp_path / "export.json"), range_bytes=1000)
    assert table.rdd.getNumPartitions() > 20
    found = [r.asDict() for r in table.orderBy("position").collect()]
    assert found == [{"position": n} | r for n, r in enumerate(rows)]
