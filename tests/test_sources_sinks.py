"""Literal-row tables, JSON array files on disk, print sinks."""

import json
import os
import pickle
import tempfile

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from orderly.plans import files as file_plans
from orderly.schemas import KEYED_COUNTS, SIMPLE_ROWS
from orderly.plans.streams import running_total_print
from orderly.sinks.console import cast_to, print_table
from orderly.sources import reading_files as RF
from orderly.sources.tables import keyed_counts, table_from_rows


def test_table_from_rows_infers_types_and_refuses_bare_dicts(spark):
    df = table_from_rows(spark, [(1, "Hi"), (2, "Hello")], ["id", "data"])
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("id", "bigint"), ("data", "string")]
    with pytest.raises(TypeError):
        table_from_rows(spark, [({"49": "1049"},)], ["msg"])


def test_cast_to_declared_schema_and_print(spark, capfd):
    df = table_from_rows(spark, [(1, "Hi"), (2, None)], ["a", "b"])
    typed = cast_to(df, SIMPLE_ROWS)
    assert typed.columns == ["id", "data"]
    print_table(df, SIMPLE_ROWS)
    assert capfd.readouterr().out.splitlines() == ["+I[1, Hi]", "+I[2, null]"]


def test_every_running_total_is_printed_to_standard_output(spark, sf0001, capfd):
    lines = [r.line for r in running_total_print(spark, sf0001).collect()]
    assert len(lines) == keyed_counts(spark, sf0001).count()
    assert sorted(capfd.readouterr().out.splitlines()) == sorted(lines)


def test_printed_lines_reach_the_program_in_less_than_half_their_size(spark, tmp_path, capfd, monkeypatch):
    rows = [(seq, f"key-{seq % 3}", 1) for seq in range(6000)]
    spark.createDataFrame(rows, KEYED_COUNTS).write.parquet(f"{tmp_path}/keyed_counts.parquet")
    received = []

    def counted(fetch):
        def fetch_and_count(*args, **kwargs):
            for item in fetch(*args, **kwargs):
                received.append(len(pickle.dumps(item)))
                yield item

        return fetch_and_count

    for kind in (RDD, type(spark.range(1))):
        monkeypatch.setattr(kind, "toLocalIterator", counted(kind.toLocalIterator))
    running_total_print(spark, str(tmp_path))
    printed = capfd.readouterr().out
    for key in range(3):
        assert [line for line in printed.splitlines() if f"key-{key}" in line] == [f"('key-{key}', {n})" for n in range(1, 2001)]
    assert 0 < sum(received) < len(printed) / 2


def test_json_array_files_read_in_array_order(spark):
    folder = tempfile.mkdtemp(prefix="orderly-json-")
    # Made-up readings for the test, one good file and one truncated file.
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump([{"id": "1", "kind": "t", "value": 1.0, "timestamp": 5},
                   {"id": "1", "kind": "t", "value": 9.5, "timestamp": 6}], fh, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as fh:
        fh.write('[\n  {"id": "2", "kind"')
    files = RF.json_array_files(spark, folder)
    events = file_plans.file_alerts(RF.file_readings(files))
    got = sorted((os.path.basename(r.file_name), r.position, r.emit_idx) for r in events.collect())
    assert got == [("a.json", 0, 1), ("a.json", 1, 0), ("a.json", 1, 1)]
    assert [(os.path.basename(r.file_name), r.body) for r in RF.file_problems(files).collect()] == [("b.json", '[\n  {"id": "2", "kind"')]
    assert events.filter(F.col("record_type") == "alert").first().delta == 8.5
