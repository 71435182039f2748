"""Print sinks: every row written as a line to standard output.

Standard output is that of the program that runs the job, so rows come to the Spark driver for it, one partition
after the other.  Tasks write the lines and pack them in compressed blocks; the driver only unpacks and prints them.
Jobs with many rows keep their files as the output and print only where someone reads along.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from orderly.session import ship_package
from orderly.sinks.files import write_batch_once

#: Characters of a block of printed lines, after which the next one begins.
BLOCK_CHARACTERS = 1_000_000


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns by position, cast and renamed to a declared schema."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a sink of {len(schema.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def packed_lines(lines: Iterable[str]) -> Iterator[bytes]:
    """Lines as compressed blocks of text, in their order; a long line is never divided."""
    block: list[str] = []
    size = 0
    for line in lines:
        block.append(f"{line}\n")
        size += len(line) + 1
        if size >= BLOCK_CHARACTERS:
            yield zlib.compress("".join(block).encode())
            block, size = [], 0
    if block:
        yield zlib.compress("".join(block).encode())


def print_rows(rows: DataFrame, line: Callable[[Row], str]) -> None:
    """Print the ``line`` of every row, in the order of the rows."""
    ship_package(rows.sparkSession)
    for block in rows.rdd.mapPartitions(lambda part: packed_lines(map(line, part))).toLocalIterator():
        print(zlib.decompress(block).decode(), end="", flush=True)


def print_table(df: DataFrame, schema: T.StructType | None = None, prefix: str = "+I") -> None:
    """Print every row as ``prefix[v1, v2, ...]``, cast to the sink's declared schema first."""
    rows = cast_to(df, schema) if schema is not None else df
    print_rows(rows, lambda r: f"{prefix}[{', '.join('null' if v is None else str(v) for v in r)}]")


def print_stream(lines: DataFrame, path: str) -> DataStreamWriter:
    """Write every micro-batch of a frame with one text column to ``path``, and print it from there.

    All rows are printed, in full and in their order.  A batch that runs again prints again, but is written once.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print_rows(write_batch_once(batch, path, batch_id), lambda row: str(row[0]))

    return lines.writeStream.foreachBatch(show)
