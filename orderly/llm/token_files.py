"""Token ids of a text collection in files for model training.

A set of files holds the ids of all texts, one after another in order of id, cut
into sequences of equal length.  Each part has two Arrow IPC files:

* ``*.sequences.arrow``: columns ``tokens`` and ``mask``, fixed-size lists in
  batches of equal size.  Any sequence is found by arithmetic and read without
  copying, from a memory map if the file is local.  The mask is false on the
  padding after the part's last token.
* ``*.texts.arrow``: the id of each text, its first token's position in the
  part, and its number of tokens.

The table ``manifest`` in the same folder lists the parts that count.  A task that
is run again writes files of a new name, so a lost executor leaves at most some
files that nothing refers to.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderly.llm.encoding import encoder
from orderly.llm.words import text_bytes
from orderly.session import ship_package

#: Sequences in each batch of a file.
BATCH_ROWS = 512

MANIFEST = pa.schema(
    [("part", pa.int32()), ("sequences", pa.string()), ("texts", pa.string()), ("n_texts", pa.int64()), ("n_tokens", pa.int64())]
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Packs ids into equal-length sequences and writes them as an Arrow file."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self.length, self.held, self.size = length, [], 0
        self.dtype = dtype
        self.block = length * BATCH_ROWS
        self.schema = pa.schema(
            [("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))],
            metadata={"batch_rows": str(BATCH_ROWS)},
        )
        store, name = _open(path)
        self.sink = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.size += len(ids)
        if self.size >= self.block:
            ids = np.concatenate(self.held)
            whole = len(ids) // self.block * self.block
            for at in range(0, whole, self.block):
                self._write(ids[at : at + self.block], self.block)
            self.held, self.size = [ids[whole:].copy()], len(ids) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.held)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of one part."""

    def __init__(self, path: str):
        store, name = _open(path)
        self.source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("tokens").type.list_size
        self.rows = int(self.file.schema.metadata[b"batch_rows"])

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The tokens and the mask of sequence i, without a copy."""
        batch, row = self.file.get_batch(i // self.rows), i % self.rows
        tokens, mask = (batch.column(c).slice(row, 1).flatten() for c in (0, 1))
        return tokens.to_numpy(), mask

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from position start to position stop of the part."""
        block, parts = self.length * self.rows, []
        for b in range(start // block, -(-stop // block)):
            values = self.file.get_batch(b).column(0).flatten().to_numpy()
            parts.append(values[max(0, start - b * block) : stop - b * block])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint16), *parts])

    def close(self) -> None:
        self.source.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of every text in ascending order of id, each text followed by ``end_id``.

    ``folder`` must be new and on storage that all executors share.  A null text
    counts as empty and has only the end id.  Rows with a null id come first;
    rows with the same id lie side by side, in any order.  Other columns are
    ignored.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        tokens = encoder(tokenizer)
        sequences, index = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            if sequences is None:
                small = max(tokens.size, end_id + 1) <= 1 << 16
                sequences = SequenceWriter(f"{name}.sequences.arrow", length, np.dtype(np.uint16 if small else np.uint32))
            found = tokens.encode(text_bytes(batch.column(1)))
            sequences.add(np.insert(found.ids, np.cumsum(found.counts), end_id))
            index.append((batch.column(0), found.counts + 1))
        if sequences is None:
            return
        sequences.close()
        sizes = np.concatenate([n for _, n in index])
        ids = pa.chunked_array([i for i, _ in index])
        texts = pa.table({"id": ids, "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
        store, path = _open(f"{name}.texts.arrow")
        with store.open_output_stream(path) as sink, pa.ipc.new_file(sink, texts.schema) as file:
            file.write_table(texts)
        part = {"part": TaskContext.get().partitionId(), "sequences": f"{name}.sequences.arrow", "texts": f"{name}.texts.arrow"}
        yield pa.RecordBatch.from_pylist([part | {"n_texts": len(sizes), "n_tokens": int(sizes.sum())}], MANIFEST)

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.select(id, text).repartitionByRange(F.col(id)).sortWithinPartitions(id)
    ordered.mapInArrow(write, from_arrow_schema(MANIFEST)).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id: str = "doc_id", id_type: str = "long") -> DataFrame:
    """One row per text, from the files: ``id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all texts before it in the whole collection.  The
    checksum is that of the text's ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/manifest")  # one row per part: a short list
    parts = parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = _open(part["texts"])
                with store.open_input_file(path) as source:
                    texts = pa.ipc.open_file(source).read_all()
                file = SequenceFile(part["sequences"])
                for some in texts.to_batches(max_chunksize=10_000):
                    start, size = (some.column(c).to_numpy() for c in (1, 2))
                    sums = [zlib.crc32(file.tokens(a, a + n).astype("<u4")) for a, n in zip(start.tolist(), size.tolist())]
                    yield pa.record_batch(
                        [some.column(0), pa.array(start + part["start"]), some.column(2), pa.array(sums, pa.int64())],
                        names=[id, "start", "n_tokens", "ids_crc32"],
                    )
                file.close()

    tasks = max(1, spark.read.parquet(f"{folder}/manifest").count())  # a task per part; the rows themselves are tiny
    spread = parts.select("part", "sequences", "texts", "start").repartitionByRange(tasks, "part")
    return spread.mapInArrow(read, f"`{id}` {id_type}, start long, n_tokens long, ids_crc32 long")
