"""Running streaming jobs to the end of their input, with stops and restarts.

``run_to_end`` starts a query with ``trigger(availableNow=True)``: it reads
everything available in micro-batches (bounded by the source's per-batch
limit), commits each batch to its checkpoint and stops.  Starting the same
job again on the same checkpoint resumes after the last committed batch, so
"stop, new input arrives, restart" is two calls with a stage in between.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from orderly.sources.replay import file_stream, keyed_slices, stage_slice

#: Rows of one micro-batch of a replayed table, at most.
SLICE_ROWS = 50_000_000

#: Rows of one key in such a micro-batch, at most.
KEY_ROWS = 1_000_000


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None) -> Iterator[int]:
    """Hold ``spark.sql.shuffle.partitions`` at ``n`` while stateful queries start and run.

    A stateful query fixes its number of state partitions in its checkpoint
    when it first runs; the default is the cluster's parallelism, so state is
    spread over every core without hundreds of near-empty state stores on a
    small input.  The previous setting is restored afterwards.
    """
    n = n or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, before)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over all available input, then stop it cleanly."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def replay(
    spark: SparkSession,
    table: DataFrame,
    split_by: str | Column,
    schema: T.StructType,
    run_root: str,
    job: Callable[[DataFrame], DataStreamWriter],
    parts: int = 2,
    order: Sequence[str | Column] = (),
    slice_rows: int = SLICE_ROWS,
    keys: Sequence[str | Column] = (),
    key_rows: int = KEY_ROWS,
    partitions: int | None = None,
) -> None:
    """Replay ``table`` as a stream in the order of ``split_by``, slice after slice.

    There are at least ``parts`` slices, and more where one would hold over
    ``slice_rows`` rows, or over ``key_rows`` of one of the job's ``keys``.  Each is staged as new input, and the job then runs over it as
    one micro-batch.  Every run after the first resumes from the checkpoint and
    carries on with the state from before the stop.  ``order`` sorts the staged files,
    for jobs that pass rows on as they read them.  ``partitions`` is the number of state partitions.
    """
    for number, part in enumerate(keyed_slices(table, split_by, parts, slice_rows, keys, key_rows)):
        stage_slice(part, f"{run_root}/input", number, order)
        with state_partitions(spark, partitions):
            run_to_end(job(file_stream(spark, f"{run_root}/input", schema)), f"{run_root}/checkpoint")


def run_until_idle(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query with a continuous micro-batch trigger until its source has nothing new, then stop.

    For sources whose records keep arriving while the job runs (a live
    stream), where the end of the input is not known when the job starts.
    """
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
