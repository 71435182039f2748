"""State that a stopped stream has saved, for a new version of its job to start from.

A checkpoint fixes a query's state layout and its number of state partitions.  A changed job
therefore begins a checkpoint of its own, and takes the old state over as its initial state.
"""

from __future__ import annotations

import json
from typing import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def state_names(spark: SparkSession, checkpoint: str) -> set[str]:
    """The names of all state variables in a checkpoint."""
    rows = spark.read.format("state-metadata").load(checkpoint).select("operatorProperties").distinct().collect()
    found = [json.loads(r[0]).get("stateVariables", []) for r in rows if r[0]]
    return {v["stateName"] for some in found for v in (json.loads(some) if isinstance(some, str) else some)}


def check_places(spark: SparkSession, checkpoint: str, places: Collection[str], allow_dropped: bool = False) -> None:
    """Refuse a checkpoint with state that a new job has no place for, unless the caller allows it to be dropped."""
    homeless = sorted(state_names(spark, checkpoint) - set(places))
    if homeless and not allow_dropped:
        raise ValueError(f"no place for saved state: {', '.join(homeless)}; pass allow_dropped=True to go on without it")


def saved_totals(spark: SparkSession, checkpoint: str, allow_dropped: bool = False) -> DataFrame:
    """The totals that a running sum has saved: ``state_key`` (the key as JSON text) and ``total``."""
    check_places(spark, checkpoint, ["totals"], allow_dropped)
    state = spark.read.format("statestore").option("stateVarName", "totals").load(checkpoint)
    return state.select(F.explode("value.totals").alias("state_key", "total"))
