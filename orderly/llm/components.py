"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type without nulls;
    repeated links and links of a node to itself do no harm.  Nodes that occur
    only in links to themselves are left out.

    Every pass hangs the neighbours of a node on the smallest node among them, first
    the larger ones, then the smaller ones.  The number of links never grows, and
    the passes needed grow with the logarithm of the longest path.  Each pass is
    written to the shared work folder, so a lost executor costs one pass at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def hang(edges: DataFrame, smaller: bool) -> DataFrame:
        """Link neighbours (all larger ones, or all smaller ones) of each node to the least node around it."""
        if not smaller:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = edges.join(least, "a").where("b > least" if smaller else "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if smaller:
            hung = hung.union(least.where("a > least").select("a", F.col("least").alias("b")))
        return hung.where("a > b").distinct()

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before, step = written(ordered.where("a > b").distinct(), "0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, step = state, step + 1
        edges = written(hang(hang(edges, smaller=False), smaller=True), str(step))
