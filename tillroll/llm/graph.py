"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task handles; small graphs need no more tasks than these.
TASK_LINKS, LEAST_TASKS = 500_000, 8


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b), both bigint; a component is its smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node around
    it.  The number of rounds grows with the logarithm of the graph, and no
    step holds a node's neighbours together.  Each round is written to
    ``folder``, a new one on shared storage.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    before, number = None, 0
    while True:
        # Shuffles of a few rows would otherwise write a file for every pair of tasks.
        tasks = LEAST_TASKS + (before[0] // TASK_LINKS if before else edges.count() // TASK_LINKS)
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).coalesce(tasks)
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct().coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("least")).coalesce(tasks)
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionAll(lowest.select("a", F.col("least").alias("b"))).where("a > b").distinct()
        edges.coalesce(tasks).write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, number = now, number + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
