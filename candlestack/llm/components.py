"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import cut_lineage

# Edges that one task joins up in memory.
TASK_EDGES = 250_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every node of this task's edges at the smallest node it is connected to by them."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = parent[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    In each round, tasks join up a bounded number of edges each.  While there
    are several tasks, every node then points its larger neighbours, and after
    that its smaller ones, to the smallest node it knows, until nothing changes.
    """
    edges, seen = cut_lineage(edges.select("a", "b")), None
    while True:
        count, state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = max(1, -(-count // TASK_EDGES))
        joined = edges.coalesce(tasks).mapInArrow(_joined, "a bigint, b bigint")
        if tasks == 1 or (count, state) == seen:
            return joined.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        seen = count, state
        both = cut_lineage(joined.unionByName(joined.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
