"""Connected components by alternating stars.

Edges are kept as (node, smaller node).  A *large star* links every larger neighbour of a
node to the smallest node around it; a *small star* does the same for the smaller
neighbours.  Alternating the two flattens every component to a star around its smallest
node.  The number of rounds grows with the logarithm of the component's size, not with the
length of its longest chain, and the loop ends only when all are flat.

Before each round the edges that happen to lie in one batch are flattened there, without a shuffle.
A small graph is then almost done, and the many edges of a large component thin out.

A node with very many edges is reduced by partial aggregation when its minimum is taken.  The
minima are stored before they are joined back, so adaptive execution can split the hot node's
edges over several tasks.  Each half round is written to the shared folder, which keeps the
plan short and lets a lost executor recompute only that half round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import workspace


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that link every node of ``a`` and ``b`` to the smallest node which these edges let it reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        x, y = root[left], root[right]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _flattened_batches(edges: DataFrame) -> DataFrame:
    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = spanning_stars(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(e, c.type) for e, c in zip(ends, batch.columns)], names=["a", "b"])

    workspace.ship_package(edges.sparkSession)
    return workspace.stored(edges.select("a", "b").mapInArrow(flatten, edges.select("a", "b").schema), "edges")


def _lowest(pairs: DataFrame) -> DataFrame:
    """The smallest ``v`` around each ``u``."""
    return workspace.stored(pairs.groupBy(F.col("u").alias("centre")).agg(F.min("v").alias("low")), "minima")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.selectExpr("a AS u", "b AS v").union(edges.selectExpr("b AS u", "a AS v"))
    larger = both.join(_lowest(both), F.col("u") == F.col("centre")).where("v > u")
    return larger.select(F.col("v").alias("a"), F.least("u", "low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.selectExpr("a AS u", "b AS v")
    near = down.join(_lowest(down), F.col("u") == F.col("centre"))
    # The node itself and its smaller neighbours all link to the smallest of them.
    ends = near.select(F.explode(F.array("u", "v")).alias("a"), F.col("low").alias("b"))
    return ends.where("a != b").distinct()


def _flat(edges: DataFrame) -> bool:
    """True when every component is a star: no node has two edges down, and no centre has one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return per_node.where("down > 1 OR down = 1 AND up = 1").isEmpty()


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per node that has an edge: ``node`` and ``component``, the smallest node it can reach.

    Edges with a null end are ignored; a node linked only to itself is a component of its own.
    """
    raw = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    raw = workspace.stored(raw.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "edges")
    now = _flattened_batches(raw.where("a != b"))
    while not _flat(now):
        now = _flattened_batches(workspace.stored(_small_star(workspace.stored(_large_star(now), "edges")), "edges"))
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = raw.select(F.col("b").alias("node")).distinct().join(found, "node", "left_anti")
    return found.union(roots.select("node", F.col("node").alias("component")))


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a two-sided graph: ``node``, ``group_id`` (smallest left id) and ``group_size``.

    Left nodes that share a right node are linked through the smallest of them.
    """
    e = workspace.stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r"))
                         .where("l IS NOT NULL AND r IS NOT NULL").distinct(), "edges")
    first = workspace.stored(e.groupBy("r").agg(F.min("l").alias("first")), "minima")
    labels = connected(e.join(first, "r"), "l", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select("node", F.col("component").alias("group_id"), "group_size")
