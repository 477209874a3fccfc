"""Connected components of a graph that no single machine has to hold.

Edges are rewritten until every node points at the smallest node of its component:
one half-step links the larger neighbours of a node to its smallest neighbour, the
other half-step its smaller ones. The number of steps grows with the logarithm of the
component size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """For every node its smallest neighbour, or itself if that is smaller."""
    return pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))


def _step(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "other").unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = (both.where("other > node").join(_smallest(both), "node")
              .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
    roots = _smallest(larger)
    smaller = larger.join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    own = roots.select("node", F.col("root").alias("other"))
    return smaller.unionAll(own).where("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of ``edges``.

    ``edges`` has two BIGINT columns, ``node`` and ``other``. Edges to oneself, repeated
    edges and edges with a null end add nothing. Nodes without an edge have no row.
    Each step is written below the checkpoint folder, so lost executors redo one step.
    """
    current = materialize(edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, current = now, materialize(_step(current), "links")
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).unionAll(roots)
