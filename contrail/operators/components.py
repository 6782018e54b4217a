"""Connected components of an edge table, for any orderable kind of node.

Two steps alternate until nothing moves. First every node points its larger
neighbours at the smallest node it knows, then every node points itself and
its smaller neighbours there. Each pass shortens all paths at once, so a chain
of n nodes takes about log2(n) passes, and edges only ever merge. The smallest
neighbour of a node is found by a grouped minimum, which Spark combines before
the shuffle; a node with very many edges therefore never gathers them in one
task. Every pass is written out, so lost executors cost one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``),
    where ``component`` is the smallest node it can reach.

    Direction, repeats and order of the edges do not matter. Edges from a node
    to itself and edges with a NULL end link nothing; nodes that have no other
    edge are left out.
    """
    stars = cut_lineage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = _state(stars)
    while True:
        stars = cut_lineage(_point_down(_point_up(stars)))
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _point_up(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # Only edges (larger, node) matter here, and those are the ones stored.
    return (
        edges.withColumnsRenamed({"a": "larger", "b": "a"})
        .join(smallest, "a")
        .select(F.col("larger").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _point_down(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge table; equal when nothing moved."""
    return tuple(
        edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )
