"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so no component, hub or link list is ever gathered in one
task or on the driver.  Each round's links are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemine.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a link between different nodes.

    ``component`` is the smallest node that can be reached.  Nodes are integers; links may repeat, run
    either way or join a node to itself (such a link says nothing).  Links with a null end are ignored.
    An empty table gives an empty result.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and a digest of them; equal before and after a round once nothing changes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", "m")).distinct()
