"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.operators.lineage import materialize


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) of every node in (src, dst); component is its smallest node.

    Every round links the neighbours of a node to the smallest of them, first
    the larger neighbours and then the smaller ones. Whole groups move at once,
    so the rounds grow with the logarithm of the graph's size, and there are
    never more edges than at the start. Edges with a NULL end are left out.
    Raises an error if ``max_rounds`` do not suffice.
    """
    links = materialize(
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    selves = links.where(F.col("high") == F.col("low")).select(F.col("low").alias("node"), F.col("low").alias("component"))
    links = links.where(F.col("high") != F.col("low"))
    state = _fingerprint(links)
    for _ in range(max_rounds):
        links = materialize(_link_smaller(_link_larger(links)))
        before, state = state, _fingerprint(links)
        if state == before:
            stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            return stars.union(links.select("low", "low")).union(selves).groupBy("node").agg(F.min("component").alias("component"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and a sum of their hashes, to tell whether any link has changed."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the smallest of the node and its neighbours."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
    # The neighbours above a node are the high ends of its links.
    return links.join(smallest, F.col("low") == F.col("node")).select("high", F.col("least").alias("low")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its neighbours below to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()
