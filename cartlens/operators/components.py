"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then every node's smaller neighbours on the smallest of them, until the
    edges form stars. Long chains shrink by a constant factor a round, and both
    steps only take minima, so a node with very many links needs no list of
    them. Rounds are checkpointed to shared storage to cut the lineage. Edges
    with a null end are ignored; a node linked only to itself is its own
    component; no edges give an empty table.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    nodes = ends.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
    loops = nodes.where("node = component").distinct()
    stars = nodes.where("node <> component").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("component").alias("node"), "component").unionByName(loops)
    return stars.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
    return (
        both.join(least, "node")
        .where("component > node")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component <> least").select(F.col("component").alias("node"), "least")
    return moved.unionByName(least).distinct().withColumnRenamed("least", "component")
