"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Re-link the neighbours of each ``u`` to the smallest node among them and ``u``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node with an edge; a component is named by its smallest node.

    ``edges`` has two long columns ``a`` and ``b``.  Alternates the two star
    operations (each node's larger, then its smaller neighbours move to the
    smallest one), which ends after a number of passes that grows with the
    logarithm of the graph.  Minima are pre-aggregated and joined back, so the
    neighbours of a hot node never meet in one task.  No edges: no rows.
    """
    current = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .where("u != v").distinct(), "edges")
    before = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        linked = _to_smallest(large)
        small = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(linked.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        current = written(small, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
