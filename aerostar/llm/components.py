"""Connected components of a graph whose nodes each have a bounded number of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows (node, root) where root is the smallest node reachable from node.

    ``nodes`` has distinct non-null values in ``node``; ``edges`` has rows (a, b)
    of nodes, in one direction or both. Every round gives each node, and the
    root it had, the smallest root among its neighbours, then follows roots one
    step further, so the rounds grow with the logarithm of the longest path.
    Roots are written to shared storage after each round.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    roots = nodes.select("node", F.col("node").alias("root"))
    roots = stored(roots, "roots")
    while True:
        a, b = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
        offers = stored(both.join(a, "a").join(b, "b").where("root_b < root_a")
                        .select("a", "root_a", "root_b"), "offers")
        if offers.isEmpty():
            return roots
        lowered = (offers.select(F.col("a").alias("node"), F.col("root_b").alias("root"))
                   .union(offers.select("root_a", "root_b"))
                   .union(roots)
                   .groupBy("node").agg(F.min("root").alias("root")))
        lowered = stored(lowered, "lowered")
        roots = stored(lowered.join(lowered.toDF("root", "next"), "root").select("node", F.col("next").alias("root")),
                       "roots")
