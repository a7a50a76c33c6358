"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``a, b`` edges -> ``node, root``: the smallest node each node reaches.

    Each round takes the smallest root among a node's neighbours and then the
    root of that root, so long chains shrink by half.  Rounds are checkpointed.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    roots = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        near = links.join(roots, links["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        stepped = (roots.join(near, roots["node"] == near["a"])
                        .select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = (stepped.join(jump, stepped["root"] == jump["via"])
                        .select("node", "old", F.least("root", "far").alias("root")).checkpoint())
        roots = moved.select("node", "root")
        if moved.where(F.col("root") != F.col("old")).isEmpty():
            return roots
