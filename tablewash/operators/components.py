"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.runtime import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    Alternates two steps until the links stop changing. The first connects each node's
    larger neighbours to its smallest one, the second does the same for its smaller
    neighbours, so every component shrinks to a star around its smallest node within
    a number of rounds that grows with the logarithm of its size. Each round is cut off
    by a checkpoint. Links with a null end and links of a node to itself are left out,
    so a node without other links has no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v") % 1_000_003), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(low, "u").select("v", "m").where("v != m").union(low).toDF("u", "v").distinct().checkpoint()
