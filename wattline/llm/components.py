"""Connected components of a graph given as a table of links.

Every node starts out linked to its neighbours. Rounds of two steps then turn
each component into a star around its smallest node: first each node links its
larger neighbours to the smallest node it knows, then its smaller ones. Long
chains shorten by halves, and no step gathers a node's neighbours in one place
beyond taking their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import work_root


def _pointed(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links ``edges`` (u > v) anew to the least neighbour of each node."""
    around = edges if not both_ways else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = around.join(least, "u")
    if both_ways:
        return near.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v").union(least.select("u", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes in ``links`` (two columns, any order)."""
    work_root(links.sparkSession)  # sets the checkpoint folder where the session has none
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct().checkpoint()
    state = None
    while True:
        edges = _pointed(_pointed(edges, both_ways=True), both_ways=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
