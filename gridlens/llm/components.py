"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlens.llm.tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest of them and the node.

    With ``larger``, those larger than the node; else those smaller, and the
    node itself. ``edges`` go from ``a`` down to ``b``.
    """
    down = edges.select("a", "b")
    if larger:
        down = down.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = down.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    found = down.join(least, "a")
    if larger:
        found = found.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = found.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return found.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` has two node columns; direction, repeats and links of a node with
    itself don't matter. Returns ``node`` and ``component``, without the
    smallest nodes themselves. Rounds of star contraction (larger neighbours,
    then smaller ones) end when nothing changes, after about the logarithm of
    the longest path.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, before = stored(_stars(_stars(links, True), False), "links"), state
