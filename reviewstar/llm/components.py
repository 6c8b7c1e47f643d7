"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.storage import stored


def _to_smallest(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link the neighbours of each ``a`` to the smallest among them and ``a`` itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = edges.join(smallest, "a")
    if keep_larger_only:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    # ``a`` itself is linked too.
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has a link.

    ``links`` has two columns of one type without nulls, in any direction; repeated links and links
    from a node to itself do no harm. Links are redirected to smaller neighbours in two alternating
    ways (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until nothing changes.
    The number of rounds grows with the logarithm of the longest chain, not with its length.
    """
    a, b = (links[c] for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    state = None
    while True:
        edges = stored(edges)
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b")).distinct()
        both = edges.union(edges.select("b", "a"))
        larger = _to_smallest(both, keep_larger_only=True).where("a <> b").distinct()
        edges = _to_smallest(larger, keep_larger_only=False).where("a <> b").distinct()
