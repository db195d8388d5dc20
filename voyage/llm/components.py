"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage.config import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Move the links of each node to the smallest node that it sees.

    ``larger``: of all neighbours, the larger ones move; otherwise the node moves with its smaller ones.
    """
    if larger:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (number columns ``a`` and ``b``), ``node`` and the smallest node
    that links lead to, as ``root``.

    Links to the node itself and repeated links are fine. Each round shortens all paths; their
    number grows with the logarithm of the longest one. Every round is written to the shared folder,
    so a lost executor never sets the work back by more than one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    links, alone, before = links.where("a > b"), links.where("a = b").select("a", "b"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_stars(_stars(links, True).where("a > b").distinct(), False).distinct(), "components")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).union(alone).distinct()
    return found.union(roots.join(found, "node", "left_anti"))
