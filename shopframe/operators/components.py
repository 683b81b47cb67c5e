"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.changes import settle


def _with_lowest(links: DataFrame) -> DataFrame:
    """Add to each link (a, b) the ``low``est of ``a`` and all that it links to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def connected(links: DataFrame) -> DataFrame:
    """The ``root`` of every linked ``node``: the lowest node that a chain of links (a, b) leads to.

    Nodes may have any type that can be compared; those without a link to another node are not listed. Each round
    moves links towards lower nodes, until every node links straight to its root. The rounds grow with the logarithm
    of the longest chain, and no component is ever gathered in one place.
    """
    moved = lambda df: df.select(F.col("b").alias("a"), F.col("low").alias("b"))
    links, before = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = moved(_with_lowest(both).where("b > a")).distinct()
        itself = higher.select("a", F.col("a").alias("b")).distinct()
        links = settle(moved(_with_lowest(higher.unionByName(itself)).where("b > low")).distinct())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = after
