"""Connected components of a large graph by repeatedly linking neighbours to their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import checkpointed


def _linked_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of them, or of the node itself.

    With ``larger_only`` neighbours above the node move, else those below it
    and the node itself.  Joins and minima alone: no node's neighbours are
    gathered in one place.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select("least", "b")
    else:
        moved = joined.select("least", "b").unionByName(least.select("least", F.col("a").alias("b")))
    return moved.where("least != b").select(F.col("least").alias("a"), "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links of ``a`` and ``b`` reach, for every linked node.

    Repeats until nothing changes; chains halve each time, so the number of
    repetitions grows with the logarithm of the longest chain.
    """
    links = checkpointed(links)
    state = None
    while True:
        links = checkpointed(_linked_to_least(_linked_to_least(links, True), False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
