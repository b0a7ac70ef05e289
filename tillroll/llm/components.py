"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import saved


def _towards_least(links: DataFrame) -> DataFrame:
    """Replace each link (u, v) by one from v to the least value linked with u.

    The least values are saved first, so that the join reads two plain tables and adaptive
    execution can split the partition of a node with very many links.
    """
    least = saved(links.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "least")
    return links.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the least node reachable.

    Each round links larger neighbours and then smaller ones with the least value nearby, until
    only stars around each component's least node remain; the number of rounds grows with the
    logarithm of a component's size. A link of a node with itself or with null is ignored.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        wide = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        down = _towards_least(saved(wide, "links"))
        links = saved(down.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .union(down.select("u", F.col("low").alias("v"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select("v", "v").distinct())
