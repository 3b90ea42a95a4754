"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockrate.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    near = down.join(least, "a").where("b != m").select("b", "m")
    return near.union(least).toDF("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links`` (a, b), each node once.

    The component is its smallest node.  Every round turns each neighbourhood
    into a star around its smallest node, until only stars are left.
    """
    links = links.select("a", "b").where("a != b")
    state = None
    while True:
        links = stored(_small_star(_large_star(links)).distinct(), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = links.groupBy("a").agg(F.min("b").alias("b"))
    return ends.union(ends.select("b", "b").distinct()).toDF("node", "component")
