"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids. The result has a row (node, root) for
    every linked node that is not itself the smallest of its component. Large and
    small stars alternate (Kiveris et al., 2014): every step hangs the neighbours
    of a node under the smallest of them, until each component is one star. Minima
    are taken before the shuffle, and a node with very many links is only ever
    joined, so Spark can split it.
    """
    a, b = links.columns
    stars = scratch.keep(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    while not _settled(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("s")).select("s.*")
        stars = scratch.keep(small.where("node != root").distinct())
    return stars


def _settled(stars: DataFrame) -> bool:
    """Whether each node hangs under one root only and no root under another."""
    ends = stars.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        stars.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
