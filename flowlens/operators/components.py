"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (columns a, b) that isn't the smallest
    of its component; root is that smallest node.

    Large-star and small-star steps alternate until the links form stars: each step
    hangs a node's neighbours on the smallest of them, so paths shorten exponentially
    and the table never grows.  Each pass is checkpointed, which cuts the plan and
    survives lost executors.  Loops and repeated links are harmless.
    """
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node <> root").distinct().checkpoint())
    before = None
    while (now := _checksum(stars)) != before:
        before = now
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (both.where("root > node").join(smallest, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node")
                 .select(F.explode(F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                                           F.struct(F.col("node").alias("node"), F.col("low").alias("root")))).alias("x"))
                 .select("x.*"))
        stars = small.where("node <> root").distinct().checkpoint()
    return stars
