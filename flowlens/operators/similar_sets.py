"""Groups owners whose sets of items are alike, without comparing all pairs of them.

Two sets are alike if the items they share are a given part of the items that one of
them has.  Items are ordered from the rarest to the commonest, so two sets that are
alike must meet in an early item of both; how early follows from their sizes.  A common
item therefore only brings sets together that have little else.  Sets that are alike
gather in groups around a few centres first, and a group then meets another set once,
not once for each of its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.components import connected_components
from flowlens.session import shared_dir

#: Rounds that gather sets around centres, at most; what they leave apart is compared all the same.
MOST_ROUNDS = 4
#: Ratio of the largest to the smallest size in one class of sizes.
CLASS_RATIO = 1.25
MET = ["item", "size_class"]


def _size_class(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(1.0))) / F.log(F.lit(CLASS_RATIO)) + 1e-9)


def _shared(n: Column, m: Column, likeness: float) -> Column:
    """Items that sets of n and m items share at least, if they are alike."""
    return F.ceil((n + m) * (likeness / (1 + likeness)) - 1e-6)


def _alike(pairs: DataFrame, items: DataFrame, likeness: float) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike."""
    met = (pairs.join(items.select(F.col("node").alias("a"), "item", "n"), "a")
           .join(items.select(F.col("node").alias("b"), "item", F.col("n").alias("m")), ["b", "item"])
           .groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("n").alias("n"), F.first("m").alias("m")))
    return met.where(F.col("shared") >= likeness * (F.col("n") + F.col("m") - F.col("shared"))).select("a", "b").checkpoint()


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links)
    return rows.drop("group").join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root").checkpoint()


def similar_set_groups(members: DataFrame, likeness: float) -> DataFrame:
    """One row (owner, root) per owner of ``members`` (columns owner, item); root is the
    smallest owner that links between alike sets reach, the owner itself included.

    Two sets link if the items they share are at least ``likeness`` times those that one
    of them has.  Owners and items may have any type that can be ordered.  Repeated rows
    don't matter.  Owners with equal sets are folded into one before any comparison.
    """
    shared_dir(members.sparkSession)
    members = members.select("owner", "item").distinct().checkpoint()
    sets = members.groupBy("owner").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("x"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("y"))
    folded = sets.groupBy("n", "x", "y").agg(F.min("owner").alias("node"))
    owners = sets.join(folded, ["n", "x", "y"]).select("owner", "node", "n").checkpoint()

    items = members.join(owners.where("owner = node"), "owner").select("node", "n", "item").checkpoint()
    holders = items.groupBy("item").agg(F.count("*").alias("holders"))
    rarest_first = Window.partitionBy("node").orderBy("holders", "item")
    n = F.col("n")
    # Items from this one on; alike sets have at least as many in common.
    left = n - F.row_number().over(rarest_first) + 1
    early = (items.join(holders, "item").withColumn("left", left)
             .where((F.col("holders") > 1) & (F.col("left") >= _shared(n, likeness * n, likeness)))
             .select("node", "n", "item", "left", F.col("node").alias("group")).checkpoint())

    def halves(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Sets as they look for sets of their size or less, and as such sets find them."""
        smallest = F.greatest(F.pow(F.lit(CLASS_RATIO), "size_class"), likeness * n)
        seeking = (rows.withColumn("size_class", F.explode(F.sequence(_size_class(likeness * n), _size_class(n))))
                   .where(F.col("left") >= _shared(n, smallest, likeness)).select("node", "group", *MET))
        offered = rows.where(F.col("left") >= _shared(n, n, likeness)).withColumn("size_class", _size_class(n))
        return seeking, offered.select(F.col("node").alias("b"), F.col("group").alias("other"), *MET)

    links = None
    for turn in range(MOST_ROUNDS):
        seeking, offered = halves(early)
        centres = offered.groupBy(*MET).agg(F.min_by(F.struct("b", "other"), F.xxhash64("b", F.lit(turn))).alias("c")).select(*MET, "c.*")
        pairs = seeking.join(centres, MET).where("group <> other").select(F.col("node").alias("a"), "b").distinct()
        new = _alike(pairs, items, likeness)
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        early = _grouped(early, links)

    seeking, offered = halves(early)
    opened = (seeking.join(offered.select(*MET, "other").distinct(), MET).where("group <> other")
              .select("node", "other").distinct())
    pairs = (seeking.join(opened, "node").join(offered, [*MET, "other"])
             .select(F.col("node").alias("a"), "b").distinct())
    new = _alike(pairs, items, likeness)
    roots = connected_components(new if links is None else links.union(new))
    return owners.join(roots, "node", "left").select("owner", F.coalesce("root", "node").alias("root"))
