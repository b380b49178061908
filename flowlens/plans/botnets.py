"""Separate botnets on one unusual port, told apart by the targets that they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.time import in_window
from flowlens.operators.similar_sets import similar_set_groups
from flowlens.plans.health import USUAL_PORTS
from flowlens.session import shared_dir

SERVICE = ["DstPort", "Proto"]


def botnet_groups(flows: DataFrame, as_of=None, hours: int = 168, min_port: int = 1024, usual: Sequence[int] = USUAL_PORTS,
                  likeness: float = 0.5, min_sources: int = 100) -> DataFrame:
    """One row per group of more than ``min_sources`` sources that hit much the same
    targets on one unusual port and protocol.

    Sources link if the targets they share are at least ``likeness`` times those that
    one of them has; a group is all that links reach.  Ports with too few sources for
    any group are left out before sets of targets are compared.
    """
    shared_dir(flows.sparkSession)
    unusual = (F.col("DstPort") > min_port) & ~F.col("DstPort").isin(list(usual))
    hits = in_window(flows, as_of, hours=hours).where(unusual).groupBy(*SERVICE, "SrcAddr", "DstAddr").agg(
        F.count("*").alias("flows"), F.sum("Bytes").alias("bytes"), F.min("TimeReceived").alias("first_seen"),
        F.max("TimeReceived").alias("last_seen"))
    busy = hits.groupBy(*SERVICE).agg(F.count_distinct("SrcAddr").alias("n")).where(F.col("n") > min_sources)
    hits = (hits.join(busy, SERVICE, "left_semi").withColumn("owner", F.struct(*SERVICE, "SrcAddr"))
            .withColumn("item", F.struct(*SERVICE, "DstAddr")).checkpoint())
    groups = similar_set_groups(hits, likeness)
    return (hits.join(groups, "owner").groupBy(*SERVICE, F.col("root.SrcAddr").alias("first_source"))
            .agg(F.count_distinct("SrcAddr").alias("sources"), F.count_distinct("DstAddr").alias("targets"),
                 F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"))
            .where(F.col("sources") > min_sources))
