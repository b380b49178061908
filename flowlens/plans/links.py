"""Who fills the network's links: top talkers, billing rates and peering candidates."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import known_text
from flowlens.functions.lookups import with_provider
from flowlens.functions.time import as_instant, in_window, instant_lit
from flowlens.operators.topk_groups import top_k_per_group
from flowlens.plans.sqlparts import AS_OF_SQL, window_cte

#: Sampling assumed where an exporter doesn't tell its rate.
DEFAULT_SAMPLING = 1000
DEFAULT_CAPACITY_BPS = 10 ** 10
SLOT_SECONDS = 300


def estimated_volume(default_sampling: int = DEFAULT_SAMPLING) -> Column:
    """Bytes scaled by the sampling rate, as a decimal that doesn't overflow."""
    rate = F.when(F.col("SamplingRate") > 0, F.col("SamplingRate")).otherwise(default_sampling)
    return F.col("Bytes").cast("decimal(20,0)") * rate.cast("decimal(10,0)")


def interface_top_talkers(flows: DataFrame, as_of=None, hours: int = 24, k: int = 10) -> DataFrame:
    """The ``k`` address pairs with most bytes on each interface pair and direction."""
    direction = (F.when(F.col("InIfBoundary") == "external", "inbound")
                 .when(F.col("OutIfBoundary") == "external", "outbound").otherwise("internal"))
    link = ["InIfName", "OutIfName", "direction"]
    w = in_window(flows, as_of, hours=hours).where(known_text("InIfName")).withColumn("direction", direction)
    pairs = w.groupBy(*link, "SrcAddr", "DstAddr").agg(F.sum("Bytes").alias("bytes"), F.sum("Packets").alias("packets"),
                                                       F.count("*").alias("flows"))
    totals = w.groupBy(*link).agg(F.sum("Bytes").alias("total"))
    top = top_k_per_group(pairs, link, "bytes", ["SrcAddr", "DstAddr"], k)
    return (top.join(totals, link)
            .select(*link, "rank", "SrcAddr", "DstAddr", "bytes", "packets", "flows",
                    F.try_divide(F.col("bytes") * F.lit(100.0), F.col("total")).alias("percent")))


INTERFACE_TOP_TALKERS_SQL = f"""
WITH {window_cte('24 HOUR', where="InIfName <> ''")},
p AS (SELECT InIfName, OutIfName,
             CASE WHEN InIfBoundary = 'external' THEN 'inbound' WHEN OutIfBoundary = 'external' THEN 'outbound'
                  ELSE 'internal' END AS direction,
             SrcAddr, DstAddr, sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets, count(*)::BIGINT AS flows
      FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY InIfName, OutIfName, direction ORDER BY bytes DESC, SrcAddr, DstAddr) AS rank,
             sum(bytes) OVER (PARTITION BY InIfName, OutIfName, direction) AS total FROM p)
SELECT InIfName, OutIfName, direction, rank::INTEGER AS rank, SrcAddr, DstAddr, bytes, packets, flows,
       CASE WHEN total > 0 THEN bytes * 100.0 / total END AS percent
FROM r WHERE rank <= 10
"""


def link_p95(flows: DataFrame, interfaces: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """95th-percentile and peak rate of each external link over 5-minute slots, against
    its polled speed.

    Slots without traffic have rate 0 and aren't stored: the percentile is the n-th
    largest of the slots that have traffic, or 0 if there are fewer.
    """
    end = as_instant(as_of)
    start = F.current_timestamp() - F.expr(f"INTERVAL {days} DAYS") if end is None else instant_lit(end - timedelta(days=days))
    slots = days * 86400 // SLOT_SECONDS
    from_top = slots - math.ceil(0.95 * slots) + 1
    w = flows.where((F.col("TimeReceived") >= start) & (F.col("TimeReceived") < (F.current_timestamp() if end is None else instant_lit(end))))
    sides = F.array(*(F.when((F.col(f"{side}IfBoundary") == "external") & (F.col(f"{side}IfName") != ""),
                             F.struct(F.lit(side.lower()).alias("way"), F.col(f"{side}IfName").alias("if_name"))) for side in ("In", "Out")))
    slot = F.floor(F.unix_seconds("TimeReceived") / SLOT_SECONDS)
    rates = (w.where("ExporterName <> ''")
             .select("ExporterName", slot.alias("slot"), estimated_volume().alias("volume"), F.explode(F.array_compact(sides)).alias("side"))
             .groupBy("ExporterName", "side.if_name", "side.way", "slot")
             .agg((F.sum("volume").cast("double") * 8 / SLOT_SECONDS).alias("rate")))
    # A link has one rate per slot at most, so this list is bounded by the period.
    ways = (rates.groupBy("ExporterName", "if_name", "way").agg(F.sort_array(F.collect_list("rate"), asc=False).alias("rates"))
            .groupBy("ExporterName", "if_name").agg(
                *(F.coalesce(F.max(F.when(F.col("way") == way, F.get("rates", F.lit(at)))), F.lit(0.0)).alias(f"{way}_{name}_bps")
                  for name, at in (("p95", from_top - 1), ("peak", 0)) for way in ("in", "out"))))
    speeds = (interfaces.groupBy(F.col("exporter_name").alias("ExporterName"), "if_name")
              .agg(F.max(F.struct("polled_at", "speed_bps"))["speed_bps"].alias("speed")))
    capacity = F.when(F.col("speed") > 0, F.col("speed")).otherwise(DEFAULT_CAPACITY_BPS)
    return (ways.join(speeds, ["ExporterName", "if_name"], "left").withColumn("capacity_bps", capacity.cast("long")).drop("speed")
            .withColumn("utilization", F.greatest("in_p95_bps", "out_p95_bps") * 100 / F.col("capacity_bps")))


LINK_P95_SQL = f"""
WITH w AS (SELECT *, Bytes::DECIMAL(38,0) * CASE WHEN SamplingRate > 0 THEN SamplingRate ELSE 1000 END AS volume,
                  floor(epoch(TimeReceived) / 300)::BIGINT AS slot
           FROM flow_records WHERE TimeReceived >= {AS_OF_SQL} - INTERVAL 7 DAY AND TimeReceived < {AS_OF_SQL} AND ExporterName <> ''),
s AS (SELECT ExporterName, InIfName AS if_name, 'in' AS way, slot, volume FROM w WHERE InIfBoundary = 'external' AND InIfName <> ''
      UNION ALL SELECT ExporterName, OutIfName, 'out', slot, volume FROM w WHERE OutIfBoundary = 'external' AND OutIfName <> ''),
links AS (SELECT DISTINCT ExporterName, if_name FROM s),
grid AS (SELECT ExporterName, if_name, way, slot
         FROM links, (VALUES ('in'), ('out')) v(way), range((epoch({AS_OF_SQL}) / 300)::BIGINT - 2016, (epoch({AS_OF_SQL}) / 300)::BIGINT) g(slot)),
r AS (SELECT ExporterName, if_name, way, slot, coalesce(sum(volume), 0)::DOUBLE * 8 / 300 AS rate
      FROM grid LEFT JOIN s USING (ExporterName, if_name, way, slot) GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY ExporterName, if_name, way ORDER BY rate) AS place FROM r),
p AS (SELECT ExporterName, if_name, max(rate) FILTER (way = 'in' AND place = ceil(0.95 * 2016)) AS in_p95_bps,
             max(rate) FILTER (way = 'out' AND place = ceil(0.95 * 2016)) AS out_p95_bps,
             max(rate) FILTER (way = 'in') AS in_peak_bps, max(rate) FILTER (way = 'out') AS out_peak_bps
      FROM n GROUP BY ALL),
i AS (SELECT exporter_name AS ExporterName, if_name, arg_max(speed_bps, (polled_at, speed_bps)) AS speed FROM interfaces GROUP BY ALL)
SELECT ExporterName, if_name, in_p95_bps, out_p95_bps, in_peak_bps, out_peak_bps,
       CASE WHEN speed > 0 THEN speed ELSE 10000000000 END AS capacity_bps,
       greatest(in_p95_bps, out_p95_bps) * 100 / CASE WHEN speed > 0 THEN speed ELSE 10000000000 END AS utilization
FROM p LEFT JOIN i USING (ExporterName, if_name)
"""


def peering_candidates(flows: DataFrame, interfaces: DataFrame, asn_names: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Traffic exchanged with each outside network over paid transit and over peering.

    Flows are summed per network and interface before the interface's kind is looked up.
    """
    sides = F.array(F.struct(F.col("SrcAS").alias("asn"), F.col("InIfName").alias("if_name")),
                    F.struct(F.col("DstAS").alias("asn"), F.col("OutIfName").alias("if_name")))
    summed = (in_window(flows, as_of, hours=24 * days).select("ExporterName", estimated_volume().alias("volume"), F.explode(sides).alias("side"))
              .where("side.asn > 0").groupBy("ExporterName", "side.asn", "side.if_name").agg(F.sum("volume").alias("volume")))
    newest = F.struct(-F.unix_micros("polled_at"), F.col("if_description").isNull(), F.col("if_description"))
    text = F.lower(F.trim("description"))
    kinds = (interfaces.groupBy(F.col("exporter_name").alias("ExporterName"), "if_name").agg(F.min_by("if_description", newest).alias("description"))
             .select("ExporterName", "if_name", F.when(text.startswith("transit:"), "transit").when(text.startswith("peering:"), "peering").alias("kind")))

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("volume"))), F.lit(0)).cast("decimal(38,0)").alias(f"{kind}_bytes")

    found = summed.join(kinds, ["ExporterName", "if_name"]).groupBy("asn").agg(total("transit"), total("peering")).where("transit_bytes > 0")
    share = F.col("transit_bytes").cast("double") / (F.col("transit_bytes").cast("double") + F.col("peering_bytes").cast("double"))
    return (with_provider(found, "asn", asn_names)
            .select("asn", "provider", "transit_bytes", "peering_bytes", share.alias("transit_share")).orderBy(F.desc("transit_bytes"), "asn"))


PEERING_CANDIDATES_SQL = f"""
WITH w AS (SELECT *, Bytes::DECIMAL(38,0) * CASE WHEN SamplingRate > 0 THEN SamplingRate ELSE 1000 END AS volume FROM flow_records
           WHERE TimeReceived > {AS_OF_SQL} - INTERVAL 7 DAY AND TimeReceived <= {AS_OF_SQL}),
s AS (SELECT ExporterName, SrcAS AS asn, InIfName AS if_name, volume FROM w UNION ALL SELECT ExporterName, DstAS, OutIfName, volume FROM w),
i AS (SELECT exporter_name AS ExporterName, if_name, lower(trim(if_description)) AS d FROM interfaces
      QUALIFY row_number() OVER (PARTITION BY exporter_name, if_name ORDER BY polled_at DESC, if_description NULLS LAST) = 1),
t AS (SELECT asn, coalesce(sum(volume) FILTER (d LIKE 'transit:%'), 0) AS transit_bytes,
             coalesce(sum(volume) FILTER (d LIKE 'peering:%'), 0) AS peering_bytes
      FROM s JOIN i USING (ExporterName, if_name) WHERE asn > 0 GROUP BY asn),
n AS (SELECT asn, arg_max(trim(provider), list_pos) AS provider FROM asn_names GROUP BY asn)
SELECT asn, coalesce(provider, 'AS' || asn) AS provider, transit_bytes, peering_bytes,
       transit_bytes::DOUBLE / (transit_bytes + peering_bytes)::DOUBLE AS transit_share
FROM t LEFT JOIN n USING (asn) WHERE transit_bytes > 0
"""
