"""Incident report of distributed floods: when each attack on a service began and
ended, how large it was and where most of it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.lookups import with_provider
from flowlens.operators.joins import stored_selection

SERVICE = ("DstAddr", "DstPort")
#: Length of the sliding windows, which start every minute.
WINDOW_MINUTES = 15


def minute_number(column: str = "TimeReceived"):
    return F.floor(F.unix_micros(column) / F.lit(60_000_000)).cast("long")


def busy_services(flows: DataFrame, min_sources: int, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Hashes of all services that can have more than ``min_sources`` sources in a sliding window.

    A window touches at most two of the blocks of its length that follow each other, so
    one of these holds more than half as many flows as the window has sources.  Services
    that share a hash are counted together, which can only let one more through.
    """
    block = F.floor(minute_number() / window_minutes).alias("block")
    return (flows.groupBy(F.xxhash64(*SERVICE).alias("service"), block).agg(F.count("*").alias("flows"))
            .where(F.col("flows") * 2 > min_sources).select("service").distinct())


def source_counts(flows: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Exact distinct sources per service in every sliding window.

    One row (service, start, until, sources) stands for all windows that start in the
    minutes from ``start`` to before ``until``.  Each source adds one where it enters
    the windows and takes it away where it leaves them, so no row is copied into the
    windows that hold it.
    """
    seen = flows.select(*SERVICE, "SrcAddr", minute_number().alias("minute")).distinct()
    earlier = F.lag("minute").over(Window.partitionBy(*SERVICE, "SrcAddr").orderBy("minute"))
    enters = F.greatest(F.col("minute") - (window_minutes - 1), earlier + 1)
    changes = (seen.select(*SERVICE, "minute", enters.alias("enters"))
               .select(*SERVICE, F.explode(F.array(F.struct(F.col("enters").alias("start"), F.lit(1).alias("change")),
                                                   F.struct((F.col("minute") + 1).alias("start"), F.lit(-1).alias("change"))))
                       .alias("c")))
    steps = changes.groupBy(*SERVICE, "c.start").agg(F.sum("c.change").alias("change"))
    in_order = Window.partitionBy(*SERVICE).orderBy("start")
    return steps.select(*SERVICE, "start", F.lead("start").over(in_order).alias("until"),
                        F.sum("change").over(in_order).alias("sources"))


def ddos_incidents(flows: DataFrame, asn_names: DataFrame, min_sources: int = 100) -> DataFrame:
    """One row per flood: windows with more than ``min_sources`` sources that overlap or
    touch are one incident, measured over all flows of the service from its start to
    its end.  ``top_asn`` is the known source AS with most bytes.

    Sources are counted only for services with enough flows for a flood, and only the
    flows of floods are summed."""
    in_order = Window.partitionBy(*SERVICE).orderBy("start")
    busy = flows.join(stored_selection(busy_services(flows, min_sources)), F.xxhash64(*SERVICE) == F.col("service"), "left_semi")
    hot = (source_counts(busy).where(F.col("sources") > min_sources)
           .withColumn("end", F.col("until") + (WINDOW_MINUTES - 1)))
    begins = F.coalesce(F.col("start") > F.lag("end").over(in_order), F.lit(True)).cast("int")
    incidents = (hot.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_order))
                 .groupBy(*SERVICE, "number")
                 .agg(F.min("start").alias("first"), F.max("end").alias("end"), F.max("sources").alias("peak_sources"))
                 .drop("number"))
    incident = [*SERVICE, "first", "end", "peak_sources"]
    rows = (flows.select(*SERVICE, minute_number().alias("minute"), "SrcAddr", "SrcAS", "Bytes", "Packets")
            .join(stored_selection(incidents), list(SERVICE)).where("minute >= first AND minute < end"))
    parts = rows.groupBy(*incident, "SrcAddr", "SrcAS").agg(
        F.count("*").alias("flows"), F.sum("Bytes").alias("bytes"), F.sum("Packets").alias("packets"))
    totals = parts.groupBy(*incident).agg(
        F.count_distinct("SrcAddr").alias("sources"), F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"))
    origins = (parts.where("SrcAS > 0").groupBy(*SERVICE, "first", "SrcAS").agg(F.sum("bytes").alias("bytes"))
               .groupBy(*SERVICE, "first").agg(F.max_by("SrcAS", F.struct("bytes", -F.col("SrcAS"))).alias("top_asn")))
    named = with_provider(totals.join(origins, [*SERVICE, "first"], "left"), "top_asn", asn_names)
    return named.select(*SERVICE, F.timestamp_seconds(F.col("first") * 60).alias("incident_start"),
                        F.timestamp_seconds(F.col("end") * 60).alias("incident_end"), "peak_sources", "sources", "flows",
                        "bytes", "packets", "top_asn", "provider")


DDOS_INCIDENTS_SQL = """
WITH f AS (SELECT DstAddr, DstPort, SrcAddr, SrcAS, Bytes, Packets,
                  timezone('UTC', TimeReceived) AS t, date_trunc('minute', timezone('UTC', TimeReceived)) AS m FROM flow_records),
hot AS (SELECT DstAddr, DstPort, s, count(DISTINCT SrcAddr) AS n
        FROM (SELECT DstAddr, DstPort, SrcAddr, unnest(generate_series(m - INTERVAL 14 MINUTE, m, INTERVAL 1 MINUTE)) AS s FROM f)
        GROUP BY ALL HAVING count(DISTINCT SrcAddr) > 100),
b AS (SELECT *, CASE WHEN s <= lag(s) OVER w + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS brk
      FROM hot WINDOW w AS (PARTITION BY DstAddr, DstPort ORDER BY s)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY DstAddr, DstPort ORDER BY s) AS id FROM b),
i AS (SELECT DstAddr, DstPort, min(s) AS incident_start, max(s) + INTERVAL 15 MINUTE AS incident_end, max(n) AS peak_sources
      FROM g GROUP BY DstAddr, DstPort, id),
r AS (SELECT i.*, SrcAddr, SrcAS, Bytes, Packets FROM i JOIN f USING (DstAddr, DstPort) WHERE t >= incident_start AND t < incident_end),
a AS (SELECT DstAddr, DstPort, incident_start, SrcAS,
             row_number() OVER (PARTITION BY DstAddr, DstPort, incident_start ORDER BY sum(Bytes) DESC, SrcAS) AS rn
      FROM r WHERE SrcAS > 0 GROUP BY DstAddr, DstPort, incident_start, SrcAS),
n AS (SELECT asn, trim(arg_max(provider, list_pos)) AS name FROM asn_names GROUP BY asn),
t AS (SELECT DstAddr, DstPort, incident_start, incident_end, peak_sources::BIGINT AS peak_sources,
             count(DISTINCT SrcAddr)::BIGINT AS sources, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes,
             sum(Packets)::BIGINT AS packets FROM r GROUP BY ALL)
SELECT t.*, a.SrcAS AS top_asn, CASE WHEN a.SrcAS IS NOT NULL THEN coalesce(n.name, 'AS' || a.SrcAS) END AS provider
FROM t LEFT JOIN (SELECT * FROM a WHERE rn = 1) a USING (DstAddr, DstPort, incident_start) LEFT JOIN n ON n.asn = a.SrcAS
"""
