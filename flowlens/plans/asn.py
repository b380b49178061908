"""AS page: headline figures, top AS numbers, detail with providers, suspicious AS,
the hourly timeline of the largest AS numbers, countries and busiest addresses.

``side``: 'source' uses the source AS (and source country / address), 'destination'
the destination ones, 'both' the source side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import known_text, ladder, to_gb
from flowlens.functions.lookups import with_provider
from flowlens.functions.time import in_window, utc_hour
from flowlens.operators.topk import share_of_shown, top_k
from flowlens.plans.sqlparts import window_cte


def side_columns(side: str) -> tuple[str, str, str]:
    """(AS column, country column, address column) of the chosen side."""
    if side == "destination":
        return "DstAS", "DstCountry", "DstAddr"
    if side in ("source", "both"):
        return "SrcAS", "SrcCountry", "SrcAddr"
    raise ValueError(f"side must be source, destination or both, not {side!r}")


def _window(flows: DataFrame, as_of, hours: int, side: str) -> DataFrame:
    asn = side_columns(side)[0]
    return in_window(flows, as_of, hours=hours).filter(F.col(asn) > 0)


def asn_summary(flows: DataFrame, as_of=None, hours: int = 24, side: str = "both") -> DataFrame:
    """Distinct AS numbers, flows, bytes and distinct sources plus destinations."""
    asn = side_columns(side)[0]
    w = _window(flows, as_of, hours, side)
    out = w.agg(F.count_distinct(asn).alias("asns"), F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                F.count_distinct("SrcAddr").alias("_s"), F.count_distinct("DstAddr").alias("_d"))
    return out.select("asns", "flows", "bytes", (F.col("_s") + F.col("_d")).alias("unique_ips"))


ASN_SUMMARY_SQL = f"""
WITH {window_cte('24 HOUR', where='SrcAS > 0')}
SELECT count(DISTINCT SrcAS)::BIGINT AS asns, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes,
       (count(DISTINCT SrcAddr) + count(DISTINCT DstAddr))::BIGINT AS unique_ips FROM w
"""


def asn_top10(flows: DataFrame, as_of=None, hours: int = 24, side: str = "both", k: int = 10) -> DataFrame:
    """The k AS numbers with most gigabytes."""
    asn = side_columns(side)[0]
    w = _window(flows, as_of, hours, side)
    agg = w.groupBy(F.col(asn).alias("asn")).agg(F.sum("Bytes").alias("_b"))
    return top_k(agg, k, ["_b"], ["asn"]).select("asn", to_gb(F.col("_b")).alias("gb"))


ASN_TOP10_SQL = f"""
WITH {window_cte('24 HOUR', where='SrcAS > 0')}
SELECT SrcAS AS asn, sum(Bytes) / 1073741824.0 AS gb FROM w GROUP BY 1 ORDER BY sum(Bytes) DESC, asn LIMIT 10
"""


def asn_detail(flows: DataFrame, asn_names: DataFrame, as_of=None, hours: int = 24, side: str = "both",
               k: int = 30) -> DataFrame:
    """Top AS numbers by bytes with country, provider, addresses and share of the rows shown."""
    asn, country, addr = side_columns(side)
    w = _window(flows, as_of, hours, side)
    agg = w.groupBy(F.col(asn).alias("asn")).agg(F.min(country).alias("country"), F.count(F.lit(1)).alias("flows"),
                                                 F.sum("Bytes").alias("bytes"), F.count_distinct(addr).alias("ips"))
    top = share_of_shown(top_k(agg, k, ["bytes"], ["asn"]), "bytes")
    return with_provider(top, "asn", asn_names).select("asn", "country", "provider", "flows", "bytes", "ips", "percent")


def asn_suspicious(flows: DataFrame, asn_names: DataFrame, as_of=None, hours: int = 24, side: str = "both",
                   min_ports: int = 50, min_targets: int = 30, min_attempts: int = 5000, k: int = 20) -> DataFrame:
    """AS numbers with scanning fan-out or very high volume, with threat and severity."""
    asn = side_columns(side)[0]
    w = _window(flows, as_of, hours, side)
    agg = w.groupBy(F.col(asn).alias("asn")).agg(F.count_distinct("DstPort").alias("ports"),
                                                 F.count_distinct("DstAddr").alias("targets"),
                                                 F.count(F.lit(1)).alias("attempts"))
    agg = agg.filter((F.col("ports") > min_ports) | (F.col("targets") > min_targets)
                     | (F.col("attempts") > min_attempts))
    top = with_provider(top_k(agg, k, ["attempts"], ["asn"]), "asn", asn_names)
    threat = ladder([(F.col("ports") > 100, "port_scan"), (F.col("targets") > 50, "network_scan"),
                     (F.col("attempts") > 10000, "high_volume")], "suspicious")
    sev = ladder([((F.col("attempts") > 50000) | (F.col("ports") > 200), "critical"),
                  ((F.col("attempts") > 20000) | (F.col("ports") > 100), "high"),
                  ((F.col("attempts") > 10000) | (F.col("ports") > 50), "medium")], "low")
    return top.select("asn", "provider", "ports", "targets", "attempts", threat.alias("threat"), sev.alias("severity"))


def asn_top5_timeline(flows: DataFrame, as_of=None, hours: int = 24, side: str = "both", k: int = 5) -> DataFrame:
    """Hourly gigabytes of the k largest AS numbers; hours without traffic give 0.

    The grid is every (hour with traffic, top AS): the hour list is a bounded array
    (one entry per hour of the window) attached through a scalar subquery and
    exploded, so no cartesian join is planned.
    """
    asn = side_columns(side)[0]
    w = _window(flows, as_of, hours, side).withColumn("hour", utc_hour())
    totals = w.groupBy(F.col(asn).alias("asn")).agg(F.sum("Bytes").alias("_b"))
    top = F.broadcast(top_k(totals, k, ["_b"], ["asn"]).select("asn"))
    hours_list = w.agg(F.array_sort(F.collect_set("hour")).alias("hs")).scalar()
    grid = top.select("asn", F.explode(hours_list).alias("hour"))
    hourly = (w.select(F.col(asn).alias("asn"), "hour", "Bytes").join(top, "asn", "left_semi")
              .groupBy("asn", "hour").agg(F.sum("Bytes").alias("_b")))
    out = grid.join(hourly, ["asn", "hour"], "left")
    return out.select("hour", "asn", F.coalesce(to_gb(F.col("_b")), F.lit(0.0)).alias("gb")).orderBy("hour", "asn")


ASN_TOP5_TIMELINE_SQL = f"""
WITH {window_cte('24 HOUR', where='SrcAS > 0')},
t AS (SELECT SrcAS AS asn FROM w GROUP BY 1 ORDER BY sum(Bytes) DESC, asn LIMIT 5),
h AS (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM w),
a AS (SELECT SrcAS AS asn, date_trunc('hour', ts) AS hour, sum(Bytes) AS b FROM w GROUP BY 1, 2)
SELECT h.hour, t.asn, coalesce(a.b / 1073741824.0, 0.0) AS gb
FROM h CROSS JOIN t LEFT JOIN a ON a.asn = t.asn AND a.hour = h.hour ORDER BY 1, 2
"""


def asn_by_country(flows: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Known source countries by bytes with their distinct source AS numbers and share shown."""
    w = in_window(flows, as_of, hours=hours).filter((F.col("SrcAS") > 0) & known_text("SrcCountry"))
    agg = w.groupBy("SrcCountry").agg(F.count_distinct("SrcAS").alias("asns"), F.count(F.lit(1)).alias("flows"),
                                      F.sum("Bytes").alias("bytes"))
    return share_of_shown(top_k(agg, k, ["bytes"], ["SrcCountry"]), "bytes")


ASN_BY_COUNTRY_SQL = f"""
WITH {window_cte('24 HOUR', where="SrcAS > 0 AND SrcCountry IS NOT NULL AND SrcCountry <> ''")},
t AS (SELECT SrcCountry, count(DISTINCT SrcAS)::BIGINT AS asns, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes
      FROM w GROUP BY 1 ORDER BY bytes DESC, SrcCountry LIMIT 20)
SELECT *, bytes * 100.0 / sum(bytes) OVER () AS percent FROM t
"""


def asn_top_ips(flows: DataFrame, asn_names: DataFrame, as_of=None, hours: int = 24, side: str = "both",
                k: int = 30) -> DataFrame:
    """Busiest (AS, address) pairs by flows, with port fan-out and a suspicious flag."""
    asn, _, addr = side_columns(side)
    w = _window(flows, as_of, hours, side)
    agg = w.groupBy(F.col(asn).alias("asn"), F.col(addr).alias("ip")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"), F.count_distinct("DstPort").alias("ports"))
    top = with_provider(top_k(agg, k, ["flows"], ["asn", "ip"]), "asn", asn_names)
    return top.select("asn", "ip", "provider", "flows", "bytes", "ports",
                      ((F.col("ports") > 50) | (F.col("flows") > 10000)).alias("suspicious"))
