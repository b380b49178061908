"""Traffic catalogue: the stand-alone reports over the flow table.

Totals, time series, top talkers and conversations, country, protocol, port and
application breakdowns, and the simple threshold detectors (scans, DDoS targets,
exfiltration, watch-listed countries, off-hours transfers).  Every function takes
the flow DataFrame first, then ``as_of`` (end of the look-back window; ``None``
means now) and keyword thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import (known_text, ladder, round_half_up, safe_div, to_gb, to_mb)
from flowlens.functions.lookups import with_protocol_name, with_service_name
from flowlens.functions.time import hour_in_tz, hour_of_day, in_window, utc_date, utc_hour, utc_minute
from flowlens.operators.median import exact_median as median
from flowlens.operators.topk import top_k
from flowlens.plans.sqlparts import window_cte

HOME_COUNTRY = "BR"
# Countries whose inbound traffic is reported by the watch-list report.
WATCHLIST = ("CN", "RU", "KP", "IR")


def realtime_totals(flows: DataFrame, as_of=None, minutes: int = 5) -> DataFrame:
    """Flows, bytes, packets, mean flow size and packets per second of the last minutes."""
    w = in_window(flows, as_of, minutes=minutes)
    out = w.agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"), F.sum("Packets").alias("packets"))
    return out.select(
        "flows", "bytes", "packets",
        safe_div(F.col("bytes"), F.col("flows")).alias("avg_bytes"),
        round_half_up(F.col("packets") / F.lit(float(minutes * 60))).alias("packets_per_second"),
    )


REALTIME_5M_SQL = f"""
WITH {window_cte('5 MINUTE')}
SELECT count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets,
       sum(Bytes)::DOUBLE / nullif(count(*), 0) AS avg_bytes,
       floor(sum(Packets) / 300.0 + 0.5)::BIGINT AS packets_per_second
FROM w
"""


def flows_per_minute(flows: DataFrame, as_of=None, hours: int = 1) -> DataFrame:
    """Flow count and megabytes per UTC minute, newest first."""
    w = in_window(flows, as_of, hours=hours)
    return (w.groupBy(utc_minute().alias("minute"))
            .agg(F.count(F.lit(1)).alias("flows"), to_mb(F.sum("Bytes")).alias("mb"))
            .orderBy(F.col("minute").desc()))


FLOWS_PER_MINUTE_SQL = f"""
WITH {window_cte('1 HOUR')}
SELECT date_trunc('minute', ts) AS minute, count(*)::BIGINT AS flows, sum(Bytes) / 1048576.0 AS mb
FROM w GROUP BY 1 ORDER BY 1 DESC
"""


def top_sources(flows: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Source addresses with most bytes: flows, bytes, packets and mean flow size."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr").agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                                   F.sum("Packets").alias("packets"))
    agg = agg.withColumn("avg_bytes", safe_div(F.col("bytes"), F.col("flows")))
    return top_k(agg, k, ["bytes"], ["SrcAddr"])


TOP_SOURCES_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT SrcAddr, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets,
       sum(Bytes)::DOUBLE / count(*) AS avg_bytes
FROM w GROUP BY SrcAddr ORDER BY bytes DESC, SrcAddr LIMIT 20
"""


def top_pairs(flows: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Ordered (source, destination) pairs with most bytes."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr", "DstAddr").agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                                              F.sum("Packets").alias("packets"))
    return top_k(agg, k, ["bytes"], ["SrcAddr", "DstAddr"])


TOP_PAIRS_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT SrcAddr, DstAddr, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets
FROM w GROUP BY SrcAddr, DstAddr ORDER BY bytes DESC, SrcAddr, DstAddr LIMIT 20
"""


def bandwidth_bidir(flows: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Addresses by bytes sent plus bytes received, from one scan of the window.

    Each flow is turned into two (address, sent, received) entries; the partial
    aggregation combines them per task before the shuffle on the address.
    """
    w = in_window(flows, as_of, hours=hours)
    sides = w.select(F.explode(F.array(
        F.struct(F.col("SrcAddr").alias("ip"), F.col("Bytes").alias("s"), F.lit(0).cast("long").alias("r")),
        F.struct(F.col("DstAddr").alias("ip"), F.lit(0).cast("long").alias("s"), F.col("Bytes").alias("r")),
    )).alias("e")).select("e.*")
    agg = sides.groupBy("ip").agg(F.sum("s").alias("bytes_sent"), F.sum("r").alias("bytes_received"))
    agg = agg.withColumn("bandwidth", F.col("bytes_sent") + F.col("bytes_received"))
    return top_k(agg, k, ["bandwidth"], ["ip"])


BANDWIDTH_BIDIR_SQL = f"""
WITH {window_cte('24 HOUR')},
sides AS (SELECT SrcAddr AS ip, Bytes AS s, 0 AS r FROM w UNION ALL SELECT DstAddr AS ip, 0 AS s, Bytes AS r FROM w)
SELECT ip, sum(s)::BIGINT AS bytes_sent, sum(r)::BIGINT AS bytes_received, (sum(s) + sum(r))::BIGINT AS bandwidth
FROM sides GROUP BY ip ORDER BY bandwidth DESC, ip LIMIT 20
"""


def country_traffic(flows: DataFrame, as_of=None, hours: int = 24, side: str = "Src") -> DataFrame:
    """Flows, gigabytes and exact distinct addresses per known country of one side."""
    country, addr, out = f"{side}Country", f"{side}Addr", f"{side.lower()}_ips"
    w = in_window(flows, as_of, hours=hours).filter(known_text(country))
    return w.groupBy(country).agg(F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"),
                                  F.count_distinct(addr).alias(out))


def src_country_traffic(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return country_traffic(flows, as_of, hours, "Src")


def dst_country_traffic(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return country_traffic(flows, as_of, hours, "Dst")


SRC_COUNTRY_TRAFFIC_SQL = f"""
WITH {window_cte('24 HOUR', where="SrcCountry IS NOT NULL AND SrcCountry <> ''")}
SELECT SrcCountry, count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb, count(DISTINCT SrcAddr)::BIGINT AS src_ips
FROM w GROUP BY SrcCountry
"""

DST_COUNTRY_TRAFFIC_SQL = f"""
WITH {window_cte('24 HOUR', where="DstCountry IS NOT NULL AND DstCountry <> ''")}
SELECT DstCountry, count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb, count(DISTINCT DstAddr)::BIGINT AS dst_ips
FROM w GROUP BY DstCountry
"""


def national_share(flows: DataFrame, as_of=None, hours: int = 24, home: str = HOME_COUNTRY) -> DataFrame:
    """Domestic ('Nacional'), one-side-home ('Internacional') and transit ('Externo') traffic."""
    w = in_window(flows, as_of, hours=hours)
    src_home = F.coalesce(F.col("SrcCountry") == home, F.lit(False))
    dst_home = F.coalesce(F.col("DstCountry") == home, F.lit(False))
    scope = F.when(src_home & dst_home, "Nacional").when(src_home | dst_home, "Internacional").otherwise("Externo")
    return w.groupBy(scope.alias("scope")).agg(F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"))


NATIONAL_SHARE_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT CASE WHEN coalesce(SrcCountry = 'BR', false) AND coalesce(DstCountry = 'BR', false) THEN 'Nacional'
            WHEN coalesce(SrcCountry = 'BR', false) OR coalesce(DstCountry = 'BR', false) THEN 'Internacional'
            ELSE 'Externo' END AS scope,
       count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb
FROM w GROUP BY 1
"""


def protocol_breakdown(flows: DataFrame, protocol_names: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Flows and gigabytes per IP protocol with its name, largest first."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("Proto").agg(F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"))
    named = with_protocol_name(agg, protocol_names)
    return named.select("Proto", "protocol_name", "flows", "gb").orderBy(F.col("gb").desc(), "Proto")


PROTOCOL_BREAKDOWN_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT w.Proto, coalesce(any_value(p.name), 'Protocolo ' || w.Proto::VARCHAR) AS protocol_name,
       count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb
FROM w LEFT JOIN protocol_names p ON p.proto = w.Proto GROUP BY w.Proto ORDER BY gb DESC
"""


def top_dst_ports(flows: DataFrame, service_ports: DataFrame, as_of=None, hours: int = 24, k: int = 30) -> DataFrame:
    """Destination ports (port > 0) with most megabytes, with service names."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("DstPort") > 0)
    agg = w.groupBy("DstPort").agg(F.count(F.lit(1)).alias("flows"), to_mb(F.sum("Bytes")).alias("mb"))
    top = top_k(agg, k, ["mb"], ["DstPort"])
    return with_service_name(top, service_ports).select("DstPort", "service_name", "flows", "mb")


TOP_DST_PORTS_SQL = f"""
WITH {window_cte('24 HOUR', where='DstPort > 0')},
a AS (SELECT DstPort, count(*)::BIGINT AS flows, sum(Bytes) / 1048576.0 AS mb FROM w GROUP BY DstPort
      ORDER BY mb DESC, DstPort LIMIT 30)
SELECT a.DstPort, coalesce(s.name, 'Unknown') AS service_name, a.flows, a.mb
FROM a LEFT JOIN service_ports s ON s.port = a.DstPort
"""


def high_port_usage(flows: DataFrame, as_of=None, hours: int = 24, min_port: int = 10000, k: int = 20) -> DataFrame:
    """Destination ports above ``min_port`` with most flows."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("DstPort") > min_port)
    agg = w.groupBy("DstPort").agg(F.count(F.lit(1)).alias("flows"), to_mb(F.sum("Bytes")).alias("mb"),
                                   F.count_distinct("SrcAddr").alias("src_ips"))
    return top_k(agg, k, ["flows"], ["DstPort"])


HIGH_PORT_USAGE_SQL = f"""
WITH {window_cte('24 HOUR', where='DstPort > 10000')}
SELECT DstPort, count(*)::BIGINT AS flows, sum(Bytes) / 1048576.0 AS mb, count(DISTINCT SrcAddr)::BIGINT AS src_ips
FROM w GROUP BY DstPort ORDER BY flows DESC, DstPort LIMIT 20
"""


def port_scan_sources(flows: DataFrame, as_of=None, hours: int = 1, min_ports: int = 50,
                      min_attempts: int | None = 500) -> DataFrame:
    """Sources with more than ``min_ports`` distinct destination ports or more than
    ``min_attempts`` flows (``None`` disables the attempts rule)."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr").agg(F.count_distinct("DstPort").alias("ports"), F.count(F.lit(1)).alias("attempts"),
                                   F.count_distinct("DstAddr").alias("targets"))
    cond = F.col("ports") > min_ports
    if min_attempts is not None:
        cond = cond | (F.col("attempts") > min_attempts)
    return agg.filter(cond).orderBy(F.col("ports").desc(), "SrcAddr")


PORT_SCAN_SOURCES_SQL = f"""
WITH {window_cte('1 HOUR')}
SELECT SrcAddr, count(DISTINCT DstPort)::BIGINT AS ports, count(*)::BIGINT AS attempts,
       count(DISTINCT DstAddr)::BIGINT AS targets
FROM w GROUP BY SrcAddr HAVING count(DISTINCT DstPort) > 50 OR count(*) > 500 ORDER BY ports DESC
"""


def ddos_targets(flows: DataFrame, as_of=None, minutes: int = 15, min_sources: int = 100) -> DataFrame:
    """(destination, port) pairs reached by more than ``min_sources`` distinct sources."""
    w = in_window(flows, as_of, minutes=minutes)
    agg = w.groupBy("DstAddr", "DstPort").agg(F.count_distinct("SrcAddr").alias("sources"),
                                              F.count(F.lit(1)).alias("flows"), F.sum("Packets").alias("packets"))
    return agg.filter(F.col("sources") > min_sources).orderBy(F.col("sources").desc(), "DstAddr", "DstPort")


DDOS_TARGETS_SQL = f"""
WITH {window_cte('15 MINUTE')}
SELECT DstAddr, DstPort, count(DISTINCT SrcAddr)::BIGINT AS sources, count(*)::BIGINT AS flows,
       sum(Packets)::BIGINT AS packets
FROM w GROUP BY DstAddr, DstPort HAVING count(DISTINCT SrcAddr) > 100 ORDER BY sources DESC
"""


def exfiltration_pairs(flows: DataFrame, as_of=None, hours: int = 1, min_gb: float = 10) -> DataFrame:
    """Pairs moving more than ``min_gb`` gigabytes, with mean bytes per second of duration."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr", "DstAddr").agg(
        to_gb(F.sum("Bytes")).alias("gb"), F.count(F.lit(1)).alias("flows"),
        F.avg(safe_div(F.col("Bytes"), F.col("Duration"))).alias("avg_rate"))
    return agg.filter(F.col("gb") > min_gb).orderBy(F.col("gb").desc(), "SrcAddr", "DstAddr")


EXFILTRATION_PAIRS_SQL = f"""
WITH {window_cte('1 HOUR')}
SELECT SrcAddr, DstAddr, sum(Bytes) / 1073741824.0 AS gb, count(*)::BIGINT AS flows,
       avg(Bytes::DOUBLE / nullif(Duration, 0)) AS avg_rate
FROM w GROUP BY SrcAddr, DstAddr HAVING sum(Bytes) / 1073741824.0 > 10 ORDER BY gb DESC
"""


def country_watchlist(flows: DataFrame, as_of=None, hours: int = 24,
                      countries: Sequence[str] = WATCHLIST) -> DataFrame:
    """Per (source, destination, destination country) traffic toward listed countries."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("DstCountry").isin(list(countries)))
    agg = w.groupBy("SrcAddr", "DstAddr", "DstCountry").agg(F.count(F.lit(1)).alias("flows"),
                                                            to_mb(F.sum("Bytes")).alias("mb"))
    return agg.orderBy(F.col("mb").desc(), "SrcAddr", "DstAddr", "DstCountry")


COUNTRY_WATCHLIST_SQL = f"""
WITH {window_cte('24 HOUR', where="DstCountry IN ('CN', 'RU', 'KP', 'IR')")}
SELECT SrcAddr, DstAddr, DstCountry, count(*)::BIGINT AS flows, sum(Bytes) / 1048576.0 AS mb
FROM w GROUP BY SrcAddr, DstAddr, DstCountry ORDER BY mb DESC
"""


def off_hours_transfers(flows: DataFrame, as_of=None, hours: int = 24, start: int = 6, end: int = 22,
                        min_gb: float = 5, tz: str = "UTC") -> DataFrame:
    """Pairs moving more than ``min_gb`` gigabytes at hours before ``start`` or after ``end``."""
    w = in_window(flows, as_of, hours=hours)
    h = hour_of_day("TimeReceived", tz)
    w = w.filter((h < start) | (h > end))
    agg = w.groupBy("SrcAddr", "DstAddr").agg(to_gb(F.sum("Bytes")).alias("gb"), F.count(F.lit(1)).alias("flows"))
    return agg.filter(F.col("gb") > min_gb).orderBy(F.col("gb").desc(), "SrcAddr", "DstAddr")


OFF_HOURS_TRANSFERS_SQL = f"""
WITH {window_cte('24 HOUR', where="hour(timezone('UTC', TimeReceived)) < 6 OR hour(timezone('UTC', TimeReceived)) > 22")}
SELECT SrcAddr, DstAddr, sum(Bytes) / 1073741824.0 AS gb, count(*)::BIGINT AS flows
FROM w GROUP BY SrcAddr, DstAddr HAVING sum(Bytes) / 1073741824.0 > 5 ORDER BY gb DESC
"""


def many_port_sources(flows: DataFrame, as_of=None, hours: int = 1, min_ports: int = 100) -> DataFrame:
    """Sources reaching more than ``min_ports`` distinct destination ports."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr").agg(F.count_distinct("DstPort").alias("ports"),
                                   F.count_distinct("DstAddr").alias("targets"), F.count(F.lit(1)).alias("flows"))
    return agg.filter(F.col("ports") > min_ports).orderBy(F.col("ports").desc(), "SrcAddr")


MANY_PORT_SOURCES_SQL = f"""
WITH {window_cte('1 HOUR')}
SELECT SrcAddr, count(DISTINCT DstPort)::BIGINT AS ports, count(DISTINCT DstAddr)::BIGINT AS targets,
       count(*)::BIGINT AS flows
FROM w GROUP BY SrcAddr HAVING count(DISTINCT DstPort) > 100 ORDER BY ports DESC
"""


def daily_summary(flows: DataFrame, as_of=None, hours: int = 24, exact_median: bool = True) -> DataFrame:
    """One row: flows, gigabytes, packets, distinct sources and destinations, mean and
    median flow size (exact median interpolates the two middle values)."""
    w = in_window(flows, as_of, hours=hours)
    totals = w.agg(
        F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"), F.sum("Packets").alias("packets"),
        F.count_distinct("SrcAddr").alias("src_ips"), F.count_distinct("DstAddr").alias("dst_ips"),
        F.avg("Bytes").alias("avg_bytes"), F.percentile_approx("Bytes", 0.5, 10000).cast("double").alias("median_bytes"))
    return totals.withColumn("median_bytes", median(w, "Bytes").scalar()) if exact_median else totals


DAILY_SUMMARY_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb, sum(Packets)::BIGINT AS packets,
       count(DISTINCT SrcAddr)::BIGINT AS src_ips, count(DISTINCT DstAddr)::BIGINT AS dst_ips,
       avg(Bytes) AS avg_bytes, median(Bytes)::DOUBLE AS median_bytes
FROM w
"""


def flows_per_hour(flows: DataFrame, as_of=None, hours: int = 24, tz: str = "UTC") -> DataFrame:
    """Flows, gigabytes and millions of packets per hour (in ``tz``), newest first."""
    w = in_window(flows, as_of, hours=hours)
    return (w.groupBy(hour_in_tz("TimeReceived", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"),
                 (F.sum("Packets") / F.lit(1e6)).alias("mpackets"))
            .orderBy(F.col("hour").desc()))


FLOWS_PER_HOUR_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb,
       sum(Packets) / 1000000.0 AS mpackets
FROM w GROUP BY 1 ORDER BY 1 DESC
"""


def top_source_asn(flows: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Known source AS numbers with most gigabytes."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("SrcAS") > 0)
    agg = w.groupBy("SrcAS").agg(F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"),
                                 F.count_distinct("SrcAddr").alias("src_ips"))
    return top_k(agg, k, ["gb"], ["SrcAS"])


TOP_SOURCE_ASN_SQL = f"""
WITH {window_cte('24 HOUR', where='SrcAS > 0')}
SELECT SrcAS, count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb, count(DISTINCT SrcAddr)::BIGINT AS src_ips
FROM w GROUP BY SrcAS ORDER BY gb DESC, SrcAS LIMIT 20
"""


def duration_by_destination(flows: DataFrame, as_of=None, hours: int = 1, k: int = 20) -> DataFrame:
    """Destinations with the longest mean flow duration (flows with a positive duration)."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("Duration") > 0)
    agg = w.groupBy("DstAddr").agg(F.avg("Duration").alias("avg_duration"), F.count(F.lit(1)).alias("flows"))
    return top_k(agg, k, ["avg_duration"], ["DstAddr"])


DURATION_BY_DESTINATION_SQL = f"""
WITH {window_cte('1 HOUR', where='Duration > 0')}
SELECT DstAddr, avg(Duration)::DOUBLE AS avg_duration, count(*)::BIGINT AS flows
FROM w GROUP BY DstAddr ORDER BY avg_duration DESC, DstAddr LIMIT 20
"""


def packet_size_hourly(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Per UTC hour: mean of per-flow bytes per packet, and total bytes over total packets."""
    w = in_window(flows, as_of, hours=hours)
    return (w.groupBy(utc_hour().alias("hour"))
            .agg(F.avg(safe_div(F.col("Bytes"), F.col("Packets"))).alias("avg_packet_size"),
                 safe_div(F.sum("Bytes"), F.sum("Packets")).alias("overall_avg"))
            .orderBy(F.col("hour").desc()))


PACKET_SIZE_HOURLY_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT date_trunc('hour', ts) AS hour, avg(CASE WHEN Packets > 0 THEN Bytes::DOUBLE / Packets END) AS avg_packet_size,
       sum(Bytes)::DOUBLE / nullif(sum(Packets), 0) AS overall_avg
FROM w GROUP BY 1 ORDER BY 1 DESC
"""


def daily_report(flows: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per UTC day of the last ``days``: flows, gigabytes and exact distinct addresses."""
    w = in_window(flows, as_of, days=days)
    return (w.groupBy(utc_date().alias("day"))
            .agg(F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"),
                 F.count_distinct("SrcAddr").alias("src_ips"), F.count_distinct("DstAddr").alias("dst_ips"))
            .orderBy(F.col("day").desc()))


DAILY_REPORT_SQL = f"""
WITH {window_cte('7 DAY')}
SELECT ts::DATE AS day, count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb,
       count(DISTINCT SrcAddr)::BIGINT AS src_ips, count(DISTINCT DstAddr)::BIGINT AS dst_ips
FROM w GROUP BY 1 ORDER BY 1 DESC
"""


def application_label():
    """Application guessed from ports, checking the destination or source port."""
    def either(*ports):
        return F.col("DstPort").isin(list(ports)) | F.col("SrcPort").isin(list(ports))

    torrent = F.col("DstPort").between(6881, 6889) | F.col("SrcPort").between(6881, 6889)
    return ladder([
        (either(80, 8080), "HTTP"), (either(443, 8443), "HTTPS"), (either(22), "SSH"), (either(21), "FTP"),
        (either(25, 587), "Email"), (either(53), "DNS"), (torrent, "BitTorrent"), (either(3389), "RDP"),
    ], "Other")


def application_mix(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Flows and gigabytes per application guessed from ports."""
    w = in_window(flows, as_of, hours=hours)
    return w.groupBy(application_label().alias("application")).agg(
        F.count(F.lit(1)).alias("flows"), to_gb(F.sum("Bytes")).alias("gb"))


APPLICATION_MIX_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT CASE WHEN DstPort IN (80, 8080) OR SrcPort IN (80, 8080) THEN 'HTTP'
            WHEN DstPort IN (443, 8443) OR SrcPort IN (443, 8443) THEN 'HTTPS'
            WHEN DstPort = 22 OR SrcPort = 22 THEN 'SSH'
            WHEN DstPort = 21 OR SrcPort = 21 THEN 'FTP'
            WHEN DstPort IN (25, 587) OR SrcPort IN (25, 587) THEN 'Email'
            WHEN DstPort = 53 OR SrcPort = 53 THEN 'DNS'
            WHEN DstPort BETWEEN 6881 AND 6889 OR SrcPort BETWEEN 6881 AND 6889 THEN 'BitTorrent'
            WHEN DstPort = 3389 OR SrcPort = 3389 THEN 'RDP'
            ELSE 'Other' END AS application,
       count(*)::BIGINT AS flows, sum(Bytes) / 1073741824.0 AS gb
FROM w GROUP BY 1
"""
