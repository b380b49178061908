"""Main dashboard: headline tiles, top talkers, geography, protocols, ports,
suspicious groups, the traffic timeline, most active sources and QUIC.

Every panel takes ``direction`` ('input', 'output' or 'both') where the page does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import direction as by_direction
from flowlens.functions.columns import is_quic, known_text, ladder, to_mb
from flowlens.functions.lookups import with_protocol_name, with_provider, with_service_name
from flowlens.functions.time import as_instant, in_window, instant_lit, utc_hour
from flowlens.operators.samples import bounded_distinct_sample
from flowlens.operators.topk import ranked, share_of_shown, top_k
from flowlens.plans.sqlparts import window_cte


def _window(flows: DataFrame, as_of, hours: int, direction: str) -> DataFrame:
    return by_direction(in_window(flows, as_of, hours=hours), direction)


def general_stats(flows: DataFrame, as_of=None, hours: int = 24, direction: str = "both") -> DataFrame:
    """Flows, bytes, exact distinct sources / destinations / source countries."""
    w = _window(flows, as_of, hours, direction)
    out = w.agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                F.count_distinct("SrcAddr").alias("src_ips"), F.count_distinct("DstAddr").alias("dst_ips"),
                F.count_distinct("SrcCountry").alias("countries"))
    return out.select("flows", "bytes", "src_ips", "dst_ips",
                      (F.col("src_ips") + F.col("dst_ips")).alias("unique_ips"), "countries")


GENERAL_STATS_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes, count(DISTINCT SrcAddr)::BIGINT AS src_ips,
       count(DISTINCT DstAddr)::BIGINT AS dst_ips,
       (count(DISTINCT SrcAddr) + count(DISTINCT DstAddr))::BIGINT AS unique_ips,
       count(DISTINCT SrcCountry)::BIGINT AS countries
FROM w
"""


def dashboard_tiles(flows: DataFrame, as_of=None, ranges: tuple[int, ...] = (1, 6, 24, 168)) -> DataFrame:
    """Headline totals for every time range and direction, from one scan.

    Each row counts once, in the shortest range that holds it, with mergeable sketches
    of its addresses and country; longer ranges then merge the shorter ones.
    """
    age = F.when(F.lit(False), 0)
    rows = in_window(flows, as_of, hours=max(ranges))
    moment = as_instant(as_of)
    end = F.current_timestamp() if moment is None else instant_lit(moment)
    for hours in sorted(ranges):
        age = age.when(F.col("TimeReceived") > end - F.expr(f"INTERVAL {hours} HOURS"), hours)
    names = {"src_ips": "SrcAddr", "dst_ips": "DstAddr", "countries": "SrcCountry"}
    small = (rows.groupBy(age.alias("age"), F.coalesce(F.col("InIfBoundary") == "external", F.lit(False)).alias("input"),
                          F.coalesce(F.col("OutIfBoundary") == "external", F.lit(False)).alias("output"))
             .agg(F.count("*").alias("flows"), F.sum("Bytes").alias("bytes"),
                  *(F.hll_sketch_agg(column, 14).alias(name) for name, column in names.items())))
    tiles = flows.sparkSession.createDataFrame([(h, d) for h in ranges for d in ("both", "input", "output")], "hours int, direction string")
    counted = F.expr("age <= hours AND (direction = 'both' OR direction = 'input' AND input OR direction = 'output' AND output)")
    # Twelve tiles meet at most sixteen groups here.
    return (tiles.join(F.broadcast(small), counted, "left").groupBy("hours", "direction")
            .agg(F.coalesce(F.sum("flows"), F.lit(0)).alias("flows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
                 *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name) for name in names)))


def geo_share(flows: DataFrame, as_of=None, hours: int = 24, direction: str = "both", k: int = 15) -> DataFrame:
    """Top source countries by flows with their share of the countries shown."""
    w = _window(flows, as_of, hours, direction).filter(known_text("SrcCountry"))
    agg = w.groupBy("SrcCountry").agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"))
    return share_of_shown(top_k(agg, k, ["flows"], ["SrcCountry"]), "flows")


GEO_SHARE_SQL = f"""
WITH {window_cte('24 HOUR', where="SrcCountry IS NOT NULL AND SrcCountry <> ''")},
t AS (SELECT SrcCountry, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes FROM w GROUP BY SrcCountry
      ORDER BY flows DESC, SrcCountry LIMIT 15)
SELECT SrcCountry, flows, bytes, flows * 100.0 / sum(flows) OVER () AS percent FROM t
"""


def top_protocols(flows: DataFrame, protocol_names: DataFrame, as_of=None, hours: int = 24,
                  direction: str = "both", k: int = 10) -> DataFrame:
    """The k protocols with most flows, named."""
    w = _window(flows, as_of, hours, direction)
    agg = top_k(w.groupBy("Proto").agg(F.count(F.lit(1)).alias("flows")), k, ["flows"], ["Proto"])
    return with_protocol_name(agg, protocol_names).select("Proto", "protocol_name", "flows")


TOP_PROTOCOLS_SQL = f"""
WITH {window_cte('24 HOUR')},
t AS (SELECT Proto, count(*)::BIGINT AS flows FROM w GROUP BY Proto ORDER BY flows DESC, Proto LIMIT 10)
SELECT t.Proto, coalesce(p.name, 'Protocolo ' || t.Proto::VARCHAR) AS protocol_name, t.flows
FROM t LEFT JOIN protocol_names p ON p.proto = t.Proto
"""


def top_port_services(flows: DataFrame, service_ports: DataFrame, as_of=None, hours: int = 24,
                      direction: str = "both", k: int = 10) -> DataFrame:
    """The k busiest (destination port, protocol) pairs with the port's service name or ''."""
    w = _window(flows, as_of, hours, direction).filter(F.col("DstPort") > 0)
    agg = top_k(w.groupBy("DstPort", "Proto").agg(F.count(F.lit(1)).alias("flows")), k, ["flows"],
                ["DstPort", "Proto"])
    return with_service_name(agg, service_ports, out="service", fallback="").select("DstPort", "Proto", "service",
                                                                                    "flows")


TOP_PORT_SERVICES_SQL = f"""
WITH {window_cte('24 HOUR', where='DstPort > 0')},
t AS (SELECT DstPort, Proto, count(*)::BIGINT AS flows FROM w GROUP BY DstPort, Proto
      ORDER BY flows DESC, DstPort, Proto LIMIT 10)
SELECT t.DstPort, t.Proto, coalesce(s.name, '') AS service, t.flows FROM t LEFT JOIN service_ports s ON s.port = t.DstPort
"""


def suspicious_flows(flows: DataFrame, as_of=None, hours: int = 24, direction: str = "both",
                     min_attempts: int = 100, min_bytes: int = 10 ** 9, scan_attempts: int = 500,
                     exfil_bytes: int = 5 * 10 ** 9, k: int = 20) -> DataFrame:
    """Non-QUIC (source, destination, port, protocol) groups with many attempts or huge
    volume, classified as port scan, exfiltration, suspicious or high traffic."""
    w = _window(flows, as_of, hours, direction).filter(~is_quic())
    keys = ["SrcAddr", "DstAddr", "DstPort", "Proto"]
    agg = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.sum("Bytes").alias("bytes"))
    agg = agg.filter((F.col("attempts") > min_attempts) | (F.col("bytes") > min_bytes))
    top = top_k(agg, k, ["attempts"], keys)
    kind = [(F.col("attempts") > scan_attempts, "Port Scan"), (F.col("bytes") > exfil_bytes, "Data Exfiltration"),
            (F.col("attempts") > min_attempts, "Suspicious")]
    sev = [(F.col("attempts") > scan_attempts, "high"), (F.col("bytes") > exfil_bytes, "high"),
           (F.col("attempts") > min_attempts, "medium")]
    return top.select(*keys, "attempts", "bytes", ladder(kind, "High Traffic").alias("type"),
                      ladder(sev, "low").alias("severity"))


SUSPICIOUS_FLOWS_SQL = f"""
WITH {window_cte('24 HOUR', where='NOT (Proto = 17 AND (SrcPort = 443 OR DstPort = 443))')},
t AS (SELECT SrcAddr, DstAddr, DstPort, Proto, count(*)::BIGINT AS attempts, sum(Bytes)::BIGINT AS bytes
      FROM w GROUP BY ALL HAVING count(*) > 100 OR sum(Bytes) > 1000000000
      ORDER BY attempts DESC, SrcAddr, DstAddr, DstPort, Proto LIMIT 20)
SELECT *, CASE WHEN attempts > 500 THEN 'Port Scan' WHEN bytes > 5000000000 THEN 'Data Exfiltration'
               WHEN attempts > 100 THEN 'Suspicious' ELSE 'High Traffic' END AS type,
          CASE WHEN attempts > 500 THEN 'high' WHEN bytes > 5000000000 THEN 'high'
               WHEN attempts > 100 THEN 'medium' ELSE 'low' END AS severity
FROM t
"""


def traffic_timeline(flows: DataFrame, as_of=None, hours: int = 24, direction: str = "both") -> DataFrame:
    """Megabytes and flows per UTC hour, oldest first."""
    w = _window(flows, as_of, hours, direction)
    return (w.groupBy(utc_hour().alias("hour")).agg(to_mb(F.sum("Bytes")).alias("mb"), F.count(F.lit(1)).alias("flows"))
            .orderBy("hour"))


TRAFFIC_TIMELINE_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT date_trunc('hour', ts) AS hour, sum(Bytes) / 1048576.0 AS mb, count(*)::BIGINT AS flows FROM w GROUP BY 1 ORDER BY 1
"""


def active_ips(flows: DataFrame, asn_names: DataFrame, as_of=None, hours: int = 24, direction: str = "both",
               k: int = 20, n_ports: int = 10, n_dsts: int = 5, max_ports: int = 100, max_dsts: int = 50) -> DataFrame:
    """Most active sources with origin, fan-out, sample ports / destinations and a flag.

    The aggregate picks the top k first; samples are then drawn only for those k
    sources (semi-join back to the window) with a salted bounded sample, so a hot
    scanner never sorts its whole fan-out in one task.
    """
    w = _window(flows, as_of, hours, direction)
    agg = w.groupBy("SrcAddr").agg(
        F.min("SrcCountry").alias("country"), F.min("SrcAS").alias("asn"), F.count(F.lit(1)).alias("flows"),
        F.sum("Bytes").alias("bytes"), F.count_distinct("DstPort").alias("ports"),
        F.count_distinct("DstAddr").alias("dsts"))
    top = top_k(agg, k, ["flows"], ["SrcAddr"])
    keys = F.broadcast(top.select("SrcAddr"))
    rows = w.select("SrcAddr", "DstPort", "DstAddr").join(keys, "SrcAddr", "left_semi")
    ports = bounded_distinct_sample(rows, ["SrcAddr"], "DstPort", n_ports, "sample_ports")
    dsts = bounded_distinct_sample(rows, ["SrcAddr"], "DstAddr", n_dsts, "sample_dsts")
    out = with_provider(top, "asn", asn_names).join(ports, "SrcAddr", "left").join(dsts, "SrcAddr", "left")
    return out.select(
        "SrcAddr", "country", "asn", "provider", "flows", "bytes", "ports", "dsts",
        F.coalesce("sample_ports", F.array().cast("array<int>")).alias("sample_ports"),
        F.coalesce("sample_dsts", F.array().cast("array<string>")).alias("sample_dsts"),
        ((F.col("ports") > max_ports) | (F.col("dsts") > max_dsts)).alias("suspicious"))


def quic_stats(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """QUIC flows, bytes and distinct sources plus distinct destinations."""
    w = in_window(flows, as_of, hours=hours).filter(is_quic())
    out = w.agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                F.count_distinct("SrcAddr").alias("_s"), F.count_distinct("DstAddr").alias("_d"))
    return out.select("flows", "bytes", (F.col("_s") + F.col("_d")).alias("unique_ips"))


QUIC_STATS_SQL = f"""
WITH {window_cte('24 HOUR', where='Proto = 17 AND (SrcPort = 443 OR DstPort = 443)')}
SELECT count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes,
       (count(DISTINCT SrcAddr) + count(DISTINCT DstAddr))::BIGINT AS unique_ips FROM w
"""


def quic_pairs(flows: DataFrame, asn_names: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Top QUIC pairs by flows with destination country, AS and provider."""
    w = in_window(flows, as_of, hours=hours).filter(is_quic())
    agg = w.groupBy("SrcAddr", "DstAddr").agg(
        F.min("DstCountry").alias("dst_country"), F.min("DstAS").alias("dst_as"),
        F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"))
    top = top_k(agg, k, ["flows"], ["SrcAddr", "DstAddr"])
    return with_provider(top, "dst_as", asn_names).select("SrcAddr", "DstAddr", "dst_country", "dst_as", "provider",
                                                          "flows", "bytes")


def _current_names_sql() -> str:
    return ("names AS (SELECT asn, arg_max(trim(provider), list_pos) AS provider_name FROM asn_names GROUP BY asn)")


QUIC_PAIRS_SQL = f"""
WITH {window_cte('24 HOUR', where='Proto = 17 AND (SrcPort = 443 OR DstPort = 443)')}, {_current_names_sql()},
t AS (SELECT SrcAddr, DstAddr, min(DstCountry) AS dst_country, min(DstAS) AS dst_as, count(*)::BIGINT AS flows,
             sum(Bytes)::BIGINT AS bytes FROM w GROUP BY SrcAddr, DstAddr ORDER BY flows DESC, SrcAddr, DstAddr LIMIT 20)
SELECT t.SrcAddr, t.DstAddr, t.dst_country, t.dst_as, coalesce(n.provider_name, 'AS' || t.dst_as::VARCHAR) AS provider,
       t.flows, t.bytes
FROM t LEFT JOIN names n ON n.asn = t.dst_as
"""


def top_talkers(flows: DataFrame, as_of=None, hours: int = 24, direction: str = "both", k: int = 10,
                suspicious_bytes: int = 10 ** 9) -> DataFrame:
    """Ranked top pairs by bytes with a flag above ``suspicious_bytes``."""
    w = _window(flows, as_of, hours, direction)
    agg = w.groupBy("SrcAddr", "DstAddr").agg(F.sum("Bytes").alias("bytes"), F.sum("Packets").alias("packets"),
                                              F.count(F.lit(1)).alias("flows"))
    top = ranked(top_k(agg, k, ["bytes"], ["SrcAddr", "DstAddr"]), ["bytes"], ["SrcAddr", "DstAddr"])
    return top.select("rank", "SrcAddr", "DstAddr", "bytes", "packets", "flows",
                      (F.col("bytes") > suspicious_bytes).alias("suspicious"))


TOP_TALKERS_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT row_number() OVER (ORDER BY sum(Bytes) DESC, SrcAddr, DstAddr)::INTEGER AS rank, SrcAddr, DstAddr,
       sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets, count(*)::BIGINT AS flows,
       sum(Bytes) > 1000000000 AS suspicious
FROM w GROUP BY SrcAddr, DstAddr ORDER BY bytes DESC, SrcAddr, DstAddr LIMIT 10
"""
