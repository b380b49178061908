"""Attack page: detectors for floods between pairs, port scans, brute force, flow-rate
floods, traffic spikes and attacks leaving the own AS, plus their union views
(type counts, severity filter, alerts).

All detectors share one severity vocabulary: low < medium < high < critical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import labelled, ladder, round_half_up, severity_by
from flowlens.functions.time import in_window, minutes_between, utc_hour, utc_text
from flowlens.operators.topk import top_k
from flowlens.plans.sqlparts import window_cte

# Remote-access and database ports watched for repeated logins.
BRUTE_FORCE_PORTS = (22, 23, 3389, 21, 3306, 1433, 5432)
# Service names of those ports.
BRUTE_FORCE_SERVICES = [(22, "SSH"), (23, "Telnet"), (3389, "RDP"), (21, "FTP"), (3306, "MySQL"),
                        (1433, "MSSQL"), (5432, "PostgreSQL")]
# Attack type by destination port for outbound attacks.
ATTACK_TYPES = [(22, "SSH Brute Force"), (23, "Telnet Attack"), (3389, "RDP Attack"), (21, "FTP Attack"),
                (3306, "MySQL Attack"), (1433, "MSSQL Attack")]
SEVERITY_ORDER = {"low": 0, "medium": 1, "high": 2, "critical": 3}


def attack_summary(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Flows and exact distinct sources and targets of the window."""
    w = in_window(flows, as_of, hours=hours)
    return w.agg(F.count(F.lit(1)).alias("flows"), F.count_distinct("SrcAddr").alias("sources"),
                 F.count_distinct("DstAddr").alias("targets"))


ATTACK_SUMMARY_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT count(*)::BIGINT AS flows, count(DISTINCT SrcAddr)::BIGINT AS sources, count(DISTINCT DstAddr)::BIGINT AS targets
FROM w
"""


def attack_summary_windowed(flows: DataFrame, as_of=None, hours: int = 24, min_flows: int = 100,
                            min_ports: int = 20, min_service_attempts: int = 50,
                            service_ports: Sequence[int] = BRUTE_FORCE_PORTS) -> DataFrame:
    """Flows, sources and targets over the flows of noisy sources (many flows or many
    ports) or of hammered (source, target, service port) triples.

    The per-key counts are aggregated first and joined back as key sets, instead of
    counting over a window partition (which would sort a hot source's rows in one task).
    """
    w = in_window(flows, as_of, hours=hours)
    noisy = (w.groupBy("SrcAddr").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("DstPort").alias("p"))
             .filter((F.col("n") > min_flows) | (F.col("p") > min_ports))
             .select("SrcAddr", F.lit(True).alias("_noisy")))
    hammered = (w.filter(F.col("DstPort").isin(list(service_ports)))
                .groupBy("SrcAddr", "DstAddr", "DstPort").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > min_service_attempts)
                .select("SrcAddr", "DstAddr", "DstPort", F.lit(True).alias("_hammered")))
    rows = (w.select("SrcAddr", "DstAddr", "DstPort")
            .join(noisy, "SrcAddr", "left")
            .join(hammered, ["SrcAddr", "DstAddr", "DstPort"], "left")
            .filter(F.col("_noisy").isNotNull() | F.col("_hammered").isNotNull()))
    return rows.agg(F.count(F.lit(1)).alias("flows"), F.count_distinct("SrcAddr").alias("sources"),
                    F.count_distinct("DstAddr").alias("targets"))


ATTACK_SUMMARY_WINDOWED_SQL = f"""
WITH {window_cte('24 HOUR')},
s AS (SELECT SrcAddr FROM w GROUP BY SrcAddr HAVING count(*) > 100 OR count(DISTINCT DstPort) > 20),
t AS (SELECT SrcAddr, DstAddr, DstPort FROM w WHERE DstPort IN (22, 23, 3389, 21, 3306, 1433, 5432)
      GROUP BY ALL HAVING count(*) > 50),
c AS (SELECT * FROM w WHERE SrcAddr IN (SELECT SrcAddr FROM s)
      OR (SrcAddr, DstAddr, DstPort) IN (SELECT (SrcAddr, DstAddr, DstPort) FROM t))
SELECT count(*)::BIGINT AS flows, count(DISTINCT SrcAddr)::BIGINT AS sources, count(DISTINCT DstAddr)::BIGINT AS targets
FROM c
"""


def ddos_pairs(flows: DataFrame, as_of=None, hours: int = 24, flows_ps: float = 100, bytes_ps: float = 10 ** 8,
               packets_ps: float = 10 ** 4, seconds: int = 60, k: int = 50) -> DataFrame:
    """Pairs whose window totals exceed per-second thresholds times ``seconds``."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr", "DstAddr").agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                                              F.sum("Packets").alias("packets"))
    agg = agg.filter((F.col("flows") > flows_ps * seconds) | (F.col("bytes") > bytes_ps * seconds)
                     | (F.col("packets") > packets_ps * seconds))
    top = top_k(agg, k, ["flows"], ["SrcAddr", "DstAddr"])
    sev = ladder([((F.col("flows") > 10000) | (F.col("bytes") > 10 ** 9), "critical"),
                  ((F.col("flows") > 5000) | (F.col("bytes") > 5 * 10 ** 8), "high"),
                  (F.col("flows") > 1000, "medium")], "low")
    return top.withColumn("severity", sev)


DDOS_PAIRS_SQL = f"""
WITH {window_cte('24 HOUR')},
t AS (SELECT SrcAddr, DstAddr, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets
      FROM w GROUP BY SrcAddr, DstAddr HAVING count(*) > 6000 OR sum(Bytes) > 6000000000 OR sum(Packets) > 600000
      ORDER BY flows DESC, SrcAddr, DstAddr LIMIT 50)
SELECT *, CASE WHEN flows > 10000 OR bytes > 1000000000 THEN 'critical' WHEN flows > 5000 OR bytes > 500000000 THEN 'high'
               WHEN flows > 1000 THEN 'medium' ELSE 'low' END AS severity FROM t
"""


def port_scan_detect(flows: DataFrame, as_of=None, hours: int = 24, min_ports: int = 20, min_targets: int = 10,
                     k: int = 50) -> DataFrame:
    """Sources by exact distinct ports or targets, with attempts and severity by ports."""
    w = in_window(flows, as_of, hours=hours)
    agg = w.groupBy("SrcAddr").agg(F.count_distinct("DstPort").alias("ports"),
                                   F.count_distinct("DstAddr").alias("targets"), F.count(F.lit(1)).alias("attempts"))
    agg = agg.filter((F.col("ports") > min_ports) | (F.col("targets") > min_targets))
    return top_k(agg, k, ["ports"], ["SrcAddr"]).withColumn("severity", severity_by(F.col("ports"), 1000, 500, 100))


PORT_SCAN_DETECT_SQL = f"""
WITH {window_cte('24 HOUR')},
t AS (SELECT SrcAddr, count(DISTINCT DstPort)::BIGINT AS ports, count(DISTINCT DstAddr)::BIGINT AS targets,
             count(*)::BIGINT AS attempts FROM w GROUP BY SrcAddr
      HAVING count(DISTINCT DstPort) > 20 OR count(DISTINCT DstAddr) > 10 ORDER BY ports DESC, SrcAddr LIMIT 50)
SELECT *, CASE WHEN ports > 1000 THEN 'critical' WHEN ports > 500 THEN 'high' WHEN ports > 100 THEN 'medium'
               ELSE 'low' END AS severity FROM t
"""


def brute_force_detect(flows: DataFrame, as_of=None, hours: int = 24, ports: Sequence[int] = BRUTE_FORCE_PORTS,
                       min_attempts: int = 50, k: int = 50) -> DataFrame:
    """Repeated attempts on remote-access and database ports, with first/last seen."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("DstPort").isin(list(ports)))
    keys = ["SrcAddr", "DstAddr", "DstPort"]
    agg = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.min("TimeReceived").alias("first_seen"),
                               F.max("TimeReceived").alias("last_seen"))
    agg = agg.filter(F.col("attempts") > min_attempts)
    top = top_k(agg, k, ["attempts"], keys)
    return top.select(*keys, "attempts", "first_seen", "last_seen",
                      round_half_up(minutes_between("first_seen", "last_seen")).alias("minutes"),
                      labelled(F.col("DstPort"), BRUTE_FORCE_SERVICES, None).alias("service"),
                      severity_by(F.col("attempts"), 1000, 500, 100).alias("severity"))


BRUTE_FORCE_DETECT_SQL = f"""
WITH {window_cte('24 HOUR', where='DstPort IN (22, 23, 3389, 21, 3306, 1433, 5432)')},
t AS (SELECT SrcAddr, DstAddr, DstPort, count(*)::BIGINT AS attempts, min(TimeReceived) AS first_seen,
             max(TimeReceived) AS last_seen FROM w GROUP BY ALL HAVING count(*) > 50
      ORDER BY attempts DESC, SrcAddr, DstAddr, DstPort LIMIT 50)
SELECT SrcAddr, DstAddr, DstPort, attempts, timezone('UTC', first_seen) AS first_seen,
       timezone('UTC', last_seen) AS last_seen,
       floor((epoch_us(last_seen) - epoch_us(first_seen)) / 60000000.0 + 0.5)::BIGINT AS minutes,
       CASE DstPort WHEN 22 THEN 'SSH' WHEN 23 THEN 'Telnet' WHEN 3389 THEN 'RDP' WHEN 21 THEN 'FTP'
            WHEN 3306 THEN 'MySQL' WHEN 1433 THEN 'MSSQL' WHEN 5432 THEN 'PostgreSQL' END AS service,
       CASE WHEN attempts > 1000 THEN 'critical' WHEN attempts > 500 THEN 'high' WHEN attempts > 100 THEN 'medium'
            ELSE 'low' END AS severity
FROM t
"""


def flood_detect(flows: DataFrame, as_of=None, hours: int = 24, min_rate: float = 100, k: int = 50) -> DataFrame:
    """(source, destination, protocol) groups whose flows per second over the window
    exceed ``min_rate``; SYN flood for TCP, UDP flood for UDP."""
    w = in_window(flows, as_of, hours=hours)
    keys = ["SrcAddr", "DstAddr", "Proto"]
    agg = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"))
    agg = agg.withColumn("rate", F.col("flows") / F.lit(float(hours * 3600))).filter(F.col("rate") > min_rate)
    top = top_k(agg, k, ["rate"], keys)
    return top.select(*keys, "flows", "bytes", "rate",
                      labelled(F.col("Proto"), [(6, "SYN Flood"), (17, "UDP Flood")], "Other").alias("type"),
                      severity_by(F.col("rate"), 10000, 5000, 1000).alias("severity"))


FLOOD_DETECT_SQL = f"""
WITH {window_cte('24 HOUR')},
t AS (SELECT SrcAddr, DstAddr, Proto, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes, count(*) / 86400.0 AS rate
      FROM w GROUP BY ALL HAVING count(*) / 86400.0 > 100 ORDER BY rate DESC, SrcAddr, DstAddr, Proto LIMIT 50)
SELECT *, CASE Proto WHEN 6 THEN 'SYN Flood' WHEN 17 THEN 'UDP Flood' ELSE 'Other' END AS type,
       CASE WHEN rate > 10000 THEN 'critical' WHEN rate > 5000 THEN 'high' WHEN rate > 1000 THEN 'medium'
            ELSE 'low' END AS severity FROM t
"""


def traffic_spikes(flows: DataFrame, as_of=None, hours: int = 24, factor: float = 3, k: int = 30) -> DataFrame:
    """Source hours whose bytes exceed ``factor`` times the source's mean hourly bytes.

    The mean is a window over the (source, hour) aggregate, whose partitions hold at
    most one row per hour of the look-back window.  Origin country and AS come from a
    per-source pre-aggregate over all stored flows, joined only for the k spikes kept.
    """
    w = in_window(flows, as_of, hours=hours)
    from pyspark.sql import Window
    hourly = w.groupBy("SrcAddr", utc_hour().alias("hour")).agg(F.sum("Bytes").alias("bytes"))
    hourly = hourly.withColumn("mean_bytes", F.avg("bytes").over(Window.partitionBy("SrcAddr")))
    spikes = hourly.filter(F.col("bytes") > F.lit(float(factor)) * F.col("mean_bytes"))
    spikes = spikes.withColumn("variation", F.col("bytes") / F.col("mean_bytes") * 100.0 - 100.0)
    top = top_k(spikes, k, ["variation"], ["SrcAddr", "hour"])
    origin = (flows.join(F.broadcast(top.select("SrcAddr").distinct()), "SrcAddr", "left_semi")
              .groupBy("SrcAddr").agg(F.min("SrcCountry").alias("country"), F.min("SrcAS").alias("asn")))
    out = top.join(origin, "SrcAddr", "left")
    return out.select("SrcAddr", "hour", "bytes", "mean_bytes", "variation", "country", "asn",
                      severity_by(F.col("variation"), 1000, 500, 300).alias("severity"))


TRAFFIC_SPIKES_SQL = f"""
WITH {window_cte('24 HOUR')},
h AS (SELECT SrcAddr, date_trunc('hour', ts) AS hour, sum(Bytes)::BIGINT AS bytes FROM w GROUP BY 1, 2),
m AS (SELECT *, avg(bytes) OVER (PARTITION BY SrcAddr) AS mean_bytes FROM h),
t AS (SELECT *, bytes / mean_bytes * 100 - 100 AS variation FROM m WHERE bytes > 3 * mean_bytes
      ORDER BY variation DESC, SrcAddr, hour LIMIT 30),
o AS (SELECT SrcAddr, min(SrcCountry) AS country, min(SrcAS) AS asn FROM flow_records GROUP BY SrcAddr)
SELECT t.SrcAddr, t.hour, t.bytes, t.mean_bytes, t.variation, o.country, o.asn,
       CASE WHEN variation > 1000 THEN 'critical' WHEN variation > 500 THEN 'high' WHEN variation > 300 THEN 'medium'
            ELSE 'low' END AS severity
FROM t LEFT JOIN o USING (SrcAddr)
"""


def own_asn_attacks(flows: DataFrame, asn: int, as_of=None, hours: int = 24, min_attempts: int = 50,
                    k: int = 50) -> DataFrame:
    """Attacks leaving the network from AS ``asn`` through an external interface."""
    w = in_window(flows, as_of, hours=hours).filter((F.col("SrcAS") == asn) & (F.col("OutIfBoundary") == "external"))
    keys = ["SrcAddr", "DstAddr", "DstPort"]
    agg = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.sum("Bytes").alias("bytes"),
                               F.min("DstCountry").alias("dst_country"))
    top = top_k(agg.filter(F.col("attempts") > min_attempts), k, ["attempts"], keys)
    return top.select(*keys, "attempts", "bytes", "dst_country",
                      labelled(F.col("DstPort"), ATTACK_TYPES, "Suspicious Traffic").alias("type"),
                      severity_by(F.col("attempts"), 1000, 500, 100).alias("severity"))


OWN_ASN_ATTACKS_SQL = f"""
WITH {window_cte('24 HOUR', where="SrcAS = 64500 AND OutIfBoundary = 'external'")},
t AS (SELECT SrcAddr, DstAddr, DstPort, count(*)::BIGINT AS attempts, sum(Bytes)::BIGINT AS bytes,
             min(DstCountry) AS dst_country FROM w GROUP BY ALL HAVING count(*) > 50
      ORDER BY attempts DESC, SrcAddr, DstAddr, DstPort LIMIT 50)
SELECT *, CASE DstPort WHEN 22 THEN 'SSH Brute Force' WHEN 23 THEN 'Telnet Attack' WHEN 3389 THEN 'RDP Attack'
                       WHEN 21 THEN 'FTP Attack' WHEN 3306 THEN 'MySQL Attack' WHEN 1433 THEN 'MSSQL Attack'
                       ELSE 'Suspicious Traffic' END AS type,
       CASE WHEN attempts > 1000 THEN 'critical' WHEN attempts > 500 THEN 'high' WHEN attempts > 100 THEN 'medium'
            ELSE 'low' END AS severity FROM t
"""


def attack_timeline(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Flows per UTC hour of the window (all flows), oldest first."""
    w = in_window(flows, as_of, hours=hours)
    return w.groupBy(utc_hour().alias("hour")).agg(F.count(F.lit(1)).alias("flows")).orderBy("hour")


ATTACK_TIMELINE_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS flows FROM w GROUP BY 1 ORDER BY 1
"""


def detections(flows: DataFrame, as_of=None, hours: int = 24, own_asn: int | None = None) -> dict[str, DataFrame]:
    """The detector outputs at their defaults, keyed by detector name."""
    out = {
        "ddos": ddos_pairs(flows, as_of, hours),
        "portscan": port_scan_detect(flows, as_of, hours),
        "bruteforce": brute_force_detect(flows, as_of, hours),
        "flood": flood_detect(flows, as_of, hours),
        "spike": traffic_spikes(flows, as_of, hours),
    }
    if own_asn is not None:
        out["own_asn"] = own_asn_attacks(flows, own_asn, as_of, hours)
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def attack_type_counts(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Number of detections per attack type (0 included)."""
    found = detections(flows, as_of, hours)
    names = [("DDoS", "ddos"), ("Port Scan", "portscan"), ("Brute Force", "bruteforce"), ("Flood", "flood"),
             ("Spike", "spike")]
    parts = [found[key].agg(F.count(F.lit(1)).alias("detections")).select(F.lit(label).alias("type"), "detections")
             for label, key in names]
    return _union(parts)


def _key_text(*cols) -> F.Column:
    return F.concat_ws(" ", *[F.col(c).cast("string") for c in cols])


def detection_list(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """All findings of the ddos, portscan, bruteforce and spike detectors as
    (detector, subject, severity), the subject being the key joined with spaces."""
    found = detections(flows, as_of, hours)
    hour_text = utc_text("hour")
    parts = [
        found["ddos"].select(F.lit("ddos").alias("detector"), _key_text("SrcAddr", "DstAddr").alias("subject"),
                             "severity"),
        found["portscan"].select(F.lit("portscan").alias("detector"), _key_text("SrcAddr").alias("subject"),
                                 "severity"),
        found["bruteforce"].select(F.lit("bruteforce").alias("detector"),
                                   _key_text("SrcAddr", "DstAddr", "DstPort").alias("subject"), "severity"),
        found["spike"].select(F.lit("spike").alias("detector"),
                              F.concat_ws(" ", F.col("SrcAddr"), hour_text).alias("subject"), "severity"),
    ]
    return _union(parts)


def detections_by_severity(flows: DataFrame, as_of=None, hours: int = 24, level: str = "all") -> DataFrame:
    """Findings at or above ``level`` ('all', 'critical', 'high' or 'medium')."""
    rows = detection_list(flows, as_of, hours)
    if level == "all":
        return rows
    if level not in SEVERITY_ORDER:
        raise ValueError(f"unknown level {level!r}")
    keep = [name for name, rank in SEVERITY_ORDER.items() if rank >= SEVERITY_ORDER[level]]
    return rows.filter(F.col("severity").isin(keep))


def attack_alerts(flows: DataFrame, as_of=None, hours: int = 24, own_asn: int = 64500) -> DataFrame:
    """One critical alert row per detector that found critical cases."""
    found = detections(flows, as_of, hours, own_asn)
    text = {"ddos": "address pairs above flood thresholds", "portscan": "port-scanning sources",
            "bruteforce": "brute-force attempts on login services", "own_asn": "attacks leaving the own AS",
            "spike": "traffic spikes above the hourly mean"}
    parts = []
    for key in ("ddos", "portscan", "bruteforce", "own_asn", "spike"):
        crit = found[key].filter(F.col("severity") == "critical").agg(F.count(F.lit(1)).alias("cases"))
        parts.append(crit.select(F.lit(key).alias("detector"), F.lit("critical").alias("level"), "cases",
                                 F.format_string(f"%d critical {text[key]}", F.col("cases")).alias("message")))
    return _union(parts).filter(F.col("cases") > 0)
