"""Network health page: asymmetry, blackholes, fragmentation, destination
concentration, interface load, connection failures, anomalous ports, AS problems,
the problem timeline, and the score / status / alerts derived from those checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import ladder, safe_div
from flowlens.functions.lookups import with_provider
from flowlens.functions.time import in_window, utc_hour
from flowlens.operators.topk import ranked, top_k
from flowlens.plans.sqlparts import window_cte

# Destination ports treated as usual services by the anomalous-port check.
USUAL_PORTS = (80, 443, 53, 22, 25, 21, 3389, 8080, 8443)


def _three_level(metric, critical: float, warning: float):
    return ladder([(metric > critical, "critical"), (metric > warning, "warning")], "info")


def _ratio_or_value(num: F.Column, den: F.Column) -> F.Column:
    """num / den; num itself when den is missing; null when den is present and 0."""
    return F.when(den.isNull(), num.cast("double")).otherwise(safe_div(num, den))


def traffic_asymmetry(flows: DataFrame, as_of=None, hours: int = 24, min_bytes: int = 10 ** 6,
                      min_ratio: float = 10, k: int = 30) -> DataFrame:
    """Addresses sending out through external interfaces far more than they receive
    from outside.  Two aggregates joined on the address (never raw flows)."""
    w = in_window(flows, as_of, hours=hours)
    sent = (w.filter(F.col("OutIfBoundary") == "external").groupBy(F.col("SrcAddr").alias("ip"))
            .agg(F.sum("Bytes").alias("bytes_sent"), F.min("SrcCountry").alias("country"),
                 F.min("SrcAS").alias("asn"))
            .filter(F.col("bytes_sent") > min_bytes))
    recv = (w.filter(F.col("InIfBoundary") == "external").groupBy(F.col("DstAddr").alias("ip"))
            .agg(F.sum("Bytes").alias("_recv")))
    j = sent.join(recv, "ip", "left").withColumn("ratio", _ratio_or_value(F.col("bytes_sent"), F.col("_recv")))
    j = j.filter(F.col("ratio") > min_ratio)
    top = top_k(j, k, ["ratio"], ["ip"])
    return top.select("ip", "country", "asn", "bytes_sent", F.coalesce("_recv", F.lit(0)).alias("bytes_received"),
                      "ratio", _three_level(F.col("ratio"), 100, 50).alias("severity"))


TRAFFIC_ASYMMETRY_SQL = f"""
WITH {window_cte('24 HOUR')},
s AS (SELECT SrcAddr AS ip, sum(Bytes)::BIGINT AS bytes_sent, min(SrcCountry) AS country, min(SrcAS) AS asn
      FROM w WHERE OutIfBoundary = 'external' GROUP BY 1),
r AS (SELECT DstAddr AS ip, sum(Bytes)::BIGINT AS recv FROM w WHERE InIfBoundary = 'external' GROUP BY 1),
j AS (SELECT s.*, r.recv, CASE WHEN r.recv IS NULL THEN s.bytes_sent::DOUBLE
                               WHEN r.recv = 0 THEN NULL ELSE s.bytes_sent::DOUBLE / r.recv END AS ratio
      FROM s LEFT JOIN r USING (ip))
SELECT ip, country, asn, bytes_sent, coalesce(recv, 0)::BIGINT AS bytes_received, ratio,
       CASE WHEN ratio > 100 THEN 'critical' WHEN ratio > 50 THEN 'warning' ELSE 'info' END AS severity
FROM j WHERE bytes_sent > 1000000 AND ratio > 10 ORDER BY ratio DESC, ip LIMIT 30
"""


def blackhole_destinations(flows: DataFrame, as_of=None, hours: int = 24, min_packets: int = 1000,
                           min_ratio: float = 10, k: int = 30) -> DataFrame:
    """Outside destinations receiving many packets but sending almost none back."""
    w = in_window(flows, as_of, hours=hours)
    sent = (w.filter(F.col("OutIfBoundary") == "external").groupBy(F.col("DstAddr").alias("ip"))
            .agg(F.sum("Packets").alias("packets_sent"), F.sum("Bytes").alias("bytes_sent"),
                 F.count_distinct("SrcAddr").alias("sources"), F.min("DstCountry").alias("country"),
                 F.min("DstAS").alias("asn"))
            .filter(F.col("packets_sent") > min_packets))
    recv = (w.filter(F.col("InIfBoundary") == "external").groupBy(F.col("SrcAddr").alias("ip"))
            .agg(F.sum("Packets").alias("_recv")))
    j = sent.join(recv, "ip", "left").withColumn("ratio", _ratio_or_value(F.col("packets_sent"), F.col("_recv")))
    j = j.filter(F.col("ratio") > min_ratio)
    top = top_k(j, k, ["packets_sent"], ["ip"])
    kind = F.when(F.col("_recv").isNull() | (F.col("_recv") == 0), "total").otherwise("partial")
    return top.select("ip", "country", "asn", "sources", "packets_sent", "bytes_sent",
                      F.coalesce("_recv", F.lit(0)).alias("packets_received"), "ratio", kind.alias("kind"))


BLACKHOLE_DESTINATIONS_SQL = f"""
WITH {window_cte('24 HOUR')},
s AS (SELECT DstAddr AS ip, sum(Packets)::BIGINT AS packets_sent, sum(Bytes)::BIGINT AS bytes_sent,
             count(DISTINCT SrcAddr)::BIGINT AS sources, min(DstCountry) AS country, min(DstAS) AS asn
      FROM w WHERE OutIfBoundary = 'external' GROUP BY 1 HAVING sum(Packets) > 1000),
r AS (SELECT SrcAddr AS ip, sum(Packets)::BIGINT AS recv FROM w WHERE InIfBoundary = 'external' GROUP BY 1),
j AS (SELECT s.*, r.recv, CASE WHEN r.recv IS NULL THEN s.packets_sent::DOUBLE
                               WHEN r.recv = 0 THEN NULL ELSE s.packets_sent::DOUBLE / r.recv END AS ratio
      FROM s LEFT JOIN r USING (ip))
SELECT ip, country, asn, sources, packets_sent, bytes_sent, coalesce(recv, 0)::BIGINT AS packets_received, ratio,
       CASE WHEN recv IS NULL OR recv = 0 THEN 'total' ELSE 'partial' END AS kind
FROM j WHERE ratio > 10 ORDER BY packets_sent DESC, ip LIMIT 30
"""


def fragmentation_pairs(flows: DataFrame, as_of=None, hours: int = 24, min_flows: int = 100, small: float = 64,
                        min_pct: float = 30, k: int = 30) -> DataFrame:
    """Pairs where a large share of flows carry packets smaller than ``small`` bytes."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("Packets") > 0)
    size = F.col("Bytes") / F.col("Packets")
    agg = w.groupBy("SrcAddr", "DstAddr").agg(F.count(F.lit(1)).alias("flows"), F.avg(size).alias("avg_packet_size"),
                                              F.count_if(size < small).alias("small_flows"))
    agg = agg.withColumn("pct", F.col("small_flows") * 100.0 / F.col("flows"))
    agg = agg.filter((F.col("flows") > min_flows) & (F.col("pct") > min_pct))
    top = top_k(agg, k, ["pct"], ["SrcAddr", "DstAddr"])
    problem = ladder([(F.col("avg_packet_size") < 64, "tiny packets: likely fragmentation"),
                      (F.col("avg_packet_size") < 200, "small packets: possible MTU problem")],
                     "many small flows")
    return top.select("SrcAddr", "DstAddr", "flows", "avg_packet_size", "small_flows", "pct",
                      _three_level(F.col("pct"), 70, 50).alias("severity"), problem.alias("problem"))


def destination_concentration(flows: DataFrame, as_of=None, hours: int = 24, k: int = 20) -> DataFrame:
    """Destinations with the largest share of all window bytes (scalar-subquery total)."""
    w = in_window(flows, as_of, hours=hours)
    total = w.agg(F.sum("Bytes").cast("double").alias("t")).scalar()
    agg = w.groupBy("DstAddr").agg(F.count_distinct("SrcAddr").alias("sources"), F.sum("Bytes").alias("bytes"))
    top = ranked(top_k(agg, k, ["bytes"], ["DstAddr"]), ["bytes"], ["DstAddr"])
    top = top.withColumn("percent", F.try_divide(F.col("bytes") * F.lit(100.0), total))
    return top.select("rank", "DstAddr", "sources", "bytes", "percent",
                      _three_level(F.col("percent"), 50, 30).alias("severity"))


DESTINATION_CONCENTRATION_SQL = f"""
WITH {window_cte('24 HOUR')},
t AS (SELECT DstAddr, count(DISTINCT SrcAddr)::BIGINT AS sources, sum(Bytes)::BIGINT AS bytes FROM w GROUP BY DstAddr
      ORDER BY bytes DESC, DstAddr LIMIT 20)
SELECT row_number() OVER (ORDER BY bytes DESC, DstAddr)::INTEGER AS rank, DstAddr, sources, bytes,
       bytes * 100.0 / (SELECT sum(Bytes) FROM w) AS percent,
       CASE WHEN bytes * 100.0 / (SELECT sum(Bytes) FROM w) > 50 THEN 'critical'
            WHEN bytes * 100.0 / (SELECT sum(Bytes) FROM w) > 30 THEN 'warning' ELSE 'info' END AS severity
FROM t
"""


def interface_load(flows: DataFrame, as_of=None, hours: int = 24, capacity_bps: float = 10 ** 10,
                   k: int = 30) -> DataFrame:
    """Flows, bytes and utilisation of ``capacity_bps`` per (in, out, direction) interface pair."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("InIfName").isNotNull() & (F.col("InIfName") != ""))
    direction = (F.when(F.col("InIfBoundary") == "external", "inbound")
                 .when(F.col("OutIfBoundary") == "external", "outbound").otherwise("internal"))
    keys = ["InIfName", "OutIfName", "direction"]
    agg = w.groupBy("InIfName", "OutIfName", direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"))
    top = top_k(agg, k, ["bytes"], keys)
    util = F.col("bytes") * 8.0 / F.lit(float(hours * 3600)) / F.lit(float(capacity_bps)) * 100.0
    top = top.withColumn("utilization", util)
    status = ladder([(F.col("utilization") > 80, "saturated"), (F.col("utilization") > 60, "high"),
                     (F.col("utilization") > 40, "moderate")], "normal")
    return top.select(*keys, F.concat(F.col("InIfName"), F.lit(" → "), F.col("OutIfName")).alias("link"),
                      "flows", "bytes", "utilization", status.alias("status"))


INTERFACE_LOAD_SQL = f"""
WITH {window_cte('24 HOUR', where="InIfName IS NOT NULL AND InIfName <> ''")},
t AS (SELECT InIfName, OutIfName,
             CASE WHEN InIfBoundary = 'external' THEN 'inbound' WHEN OutIfBoundary = 'external' THEN 'outbound'
                  ELSE 'internal' END AS direction,
             count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes FROM w GROUP BY 1, 2, 3
      ORDER BY bytes DESC, InIfName, OutIfName, direction LIMIT 30)
SELECT InIfName, OutIfName, direction, InIfName || ' → ' || OutIfName AS link, flows, bytes,
       bytes * 8.0 / 86400 / 10000000000 * 100 AS utilization,
       CASE WHEN bytes * 8.0 / 86400 / 10000000000 * 100 > 80 THEN 'saturated'
            WHEN bytes * 8.0 / 86400 / 10000000000 * 100 > 60 THEN 'high'
            WHEN bytes * 8.0 / 86400 / 10000000000 * 100 > 40 THEN 'moderate' ELSE 'normal' END AS status
FROM t
"""


def connection_failures(flows: DataFrame, as_of=None, hours: int = 24, small_bytes: int = 1000,
                        min_attempts: int = 50, min_pct: float = 50, k: int = 30) -> DataFrame:
    """Outbound (source, destination, port) groups where most attempts carry almost no data."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("OutIfBoundary") == "external")
    keys = ["SrcAddr", "DstAddr", "DstPort"]
    agg = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"),
                               F.count_if(F.col("Bytes") < small_bytes).alias("failed"))
    agg = agg.withColumn("rate", F.col("failed") * 100.0 / F.col("attempts"))
    agg = agg.filter((F.col("attempts") > min_attempts) & (F.col("rate") > min_pct))
    top = top_k(agg, k, ["failed"], keys)
    cause = ladder([(F.col("DstPort").isin(80, 443), "web"), (F.col("DstPort") == 22, "ssh"),
                    (F.col("DstPort") == 25, "smtp"), (F.col("rate") > 90, "unreachable")], "unstable")
    return top.select(*keys, "attempts", "failed", "rate", cause.alias("cause"))


CONNECTION_FAILURES_SQL = f"""
WITH {window_cte('24 HOUR', where="OutIfBoundary = 'external'")},
t AS (SELECT SrcAddr, DstAddr, DstPort, count(*)::BIGINT AS attempts, count_if(Bytes < 1000)::BIGINT AS failed,
             count_if(Bytes < 1000) * 100.0 / count(*) AS rate FROM w GROUP BY ALL
      HAVING count(*) > 50 AND count_if(Bytes < 1000) * 100.0 / count(*) > 50
      ORDER BY failed DESC, SrcAddr, DstAddr, DstPort LIMIT 30)
SELECT *, CASE WHEN DstPort IN (80, 443) THEN 'web' WHEN DstPort = 22 THEN 'ssh' WHEN DstPort = 25 THEN 'smtp'
               WHEN rate > 90 THEN 'unreachable' ELSE 'unstable' END AS cause FROM t
"""


def anomalous_ports(flows: DataFrame, as_of=None, hours: int = 24, usual: Sequence[int] = USUAL_PORTS,
                    min_port: int = 1024, min_flows: int = 1000, k: int = 20) -> DataFrame:
    """Busy high destination ports outside the usual list: botnet, intense or non-standard."""
    w = in_window(flows, as_of, hours=hours).filter((F.col("DstPort") > min_port) & ~F.col("DstPort").isin(list(usual)))
    agg = w.groupBy("DstPort", "Proto").agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                                            F.count_distinct("SrcAddr").alias("_s"),
                                            F.count_distinct("DstAddr").alias("_d"))
    agg = agg.withColumn("ips", F.col("_s") + F.col("_d")).filter(F.col("flows") > min_flows)
    top = top_k(agg, k, ["flows"], ["DstPort", "Proto"])
    cls = ladder([(F.col("ips") > 1000, "botnet"), (F.col("flows") > 10000, "intense")], "non-standard")
    return top.select("DstPort", "Proto", "flows", "bytes", "ips", cls.alias("class"))


ANOMALOUS_PORTS_SQL = f"""
WITH {window_cte('24 HOUR', where='DstPort > 1024 AND DstPort NOT IN (80, 443, 53, 22, 25, 21, 3389, 8080, 8443)')},
t AS (SELECT DstPort, Proto, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes,
             (count(DISTINCT SrcAddr) + count(DISTINCT DstAddr))::BIGINT AS ips FROM w GROUP BY ALL
      HAVING count(*) > 1000 ORDER BY flows DESC, DstPort, Proto LIMIT 20)
SELECT *, CASE WHEN ips > 1000 THEN 'botnet' WHEN flows > 10000 THEN 'intense' ELSE 'non-standard' END AS class FROM t
"""


def asn_problems(flows: DataFrame, asn_names: DataFrame, as_of=None, hours: int = 24, small_bytes: int = 1000,
                 min_flows: int = 100, min_pct: float = 40, max_ports: int = 1000, k: int = 20) -> DataFrame:
    """Source AS numbers with many failed-looking flows or very wide port fan-out."""
    w = in_window(flows, as_of, hours=hours).filter(F.col("SrcAS") > 0)
    agg = w.groupBy("SrcAS").agg(F.count(F.lit(1)).alias("flows"),
                                 F.count_if(F.col("Bytes") < small_bytes).alias("small_flows"),
                                 F.count_distinct("DstPort").alias("ports"))
    agg = agg.withColumn("pct", F.col("small_flows") * 100.0 / F.col("flows"))
    agg = agg.filter((F.col("flows") > min_flows) & ((F.col("pct") > min_pct) | (F.col("ports") > max_ports)))
    top = with_provider(top_k(agg, k, ["pct"], ["SrcAS"]), "SrcAS", asn_names)
    problem = ladder([(F.col("pct") > 60, "failure"), (F.col("ports") > max_ports, "scanning")], "unstable")
    severity = F.when((F.col("pct") > 60) | (F.col("ports") > max_ports), "critical").otherwise("warning")
    return top.select("SrcAS", "provider", "flows", "small_flows", "pct", "ports", problem.alias("problem"),
                      severity.alias("severity"))


def problem_timeline(flows: DataFrame, as_of=None, hours: int = 24, small_bytes: int = 1000,
                     small: float = 64) -> DataFrame:
    """Per UTC hour: flows below ``small_bytes``, flows with packets below ``small`` bytes, all flows."""
    w = in_window(flows, as_of, hours=hours)
    tiny = (F.col("Packets") > 0) & (F.try_divide(F.col("Bytes").cast("double"), F.col("Packets")) < small)
    return (w.groupBy(utc_hour().alias("hour"))
            .agg(F.count_if(F.col("Bytes") < small_bytes).alias("small_flows"),
                 F.count_if(tiny).alias("tiny_packet_flows"), F.count(F.lit(1)).alias("flows"))
            .orderBy("hour"))


PROBLEM_TIMELINE_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT date_trunc('hour', ts) AS hour, count_if(Bytes < 1000)::BIGINT AS small_flows,
       count_if(Packets > 0 AND Bytes::DOUBLE / Packets < 64)::BIGINT AS tiny_packet_flows, count(*)::BIGINT AS flows
FROM w GROUP BY 1 ORDER BY 1
"""


# Checks behind the score: name, points deducted per case, level and what an alert says.
CHECKS = [
    ("asymmetry", 5, "warning", "addresses send over 100 times what they receive"),
    ("blackhole", 10, "critical", "destinations never answer"),
    ("fragmentation", 3, "warning", "pairs with mostly tiny packets"),
    ("concentration", 5, "warning", "destinations take over half of all bytes"),
    ("interfaces", 10, "critical", "interface pairs above 80% of capacity"),
    ("failures", 2, "warning", "outbound connections mostly failing"),
]


def _check_totals(w: DataFrame) -> DataFrame:
    """Totals per check and subject (an address, a pair, a service, an interface pair).

    Each flow yields one row per check that it counts for, so that all checks share one
    scan and one shuffle, with partial sums before it.  Where an address is missing, sent
    and received traffic stay apart, as they needn't belong to the same host.
    """
    sent, received = F.col("OutIfBoundary") == "external", F.col("InIfBoundary") == "external"
    size, packets = F.col("Bytes").cast("long"), F.col("Packets").cast("long")

    def part(check: str, when: F.Column, keys: Sequence[str | F.Column] = (), **sums: F.Column) -> F.Column:
        names = [F.col(k) if isinstance(k, str) else k for k in keys] + [F.lit(None)] * (3 - len(keys))
        fields = [key.cast("string").alias(f"key{at}") for at, key in enumerate(names)]
        fields += [sums.get(name, F.lit(None)).cast("long").alias(name) for name in ("amount", "answer", "flows", "faults")]
        return F.when(when, F.struct(F.lit(check).alias("check"), *fields))

    def answers(address: str) -> list[str | F.Column]:
        return [address, F.when(F.col(address).isNull(), "answer")]

    direction = F.when(received, "inbound").when(sent, "outbound").otherwise("internal")
    parts = F.array(
        part("asymmetry", sent, ["SrcAddr"], amount=size),
        part("asymmetry", received, answers("DstAddr"), answer=size),
        part("blackhole", sent, ["DstAddr"], amount=packets),
        part("blackhole", received, answers("SrcAddr"), answer=packets),
        part("fragmentation", packets > 0, ["SrcAddr", "DstAddr"], flows=F.lit(1), faults=size < 64 * packets),
        part("concentration", F.lit(True), ["DstAddr"], amount=size),
        part("all", F.lit(True), amount=size),
        part("interfaces", F.col("InIfName") != "", ["InIfName", "OutIfName", direction], amount=size),
        part("failures", sent, ["SrcAddr", "DstAddr", "DstPort"], flows=F.lit(1), faults=size < 1000))
    return (w.select(F.explode(parts).alias("part")).where("part IS NOT NULL").select("part.*")
            .groupBy("check", "key0", "key1", "key2")
            .agg(*(F.sum(name).alias(name) for name in ("amount", "answer", "flows", "faults"))))


def health_issues(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Alarming cases per check, among the rows that the check shows at its defaults.

    Columns: check, cases, points (deduction per case), level ('critical' or 'warning')
    and text.  Each check contributes one row even with 0 cases.
    """
    check, amount, pct = F.col("check"), F.col("amount"), F.col("faults") * 100.0 / F.col("flows")
    ratio = _ratio_or_value(amount, F.col("answer"))
    # Per check: the rows it shows, their order and how many it shows at most.
    shown = (F.when(check == "asymmetry", (amount > 10 ** 6) & (ratio > 10))
             .when(check == "blackhole", (amount > 1000) & (ratio > 10))
             .when(check == "fragmentation", (F.col("flows") > 100) & (pct > 30))
             .when(check == "failures", (F.col("flows") > 50) & (pct > 50)).otherwise(True))
    order = (F.when(check == "asymmetry", ratio).when(check == "fragmentation", pct)
             .when(check == "failures", F.col("faults")).otherwise(amount))
    totals = _check_totals(in_window(flows, as_of, hours=hours)).where(shown)
    by_check = Window.partitionBy("check").orderBy(order.desc(), "key0", "key1", "key2")
    top = totals.withColumn("place", F.row_number().over(by_check)).where("place <= 30")
    utilization = amount * 8.0 / F.lit(float(hours * 3600)) / F.lit(1e10) * 100.0
    alarming = {"asymmetry": ratio > 100, "blackhole": F.col("answer").isNull(), "fragmentation": pct > 70,
                "interfaces": utilization > 80, "failures": F.lit(True)}
    cases = {name: F.count_if((check == name) & found) for name, found in alarming.items()}
    # Only the largest destination can take over half of all bytes.
    largest = F.max(F.when(check == "concentration", amount))
    cases["concentration"] = F.when(largest * 100.0 / F.max(F.when(check == "all", amount)) > 50, 1).otherwise(0)
    counted = top.agg(*(count.cast("long").alias(name) for name, count in cases.items()))
    return counted.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("check"), F.col(name).alias("cases"), F.lit(points).cast("long").alias("points"),
                 F.lit(level).alias("level"), F.lit(text).alias("text")) for name, points, level, text in CHECKS))))


def health_score(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """deductions = sum of points over the checks' rows; score = max(0, 100 - deductions)."""
    issues = health_issues(flows, as_of, hours)
    out = issues.agg(F.sum(F.col("cases") * F.col("points")).cast("long").alias("deductions"))
    return out.select("deductions", F.greatest(F.lit(0), F.lit(100) - F.col("deductions")).cast("long").alias("score"))


def health_status(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Score, status label and counts of critical issues and warnings."""
    issues = health_issues(flows, as_of, hours)
    out = issues.agg(F.sum(F.col("cases") * F.col("points")).alias("d"),
                     F.sum(F.when(F.col("level") == "critical", F.col("cases")).otherwise(0)).alias("critical_issues"),
                     F.sum(F.when(F.col("level") == "warning", F.col("cases")).otherwise(0)).alias("warnings"))
    score = F.greatest(F.lit(0), F.lit(100) - F.col("d")).cast("long")
    status = ladder([(F.col("score") >= 80, "healthy"), (F.col("score") >= 60, "degraded"),
                     (F.col("score") >= 40, "problematic")], "critical")
    return (out.select(score.alias("score"), F.col("critical_issues").cast("long"), F.col("warnings").cast("long"))
            .select("score", status.alias("status"), "critical_issues", "warnings"))


def health_alerts(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """One alert per check with alarming rows: check, cases, level, message."""
    return (health_issues(flows, as_of, hours).where("cases > 0")
            .select("check", "cases", "level", F.format_string("%d %s", "cases", "text").alias("message")))
