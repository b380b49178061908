"""Shared-address (CGNAT) page: activity of listed gateway addresses broken down by
source-port block, so one subscriber behind a shared address can be traced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import labelled, port_bucket, severity_by
from flowlens.functions.time import in_window
from flowlens.operators.topk import ranked, top_k
from flowlens.plans.attacks import ATTACK_TYPES
from flowlens.plans.sqlparts import window_cte

# Login and database ports watched behind shared addresses.
CGNAT_ATTACK_PORTS = (21, 22, 23, 3306, 3389, 1433, 5432)


def _window(flows: DataFrame, ips: Sequence[str], as_of, hours: int, size: int) -> DataFrame:
    w = in_window(flows, as_of, hours=hours).filter(F.col("SrcAddr").isin(list(ips)))
    return w.withColumn("bucket", port_bucket("SrcPort", size))


def cgnat_summary(flows: DataFrame, ips: Sequence[str], as_of=None, hours: int = 1, size: int = 1000) -> DataFrame:
    """Addresses seen, distinct port blocks (over all addresses together) and flows."""
    w = _window(flows, ips, as_of, hours, size)
    return w.agg(F.count_distinct("SrcAddr").alias("ips_seen"), F.count_distinct("bucket").alias("buckets"),
                 F.count(F.lit(1)).alias("flows"))


def _cgnat_cte(where: str = "") -> str:
    extra = f" AND ({where})" if where else ""
    return window_cte("1 HOUR", where="SrcAddr IN ('100.64.0.1', '100.64.0.2', '100.64.0.3', '100.64.0.4')" + extra)


CGNAT_SUMMARY_SQL = f"""
WITH {_cgnat_cte()}
SELECT count(DISTINCT SrcAddr)::BIGINT AS ips_seen, count(DISTINCT (floor(SrcPort / 1000) * 1000)::BIGINT)::BIGINT AS buckets,
       count(*)::BIGINT AS flows FROM w
"""


def cgnat_range_activity(flows: DataFrame, ips: Sequence[str], as_of=None, hours: int = 1, size: int = 1000,
                         k: int = 50) -> DataFrame:
    """Per (shared address, port block): flows, targets, ports, bytes and a fan-out flag."""
    w = _window(flows, ips, as_of, hours, size)
    agg = w.groupBy("SrcAddr", "bucket").agg(F.count(F.lit(1)).alias("flows"),
                                             F.count_distinct("DstAddr").alias("targets"),
                                             F.count_distinct("DstPort").alias("ports"), F.sum("Bytes").alias("bytes"))
    top = top_k(agg, k, ["flows"], ["SrcAddr", "bucket"])
    return top.select("SrcAddr", "bucket", (F.col("bucket") + F.lit(size - 1)).alias("bucket_end"), "flows",
                      "targets", "ports", "bytes",
                      ((F.col("ports") > 50) | (F.col("targets") > 30)).alias("suspicious"))


CGNAT_RANGE_ACTIVITY_SQL = f"""
WITH {_cgnat_cte()},
t AS (SELECT SrcAddr, (floor(SrcPort / 1000) * 1000)::BIGINT AS bucket, count(*)::BIGINT AS flows,
             count(DISTINCT DstAddr)::BIGINT AS targets, count(DISTINCT DstPort)::BIGINT AS ports,
             sum(Bytes)::BIGINT AS bytes FROM w GROUP BY 1, 2 ORDER BY flows DESC, SrcAddr, bucket LIMIT 50)
SELECT SrcAddr, bucket, bucket + 999 AS bucket_end, flows, targets, ports, bytes, ports > 50 OR targets > 30 AS suspicious
FROM t
"""


def cgnat_port_scan(flows: DataFrame, ips: Sequence[str], as_of=None, hours: int = 1, size: int = 1000,
                    min_ports: int = 20, k: int = 30) -> DataFrame:
    """Single source ports behind shared addresses reaching many destination ports."""
    w = _window(flows, ips, as_of, hours, size)
    agg = w.groupBy("SrcAddr", "SrcPort", "bucket").agg(F.count_distinct("DstPort").alias("ports"),
                                              F.count_distinct("DstAddr").alias("targets"),
                                              F.count(F.lit(1)).alias("flows"))
    top = top_k(agg.filter(F.col("ports") > min_ports), k, ["ports"], ["SrcAddr", "SrcPort"])
    return top.select("SrcAddr", "SrcPort", "bucket", "ports", "targets", "flows",
                      severity_by(F.col("ports"), 100, 50, 30).alias("severity"))


CGNAT_PORT_SCAN_SQL = f"""
WITH {_cgnat_cte()},
t AS (SELECT SrcAddr, SrcPort, (floor(SrcPort / 1000) * 1000)::BIGINT AS bucket, count(DISTINCT DstPort)::BIGINT AS ports,
             count(DISTINCT DstAddr)::BIGINT AS targets, count(*)::BIGINT AS flows FROM w GROUP BY 1, 2
      HAVING count(DISTINCT DstPort) > 20 ORDER BY ports DESC, SrcAddr, SrcPort LIMIT 30)
SELECT *, CASE WHEN ports > 100 THEN 'critical' WHEN ports > 50 THEN 'high' WHEN ports > 30 THEN 'medium'
               ELSE 'low' END AS severity FROM t
"""


def cgnat_attacks(flows: DataFrame, ips: Sequence[str], as_of=None, hours: int = 1, size: int = 1000,
                  ports: Sequence[int] = CGNAT_ATTACK_PORTS, min_attempts: int = 50, k: int = 30) -> DataFrame:
    """Brute-force attempts from behind shared addresses, traced to source port and block."""
    w = _window(flows, ips, as_of, hours, size).filter(F.col("DstPort").isin(list(ports)))
    keys = ["SrcAddr", "SrcPort", "DstAddr", "DstPort"]
    agg = w.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("attempts"))
    top = top_k(agg.filter(F.col("attempts") > min_attempts), k, ["attempts"], keys)
    return top.select("SrcAddr", "SrcPort", "bucket", "DstAddr", "DstPort", "attempts",
                      labelled(F.col("DstPort"), ATTACK_TYPES, "Unknown").alias("type"),
                      F.when(F.col("attempts") > 100, "critical").otherwise("high").alias("severity"))


CGNAT_ATTACKS_SQL = f"""
WITH {_cgnat_cte('DstPort IN (21, 22, 23, 3306, 3389, 1433, 5432)')},
t AS (SELECT SrcAddr, SrcPort, (floor(SrcPort / 1000) * 1000)::BIGINT AS bucket, DstAddr, DstPort,
             count(*)::BIGINT AS attempts FROM w GROUP BY ALL HAVING count(*) > 50
      ORDER BY attempts DESC, SrcAddr, SrcPort, DstAddr, DstPort LIMIT 30)
SELECT *, CASE DstPort WHEN 22 THEN 'SSH Brute Force' WHEN 23 THEN 'Telnet Attack' WHEN 3389 THEN 'RDP Attack'
                       WHEN 21 THEN 'FTP Attack' WHEN 3306 THEN 'MySQL Attack' WHEN 1433 THEN 'MSSQL Attack'
                       ELSE 'Unknown' END AS type,
       CASE WHEN attempts > 100 THEN 'critical' ELSE 'high' END AS severity FROM t
"""


def cgnat_top_consumers(flows: DataFrame, ips: Sequence[str], as_of=None, hours: int = 1, size: int = 1000,
                        k: int = 20) -> DataFrame:
    """Ranked (shared address, port block) pairs by bytes."""
    w = _window(flows, ips, as_of, hours, size)
    agg = w.groupBy("SrcAddr", "bucket").agg(F.sum("Bytes").alias("bytes"), F.count(F.lit(1)).alias("flows"),
                                             F.count_distinct("DstAddr").alias("dsts"))
    top = ranked(top_k(agg, k, ["bytes"], ["SrcAddr", "bucket"]), ["bytes"], ["SrcAddr", "bucket"])
    return top.select("rank", "SrcAddr", "bucket", "bytes", "flows", "dsts")


CGNAT_TOP_CONSUMERS_SQL = f"""
WITH {_cgnat_cte()},
t AS (SELECT SrcAddr, (floor(SrcPort / 1000) * 1000)::BIGINT AS bucket, sum(Bytes)::BIGINT AS bytes,
             count(*)::BIGINT AS flows, count(DISTINCT DstAddr)::BIGINT AS dsts FROM w GROUP BY 1, 2
      ORDER BY bytes DESC, SrcAddr, bucket LIMIT 20)
SELECT row_number() OVER (ORDER BY bytes DESC, SrcAddr, bucket)::INTEGER AS rank, * FROM t
"""
