"""Detectors on a table with attacks: each finds something, and just what its SQL finds.

All attacks are made up for the tests and added to the small table set.
"""

import os

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import health
from flowlens.plans.attacks import flood_detect
from sqlcheck import assert_same, duck
from test_against_sql import PAIRS

#: SQL of (TimeReceived, source, target, port, protocol, bytes, packets, duration, source AS) per attack.
MINUTES_AGO = "TIMESTAMP '2024-01-07 23:59:30' - make_interval(0, 0, 0, 0, 0, CAST({} AS INT), 0)"
ATTACKS = {
    "scan of many ports": f"SELECT {MINUTES_AGO.format('id % 4')}, '240.1.1.1', '10.0.0.1', CAST(id + 1 AS INT), 6, 60L, 1L, 0L, 7000L FROM range(1500)",
    "flood from many sources": f"""SELECT {MINUTES_AGO.format('id % 4')}, concat('240.3.', id div 250, '.', id % 250), '10.0.0.2', 80, 17, 900000L, 20000L, 1L,
                                  7001L FROM range(2500)""",
    "flood from one source": f"SELECT {MINUTES_AGO.format('id % 4')}, '240.4.4.4', '10.0.0.3', 443, 6, 64000L, 200000L, 1L, 7002L FROM range(3000)",
    "password guessing": f"SELECT {MINUTES_AGO.format('id % 50')}, '240.5.5.5', '10.0.0.4', 22, 6, 400L, 4L, 0L, 7003L FROM range(600)",
    "guessing from a gateway": f"SELECT {MINUTES_AGO.format('id % 50')}, '100.64.0.1', '10.0.0.5', 22, 6, 400L, 4L, 0L, 64500L FROM range(900)",
    "scan from a gateway": f"SELECT {MINUTES_AGO.format('id % 4')}, '100.64.0.2', '10.0.0.6', CAST(id + 1 AS INT), 6, 60L, 1L, 0L, 64500L FROM range(1500)",
    "attack from inside": f"SELECT {MINUTES_AGO.format('id % 50')}, '10.9.9.9', '240.6.6.6', CAST(id % 20 + 1 AS INT), 6, 60L, 1L, 0L, 64500L FROM range(4000)",
    "bulk copy at night": "SELECT TIMESTAMP '2024-01-07 03:00:00', '10.7.7.7', '240.7.7.7', 443, 6, 9000000000L, 9000000L, 600L, 64500L FROM range(20)",
    "bulk copy now": f"SELECT {MINUTES_AGO.format('id')}, '10.7.7.8', '240.7.7.7', 443, 6, 9000000000L, 9000000L, 600L, 64500L FROM range(20)",
    "odd port": f"SELECT {MINUTES_AGO.format('id % 50')}, concat('240.8.0.', id % 200), '10.0.0.7', 31337, 6, 900000L, 900L, 3L, 7004L FROM range(3000)",
}
DETECTORS = ["ddos_targets", "exfiltration_pairs", "many_port_sources", "off_hours_transfers", "port_scan_sources", "brute_force_detect",
             "own_asn_attacks", "anomalous_ports", "connection_failures", "cgnat_attacks", "cgnat_port_scan",
             "stream_brute_sessions"]
#: Results that combine detectors and have no SQL of their own.
SUMMARIES = ["active_ips", "attack_type_counts", "detections_by_severity", "attack_alerts", "asn_problems", "asn_detail", "asn_suspicious",
             "asn_top_ips", "health_alerts", "stream_ddos_15m", "stream_port_scan_1h"]


@pytest.fixture(scope="module")
def attacked(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("attacked")
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    columns = "TimeReceived, SrcAddr, DstAddr, DstPort, Proto, Bytes, Packets, Duration, SrcAS"
    rest = """1L AS SamplingRate, 'edge' AS ExporterName, 2049 AS SrcPort, 0L AS DstAS, 'US' AS SrcCountry, 'BR' AS DstCountry, 'a' AS InIfName,
              'b' AS OutIfName, 'external' AS InIfBoundary,
              IF(SrcAS = 64500, 'external', 'internal') AS OutIfBoundary"""
    for attack in ATTACKS.values():
        flows = flows.unionByName(spark.sql(f"SELECT *, {rest} FROM ({attack}) AS x({columns})"))
    flows.coalesce(1).write.parquet(f"{folder}/made")
    part = next(name for name in os.listdir(f"{folder}/made") if name.endswith(".parquet"))
    os.symlink(f"{folder}/made/{part}", f"{folder}/flow_records.parquet")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet") and name != "flow_records.parquet":
            os.symlink(f"{small_dir}/{name}", f"{folder}/{name}")
    return str(folder)


@pytest.mark.parametrize("name", DETECTORS)
def test_detector_finds_what_its_sql_finds(spark, attacked, name):
    sql = {pair[0]: pair[1] for pair in PAIRS}[name]
    got = getattr(jobs, name)(spark, attacked).toPandas()
    assert len(got)
    assert_same(got, duck(attacked).execute(sql).df())


@pytest.mark.parametrize("name", SUMMARIES)
def test_attacks_show_in_summaries(spark, attacked, name):
    found = getattr(jobs, name)(spark, attacked).toPandas()
    assert len(found)


def test_floods_by_rate(spark, attacked):
    flows = spark.read.parquet(f"{attacked}/flow_records.parquet")
    floods = flood_detect(flows, jobs.AS_OF, hours=1, min_rate=3000 / 3600 - 0.001).collect()
    # 4,000 flows from inside, then 3,000 from one source; both in one hour.
    assert [(r.SrcAddr, r.flows, r.type) for r in floods] == [("10.9.9.9", 4000, "SYN Flood"), ("240.4.4.4", 3000, "SYN Flood")]
    assert flood_detect(flows, jobs.AS_OF, hours=1, min_rate=4000 / 3600).count() == 0


def test_health_falls_under_attack(spark, small_dir, attacked):
    before, after = (jobs.health_score(spark, folder).first().asDict() for folder in (small_dir, attacked))
    assert after["deductions"] > before["deductions"]
    assert all(row["score"] == max(0, 100 - row["deductions"]) for row in (before, after))


def test_issues_are_the_alarming_rows_of_the_checks(spark, small_dir, data_root, attacked):
    alarming = {"asymmetry": (health.traffic_asymmetry, "severity = 'critical'"), "blackhole": (health.blackhole_destinations, "kind = 'total'"),
                "fragmentation": (health.fragmentation_pairs, "severity = 'critical'"), "failures": (health.connection_failures, "true"),
                "concentration": (health.destination_concentration, "percent > 50"), "interfaces": (health.interface_load, "status = 'saturated'")}
    for folder in (small_dir, f"{data_root}/sf0.01", attacked):
        flows = spark.read.parquet(f"{folder}/flow_records.parquet")
        if folder == attacked:  # A made-up transfer that fills a link and takes over half of all bytes, and unknown addresses.
            rest = [name for name in flows.columns if name not in ("Bytes", "SrcAddr", "DstAddr")]
            heavy = flows.where("SrcAddr = '10.7.7.8'").select(*rest, F.lit(10 ** 13).alias("Bytes"), "SrcAddr", "DstAddr")
            unknown = [flows.withColumn(name, F.lit(None).cast("string")) for name in ("SrcAddr", "DstAddr")]
            flows = flows.unionByName(heavy).unionByName(unknown[0]).unionByName(unknown[1])
        got = {row.check: row.cases for row in health.health_issues(flows, jobs.AS_OF).collect()}
        assert got == {name: check(flows, jobs.AS_OF).where(found).count() for name, (check, found) in alarming.items()}
    assert min(got[name] for name in ("asymmetry", "fragmentation", "failures", "concentration", "interfaces")) > 0


def test_health_results_fit_the_issues(spark, attacked):
    issues = health.health_issues(spark.read.parquet(f"{attacked}/flow_records.parquet"), jobs.AS_OF).collect()
    alerts = {row.check: (row.cases, row.level, row.message.split()[0]) for row in jobs.health_alerts(spark, attacked).collect()}
    assert alerts == {row.check: (row.cases, row.level, str(row.cases)) for row in issues if row.cases}
    status = jobs.health_status(spark, attacked).first()
    assert status.score == max(0, 100 - sum(row.cases * row.points for row in issues))
    assert status.status == next(name for least, name in [(80, "healthy"), (60, "degraded"), (40, "problematic"), (0, "critical")] if status.score >= least)
    assert status.critical_issues == sum(row.cases for row in issues if row.level == "critical")
