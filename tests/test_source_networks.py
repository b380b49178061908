"""Networks behind a made-up flood, against plain counting."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.operators import joins
from flowlens.plans.incidents import ddos_incidents
from flowlens.plans.networks import ddos_source_networks

PREFIXES = [("10.0.0.0", 24, 1), ("10.0.1.0", 24, 2)]


def overlapping_floods(spark):
    """Made-up floods of four sources on three services, two at the same time, with other
    traffic in every minute; some values are missing."""
    rows = [(f"10.0.{i % 2}.{i}", service, 80, minute, 10 + i) for service, start in (("a", 100), ("b", 110), ("c", 200))
            for minute in (start, start + 9) for i in range(4)]
    rows += [(f"10.0.{i % 2}.9", "quiet", i, minute, 5) for minute in range(60, 260) for i in range(2)]
    rows += [(None, "a", 80, 101, 3), ("192.0.2.1", "a", 80, 101, None), ("10.0.0.1", None, 80, 101, 4), ("10.0.0.1", "a", None, 101, 4),
             ("10.0.0.1", "a", 80, None, 4), ("10.0.0.1", "a", 80, 150, 4)]
    flows = spark.createDataFrame(rows + rows[:3], "SrcAddr string, DstAddr string, DstPort int, minute long, Bytes long").selectExpr(
        "*", "timestamp_seconds(minute * 60) AS TimeReceived", "1L AS Packets", "0L AS SrcAS")
    names = spark.createDataFrame([], "asn long, provider string, source string, list_pos int")
    return flows, names, spark.createDataFrame(PREFIXES, "network string, prefix_len int, asn long")


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_overlapping_floods_equal_plain_counting(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    flows, names, prefixes = overlapping_floods(spark)
    floods = ddos_incidents(flows, names, 3).selectExpr(
        "DstAddr", "DstPort", "unix_seconds(incident_start) DIV 60", "unix_seconds(incident_end) DIV 60").collect()
    assert len(floods) == 3
    expected = {}
    for address, port, start, end in floods:
        attack, other = defaultdict(list), defaultdict(list)
        for r in flows.where(F.col("minute").between(start, end - 1)).collect():
            network = next((n for n, _, _ in PREFIXES if (r.SrcAddr or "").startswith(n[:-1])), "")
            (attack if (r.DstAddr, r.DstPort) == (address, port) else other)[network].append(r)
        for network, hits in attack.items():
            size = [r.Bytes for r in hits if r.Bytes is not None]
            expected[address, network] = (len({r.SrcAddr for r in hits} - {None}), len(hits), sum(size), len(other[network]),
                                          sum(r.Bytes for r in other[network]))
    got = ddos_source_networks(flows, names, prefixes, 3).collect()
    assert {(r.DstAddr, r.network): (r.sources, r.flows, r.bytes, r.other_flows, r.other_bytes) for r in got} == expected
    assert len(got) == len(expected)


def test_attack_and_other_traffic_by_network(spark):
    attack = [(f"10.0.{i % 2}.{i}", "198.51.100.1", 80, "12:03:10", 10) for i in range(120)]
    attack += [("172.16.0.1", "198.51.100.1", 80, "12:04:00", 10), ("bad", "198.51.100.1", 80, "12:04:00", 10)]
    other = [("10.0.0.2", "198.51.100.2", 80, "12:04:00", 7), ("10.0.0.200", "198.51.100.1", 81, "12:05:00", 7),
             ("10.0.0.2", "198.51.100.2", 80, "15:00:00", 7), ("192.0.2.1", "198.51.100.2", 80, "12:04:00", 7)]
    flows = (spark.createDataFrame(attack + attack[:1] + other, "SrcAddr string, DstAddr string, DstPort int, t string, Bytes long")
             .selectExpr("*", "to_timestamp('2024-01-07 ' || t) AS TimeReceived", "1L AS Packets", "0L AS SrcAS"))
    names = spark.createDataFrame([], "asn long, provider string, source string, list_pos int")
    prefixes = spark.createDataFrame([("10.0.0.0", 16, 1), ("10.0.0.0", 24, 2), ("172.16.0.0", 12, 3)], "network string, prefix_len int, asn long")
    got = {tuple(r)[3:6]: tuple(r)[6:] for r in ddos_source_networks(flows, names, prefixes).collect()}
    assert got == {("10.0.0.0", 24, 2): (60, 61, 610, 6100 / 123, 2, 14), ("10.0.0.0", 16, 1): (60, 60, 600, 6000 / 123, 0, 0),
                   ("172.16.0.0", 12, 3): (1, 1, 10, 100 / 123, 0, 0), ("", 0, 0): (1, 1, 10, 100 / 123, 1, 7)}
