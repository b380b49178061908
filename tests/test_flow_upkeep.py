"""Flood incidents, the ingest audit, and the jobs that keep stored flows up to date."""

import json
import re

import pandas as pd
import pytest

from flowlens.operators import joins
from flowlens.plans.incidents import DDOS_INCIDENTS_SQL, ddos_incidents
from flowlens.streaming.export import run_export
from sqlcheck import assert_same, duck


@pytest.mark.parametrize("min_sources", [1, 2])
def test_incidents_equal_sql_at_low_thresholds(spark, small_dir, min_sources):
    flows, names = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("flow_records", "asn_names"))
    got = ddos_incidents(flows, names, min_sources).toPandas()
    assert len(got) > 0
    assert_same(got, duck(small_dir).execute(DDOS_INCIDENTS_SQL.replace("> 100", f"> {min_sources}")).df())


def test_windows_that_touch_are_one_incident(spark):
    # Made-up floods of three sources: the second starts 29 minutes after the first, so
    # their last and first windows touch; the third comes a minute later than that.
    rows = [(f"s{i}", minute) for minute in (100, 129, 159) for i in range(3)]
    flows = spark.createDataFrame(rows, "SrcAddr string, minute long").selectExpr(
        "SrcAddr", "'10.0.0.1' AS DstAddr", "80 AS DstPort", "timestamp_seconds(minute * 60 + 59) AS TimeReceived",
        "IF(SrcAddr = 's0', 0L, 70000L - minute) AS SrcAS", "10L AS Bytes", "1L AS Packets")
    names = spark.createDataFrame([], "asn long, provider string, list_pos int")
    found = ddos_incidents(flows, names, min_sources=2).selectExpr(
        "unix_seconds(incident_start) / 60 AS first", "unix_seconds(incident_end) / 60 AS end", "*").orderBy("first").collect()
    assert [(r["first"], r.end, r.peak_sources, r.sources, r.flows, r.top_asn, r.provider) for r in found] == \
        [(86, 144, 3, 3, 6, 69871, "AS69871"), (145, 174, 3, 3, 3, 69841, "AS69841")]


def made_up_flows(spark, rows):
    """Made-up flows of (source, service address, port, minute)."""
    return spark.createDataFrame(rows, "SrcAddr string, DstAddr string, DstPort int, minute long").selectExpr(
        "*", "timestamp_seconds(minute * 60) AS TimeReceived", "7L AS SrcAS", "10L AS Bytes", "1L AS Packets")


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_floods_are_found_across_blocks_and_with_missing_values(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # Three sources in one window, spread over two blocks of fifteen minutes; a missing source counts for the peak only.
    rows = [("a", "10.0.0.1", 80, 149), ("b", "10.0.0.1", 80, 150), ("c", "10.0.0.1", 80, 163), ("a", "10.0.0.1", 80, 149)]
    rows += [(source, "10.0.0.2", 80, 150) for source in ("a", "b", None)]
    rows += [(source, *service, 150) for source in "abcd" for service in ((None, 80), ("10.0.0.3", None))]
    rows += [("a", "10.0.0.4", 80, minute) for minute in range(150, 160)] + [("b", "10.0.0.4", 80, None), ("c", "10.0.0.4", 80, None)]
    names = spark.createDataFrame([], "asn long, provider string, list_pos int")
    found = ddos_incidents(made_up_flows(spark, rows), names, min_sources=2).collect()
    assert sorted((r.DstAddr, r.peak_sources, r.sources, r.flows) for r in found) == [("10.0.0.1", 3, 3, 4), ("10.0.0.2", 3, 2, 3)]


def test_flows_are_not_shuffled_to_meet_floods(spark, small_dir):
    flows, names = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("flow_records", "asn_names"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # As for a table too large to be broadcast.
    spark.conf.set(threshold, "-1")
    try:
        plan = ddos_incidents(flows, names)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    service = r"\[DstAddr#\d+, DstPort#\d+\]"
    assert re.search(f"BroadcastHashJoin {service}", plan) and not re.search(f"SortMergeJoin {service}", plan)
