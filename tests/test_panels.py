"""The stored panels equal the panels computed from all flows, however these arrive."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens.functions.time import as_instant
from flowlens.plans import overview
from flowlens.streaming.panels import panel_totals, range_panels, run_range_panels
from flowlens.streaming.runner import StreamRun


@pytest.mark.parametrize("as_of", ["2024-01-08 00:00:00", "2024-01-07 21:17:00"])
def test_panels_equal_their_analyses(spark, small_dir, as_of):
    tables = tempfile.mkdtemp(prefix="panels-", dir="/tmp")
    flows = spark.read.parquet(os.path.join(small_dir, "flow_records.parquet"))
    names = [spark.read.parquet(os.path.join(small_dir, f"{n}.parquet")) for n in ("protocol_names", "service_ports")]
    run = StreamRun(spark, "panels")
    for part in range(3):
        flows.where(F.pmod(F.xxhash64("SrcAddr", "TimeReceived"), F.lit(3)) == part).write.mode("append").parquet(f"{tables}/flow_records.parquet")
        got = run_range_panels(spark, tables, as_of, run=StreamRun(spark, "panels", base=run.base), most_parts=1)
    rows = got.collect()
    again = run_range_panels(spark, tables, as_of, run=StreamRun(spark, "panels", base=run.base), most_parts=1).collect()
    assert sorted(again) == sorted(rows)

    for hours, direction in ((24, "both"), (168, "input"), (6, "output"), (1, "both")):
        window = (as_of, hours, direction)
        expected = {
            "top_talkers": [(f"{r['SrcAddr']} {r['DstAddr']}", r["flows"]) for r in overview.top_talkers(flows, *window).orderBy("rank").collect()],
            "geo_share": [(r["SrcCountry"], r["flows"]) for r in overview.geo_share(flows, *window).orderBy(F.desc("flows"), "SrcCountry").collect()],
            "top_protocols": [(str(r["Proto"]), r["flows"]) for r in
                              overview.top_protocols(flows, names[0], *window).orderBy(F.desc("flows"), "Proto").collect()],
            "top_port_services": [(f"{r['DstPort']} {r['Proto']}", r["flows"]) for r in
                                  overview.top_port_services(flows, names[1], *window).orderBy(F.desc("flows"), "DstPort", "Proto").collect()],
            "suspicious_flows": [(f"{r['SrcAddr']} {r['DstAddr']} {r['DstPort']} {r['Proto']}", r["attempts"])
                                 for r in overview.suspicious_flows(flows, *window).collect()],
            "traffic_timeline": [(r["hour"], r["flows"]) for r in overview.traffic_timeline(flows, *window).select(
                F.date_format("hour", "yyyy-MM-dd HH:mm").alias("hour"), "flows").collect()],
        }
        for panel, items in expected.items():
            found = sorted((r for r in rows if (r["hours"], r["direction"], r["panel"]) == (hours, direction, panel)), key=lambda r: r["rank"])
            assert [r["rank"] for r in found] == list(range(1, len(items) + 1)), (panel, hours, direction)
            assert [(r["item"], r["flows"]) for r in found] == items, (panel, hours, direction)


def test_one_total_serves_all_panels(spark, small_dir):
    run = StreamRun(spark, "panels")
    run_range_panels(spark, small_dir, "2024-01-08 00:00:00", run=run)
    flows = spark.read.parquet(os.path.join(small_dir, "flow_records.parquet")).count()
    # One row by minute and one by hour at most.
    assert 0 < spark.read.parquet(f"{run.base}/totals").count() <= 2 * flows


def test_each_panel_is_summed_apart_and_keeps_missing_values(spark):
    # Made-up flows; some lack an address, a country, a port or a protocol.
    rows = [("a", "b", "BR", 53, 17, 5), ("a", "b", "BR", 53, 17, 5), (None, "b", None, None, 6, 7), ("a", None, "", 0, None, None)]
    flows = spark.createDataFrame(rows, "SrcAddr string, DstAddr string, SrcCountry string, DstPort int, Proto int, Bytes long").selectExpr(
        "*", "443 AS SrcPort", "timestamp_seconds(1704671999) AS TimeReceived", "'external' AS InIfBoundary", "CAST(NULL AS string) AS OutIfBoundary")
    panels = range_panels(panel_totals(flows), as_instant("2024-01-08 00:00:00"))
    found = panels.where("hours = 6 AND direction = 'input'").orderBy("panel", "rank").collect()
    assert [(r.panel, r["item"], r.flows, r.bytes) for r in found] == [
        ("geo_share", "BR", 2, 10), ("top_port_services", "53 17", 2, 10), ("top_protocols", "17", 2, 10), ("top_protocols", "", 1, None),
        ("top_protocols", "6", 1, 7), ("top_talkers", "a b", 2, 10), ("top_talkers", "b", 1, 7), ("top_talkers", "a", 1, None),
        ("traffic_timeline", "2024-01-07 23:00", 4, 17)]
    assert panels.where("direction = 'output'").isEmpty()
    # No task holds the items of all panels.
    plan = panels._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(SrcAddr#\d+, DstAddr#\d+, \d+\)", plan)


def test_flows_are_shuffled_once_for_each_grain(spark, small_dir):
    totals = panel_totals(spark.read.parquet(os.path.join(small_dir, "flow_records.parquet")))
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    sums = totals.groupBy("grain").agg(F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes")).orderBy("grain").collect()
    assert [r.grain for r in sums] == [60, 3600] and sums[0][1:] == sums[1][1:]
