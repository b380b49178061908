"""Retention, rollups and storage statistics on the small table set."""

import os
import tempfile

from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import operations
from sqlcheck import duck


def test_retention_writes_only_kept_rows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="retention-", dir="/tmp")
    source = f"{out}/flows"
    operations.store_flows(spark.read.parquet(os.path.join(small_dir, "flow_records.parquet")), source)
    report = operations.apply_retention(spark, source, f"{out}/kept", "2024-01-08 00:00:00", days=3).collect()
    kept = spark.read.parquet(f"{out}/kept")
    assert kept.count() == sum(r["rows_after"] for r in report)
    assert spark.read.parquet(source).count() == sum(r["rows_before"] for r in report)
    low = kept.agg(F.min(F.unix_seconds("TimeReceived"))).first()[0]
    assert low >= 1704672000 - 3 * 86400
    dates = {r["flow_date"] for r in kept.select("flow_date").distinct().collect()}
    assert dates == {r["flow_date"] for r in report if r["rows_after"] > 0}


def test_operator_totals_have_readable_units(spark):
    flows = spark.sql("""SELECT timestamp'2024-01-07 12:00:00' AS TimeReceived, 3L AS Bytes FROM range(1500)
                         UNION ALL SELECT timestamp'2024-01-02 12:00:00', 3L FROM range(500)""")
    got = {r["metric"]: (r["value"], r["display"]) for r in operations.ops_stats(flows, "2024-01-08 00:00:00").collect()}
    assert got == {"total_flows": (2000, "2.00K"), "flows_24h": (1500, "1.50K"),
                   "total_bytes": (6000, "5.86 KB"), "bytes_24h": (4500, "4.39 KB")}


def _within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact) if exact >= 20 else abs(estimate - exact) <= 1


def test_hourly_rollup_counts(spark, small_dir):
    got = {(str(r["hour"]), r["ExporterName"], r["SrcAS"], r["DstAS"], r["Proto"], r["SrcCountry"], r["DstCountry"]): r
           for r in jobs.hourly_rollup(spark, small_dir).collect()}
    exact = duck(small_dir).execute("""
        SELECT strftime(date_trunc('hour', timezone('UTC', TimeReceived)), '%Y-%m-%d %H:%M:%S') AS hour,
               ExporterName, SrcAS, DstAS, Proto, coalesce(SrcCountry, '') AS sc, coalesce(DstCountry, '') AS dc,
               count(*) AS flows, sum(Bytes) AS bytes, count(DISTINCT SrcAddr) AS s, count(DISTINCT DstAddr) AS d
        FROM flow_records GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for hour, exp, sas, das, proto, sc, dc, flows, volume, s, d in exact:
        r = got[(hour, exp, sas, das, proto, sc, dc)]
        assert (r["flows"], r["bytes"]) == (flows, volume)
        assert _within(r["src_ips"], s) and _within(r["dst_ips"], d)


def test_daily_sources_merge_hours(spark, small_dir):
    got = {(str(r["day"]), r["SrcAS"]): r for r in jobs.rollup_daily_sources(spark, small_dir).collect()}
    exact = duck(small_dir).execute("""
        SELECT strftime(timezone('UTC', TimeReceived)::DATE, '%Y-%m-%d'), SrcAS, count(*), sum(Bytes),
               count(DISTINCT SrcAddr)
        FROM flow_records GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for day, sas, flows, volume, s in exact:
        r = got[(day, sas)]
        assert (r["flows"], r["bytes"]) == (flows, volume)
        assert _within(r["src_ips"], s)


def test_partition_stats_rows(spark, small_dir):
    got = [(str(r["flow_date"]), r["rows"]) for r in jobs.partition_stats(spark, small_dir).collect()]
    exact = duck(small_dir).execute("""
        SELECT strftime(timezone('UTC', TimeReceived)::DATE, '%Y-%m-%d') AS d, count(*) FROM flow_records
        GROUP BY 1 ORDER BY 1 DESC""").fetchall()
    assert got == [tuple(e) for e in exact]
    size = jobs.table_size(spark, small_dir).first()
    assert size["rows"] == sum(n for _, n in exact) and size["bytes"] > 0
