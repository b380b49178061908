"""The refresh cycle recomputes each page's analyses at the newest stored flow time."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from flowlens.plans import catalog, overview
from flowlens.sources.tables import load_flows
from flowlens.streaming import refresh
from flowlens.streaming.refresh import run_refresh_cycle


def test_refresh_matches_direct_run(spark, small_dir):
    pages = {"overview": {"top_talkers": overview.top_talkers, "traffic_timeline": overview.traffic_timeline},
             "catalog": {"top_sources": catalog.top_sources}}
    summary = run_refresh_cycle(spark, small_dir, pages).collect()
    assert sorted((r["page"], r["analysis"]) for r in summary) == [
        ("catalog", "top_sources"), ("overview", "top_talkers"), ("overview", "traffic_timeline")]
    flows = load_flows(spark, small_dir)
    newest = flows.agg(F.max("TimeReceived")).first()[0]
    assert all(r["as_of"] == newest for r in summary)
    micros = flows.agg(F.unix_micros(F.max("TimeReceived"))).first()[0]
    as_of = datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)
    for r in summary:
        direct = pages[r["page"]][r["analysis"]](flows, as_of).count()
        assert r["rows"] == direct


def test_tasks_read_bounded_parts_of_the_flows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(refresh, "READ_BYTES", 10_000)
    seen = []

    def largest(flows, as_of):
        conf = flows.sparkSession.conf
        seen.append((flows.rdd.getNumPartitions(), conf.get("spark.sql.shuffle.partitions"), conf.get("spark.sql.session.timeZone")))
        return flows.agg(F.max("Bytes"))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    run_refresh_cycle(spark, small_dir, {"page": {"largest": largest}})
    [(parts, *settings)] = seen
    assert parts >= os.path.getsize(f"{small_dir}/flow_records.parquet") / 10_000 > 1
    assert settings == [spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone")]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
