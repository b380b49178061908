"""Streaming jobs that are stopped and go on with new rows give the rows of one run."""

import os

import pytest

from flowlens.sources.tables import read_flow_stream
from flowlens.streaming.metrics import run_brute_sessions, run_rate_drop, run_realtime_5m, run_top_protocols_minute
from flowlens.streaming.rollup import rollup_store, run_rollup_upkeep
from flowlens.streaming.runner import StreamRun

DIMENSIONS = ("geo_prefixes", "interfaces")


def upkeep(spark, folder, run):
    return run_rollup_upkeep(spark, folder, "2024-04-03 00:00:00", run=run)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def growing(spark, small_dir, tmp_path):
    """A folder of tables that holds the first half of the rows, and a function that
    adds the second half."""
    halves = {}
    for table, order in (("flow_records", "TimeReceived"), ("flow_messages", "msg_id")):
        stored = spark.read.parquet(f"{small_dir}/{table}.parquet")
        cut = stored.selectExpr(f"percentile_approx({order}, 0.5)").first()[0]
        halves[table] = [stored.where(stored[order] <= cut), stored.where(stored[order] > cut)]
        halves[table][0].coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    for table in DIMENSIONS:
        os.symlink(f"{small_dir}/{table}.parquet", f"{tmp_path}/{table}.parquet")

    def grow():
        for table, (_, rest) in halves.items():
            rest.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    return str(tmp_path), grow


@pytest.mark.parametrize("job", [run_realtime_5m, run_top_protocols_minute, run_rate_drop, upkeep,
                                 ])
def test_resumed_job_takes_new_rows_and_repeats_none(spark, small_dir, growing, job):
    folder, grow = growing
    run = StreamRun(spark, "resumed")
    half = rows(job(spark, folder, run=run))
    assert rows(job(spark, folder, run=StreamRun(spark, "", base=run.base))) == half
    grow()
    whole = rows(job(spark, folder, run=StreamRun(spark, "", base=run.base)))
    assert whole == rows(job(spark, small_dir, run=None)) and len(whole) > len(half)


def test_rollup_drops_expired_hours_only(spark, small_dir):
    kept = run_rollup_upkeep(spark, small_dir, "2024-04-03 00:00:00")
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet").where("TimeReceived >= '2024-01-04 00:00:00'")
    assert kept.groupBy().sum("flows", "bytes").first()[:] == flows.selectExpr("count(*)", "sum(Bytes)").first()[:]
    assert run_rollup_upkeep(spark, small_dir, "2027-01-01 00:00:00").count() == 0


def test_expired_hours_leave_the_stored_rollup(spark, small_dir):
    run = StreamRun(spark, "expiring")
    whole = run_rollup_upkeep(spark, small_dir, "2024-01-08 00:00:00", run=run).count()
    kept = rows(run_rollup_upkeep(spark, small_dir, "2024-04-03 00:00:00", run=StreamRun(spark, "", base=run.base)))
    stored = rollup_store(StreamRun(spark, "", base=run.base)).read()
    assert stored.where("hour < '2024-01-04 00:00:00'").isEmpty() and stored.count() == len(kept) < whole
    assert rows(run_rollup_upkeep(spark, small_dir, "2024-04-03 00:00:00", run=StreamRun(spark, "", base=run.base))) == kept


def test_live_job_writes_while_it_runs(spark, small_dir):
    run = StreamRun(spark, "live", every="1 second")
    run_realtime_5m(spark, small_dir, run=run)
    try:
        run.query.processAllAvailable()
        assert run.query.isActive and run.result().count() > 0
    finally:
        run.query.stop()


def test_attempts_exactly_a_gap_apart_are_two_sessions(spark, small_dir, tmp_path):
    times = ["TIMESTAMP '2024-01-01 00:00:00'"] * 60 + ["TIMESTAMP '2024-01-01 00:10:00'"] * 55 + ["TIMESTAMP '2024-01-01 00:19:59'"]
    schema = read_flow_stream(spark, small_dir).schema
    made = spark.sql(" UNION ALL ".join(f"SELECT {t} AS TimeReceived, 'a' AS SrcAddr, 'b' AS DstAddr, 22 AS DstPort, 1L AS Bytes" for t in times))
    spark.createDataFrame([], schema).unionByName(made, allowMissingColumns=True).coalesce(1).write.parquet(f"{tmp_path}/flow_records.parquet")
    found = run_brute_sessions(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(str(r.session_start)[11:], str(r.session_end)[11:], r.attempts) for r in found] == \
        [("00:00:00", "00:10:00", 60), ("00:10:00", "00:29:59", 56)]
