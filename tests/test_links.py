"""Dashboard tiles, silent exporters and stored files on rows with known results."""

import os

from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import operations
from sqlcheck import duck


def test_tiles_are_near_the_exact_counts(spark, small_dir):
    tiles = {(r.hours, r.direction): r for r in jobs.dashboard_tiles(spark, small_dir).collect()}
    assert len(tiles) == 12
    for (hours, direction), tile in tiles.items():
        side = {"both": "TRUE", "input": "InIfBoundary = 'external'", "output": "OutIfBoundary = 'external'"}[direction]
        flows, volume, *distinct = duck(small_dir).execute(f"""
            SELECT count(*), coalesce(sum(Bytes), 0), count(DISTINCT SrcAddr), count(DISTINCT DstAddr), count(DISTINCT SrcCountry)
            FROM flow_records WHERE {side} AND TimeReceived <= TIMESTAMPTZ '2024-01-08 00:00:00+00'
            AND TimeReceived > TIMESTAMPTZ '2024-01-08 00:00:00+00' - INTERVAL {hours} HOUR""").fetchone()
        assert (tile.flows, tile.bytes) == (flows, volume)
        for estimate, exact in zip((tile.src_ips, tile.dst_ips, tile.countries), distinct):
            assert abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_only_longer_silence_alerts(spark):
    flows = spark.sql("""SELECT ExporterName, to_timestamp(t) AS TimeReceived FROM VALUES ('late', '2024-01-07 23:54:59'),
                         ('just', '2024-01-07 23:55:00'), ('live', '2024-01-07 20:00:00'), ('live', '2024-01-07 23:59:00'),
                         ('', '2024-01-07 12:00:00'), ('later', '2024-01-08 00:00:01') AS x(ExporterName, t)""")
    alerts = {r.ExporterName: r for r in operations.exporter_silence_alerts(flows, "2024-01-08 00:00:00").collect()}
    assert set(alerts) == {"late", ""} and alerts[""].silent_minutes == 720 and "late" in alerts["late"].message


def test_several_tasks_write_one_day(spark, small_dir, tmp_path):
    flows = spark.read.parquet(os.path.join(small_dir, "flow_records.parquet"))
    day = flows.where("to_date(TimeReceived) = '2024-01-03'")
    operations.store_flows(day, f"{tmp_path}/flows")
    stored = spark.read.parquet(f"{tmp_path}/flows")
    assert stored.select(F.input_file_name()).distinct().count() > 1
    assert stored.count() == day.count() > 0
