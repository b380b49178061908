"""What is kept of flows once they are gone: versions of the table, addresses by day and
the stored rollup; and the exact median."""

import random
import statistics
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.operators.median import exact_median
from flowlens.plans import operations
from flowlens.sources.versions import FlowVersions
from flowlens.streaming import address_days
from flowlens.streaming.runner import StreamRun
from sqlcheck import duck


def _utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_expired_dates_leave_by_a_new_list(spark, small_dir, tmp_path):
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    operations.store_flows(flows, f"{tmp_path}/flows")
    versions = FlowVersions(spark, f"{tmp_path}/versions")
    versions.adopt(f"{tmp_path}/flows")
    before = versions.dates()
    assert versions.expire(_utc(2024, 1, 4, 6)) == 1
    after = versions.dates()
    assert min(after) == date(2024, 1, 4) and after[date(2024, 1, 4)] != f"{tmp_path}/flows"
    assert all(after[day] == table for day, table in before.items() if day > date(2024, 1, 4))
    kept = flows.where("TimeReceived >= timestamp'2024-01-04 06:00:00'")
    assert versions.read().drop("flow_date").exceptAll(kept).isEmpty() and versions.read().count() == kept.count() > 0
    assert versions.read(0).count() == flows.count()
    versions.expire(_utc(2024, 1, 5))
    assert versions.dates() == {day: table for day, table in before.items() if day >= date(2024, 1, 5)}
    versions.expire(_utc(2025, 1, 1))
    assert versions.dates() == {} and versions.read().count() == 0 and versions.read().columns == versions.read(0).columns


def test_churn_outlives_the_flows(spark, tmp_path):
    def store(rows):
        flows = spark.createDataFrame(rows, "day string, SrcAddr string, InIfBoundary string")
        flows.select(F.to_timestamp("day").alias("TimeReceived"), "SrcAddr", "InIfBoundary").write.mode("append").parquet(
            f"{tmp_path}/flow_records.parquet")

    store([("2024-01-01", "a", "x"), ("2024-01-01", "a", "x"), ("2024-01-01", "b", "x"), ("2024-01-02", "a", "x"), ("2024-01-04", "b", "x")])
    run = StreamRun(spark, "churn", base=f"{tmp_path}/run")
    address_days.run_address_churn(spark, str(tmp_path), run=run)
    store([("2024-01-02", "c", "x")])
    report = address_days.run_address_churn(spark, str(tmp_path), date(2024, 1, 1), date(2024, 1, 4), run=run, most_parts=1)
    got = {r.day.day: tuple(r)[2:] for r in report.collect()}
    assert got == {1: (2, 2, 0, 0), 2: (2, 1, 1, 1), 3: (0, 0, 0, 2), 4: (1, 0, 1, 0)}
    short = address_days.run_address_churn(spark, str(tmp_path), date(2024, 1, 2), date(2024, 1, 2), run=run)
    assert [tuple(r)[2:] for r in short.collect()] == [(2, 2, 0, 0)]


def test_long_range_report_counts(spark, small_dir):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.long_range_report(spark, small_dir).collect()}
    columns = {"exporter": "ExporterName", "src_as": "SrcAS", "dst_as": "DstAS", "protocol": "Proto", "src_country": "SrcCountry",
               "dst_country": "DstCountry"}
    exact = duck(small_dir).execute(" UNION ALL ".join(f"""
        SELECT timezone('UTC', TimeReceived)::DATE, '{name}', coalesce({column}::VARCHAR, ''), count(*), sum(Bytes)::BIGINT,
               sum(Packets)::BIGINT, count(DISTINCT SrcAddr), count(DISTINCT DstAddr)
        FROM flow_records WHERE TimeReceived < TIMESTAMPTZ '2024-01-08 00:00:00+00' GROUP BY 1, 3""" for name, column in columns.items())).fetchall()
    assert len(got) == len(exact) > 0
    for *key, flows, volume, packets, sources, targets in exact:
        row = got[tuple(key)]
        assert row[:3] == (flows, volume, packets)
        assert all(abs(a - b) <= (1 if b < 20 else 0.05 * b) for a, b in zip(row[3:], (sources, targets)))


@pytest.mark.parametrize("values", [[], [5], [1, 2], [7] * 9 + [10 ** 12], [0, 0, 1, 10 ** 9, None], [-5, -4, 3, 8],
                                    [random.Random(1).randint(0, 10 ** 7) for _ in range(2000)]])
def test_exact_median(spark, values):
    known = [v for v in values if v is not None]
    got = exact_median(spark.createDataFrame([(v,) for v in values], "v long"), "v").collect()
    assert [r.median for r in got] == [statistics.median(known) if known else None]
