"""Busiest sources by sketches, on made-up flows of far more sources than are tracked."""

import pytest
from pyspark.sql import functions as F

from flowlens.streaming.heavy_talkers import hourly_heavy_talkers, minute_sketches


@pytest.fixture(scope="module")
def flows(spark):
    # Four busy sources; all others occur once or twice.  The second hour holds two sources only.
    many = spark.range(60_000).selectExpr(
        "timestamp_seconds(id % 3600) AS TimeReceived", "IF(id % 10 < 4, concat('busy', least(id % 10, id % 7)), concat('once', id div 2)) AS SrcAddr", "id AS Bytes")
    few = spark.range(30).selectExpr("timestamp_seconds(3600 + id)", "concat('few', id % 2)", "1L")
    unknown = spark.range(5_000).selectExpr("timestamp_seconds(id % 3600)", "CAST(NULL AS string)", "1L")
    return many.union(few).union(unknown).checkpoint()


def brute_force(flows, k):
    found = {}
    for row in flows.where("SrcAddr IS NOT NULL").groupBy(F.date_trunc("hour", "TimeReceived").alias("hour"), "SrcAddr").agg(
            F.count("*").alias("flows"), F.sum("Bytes").alias("bytes")).collect():
        found.setdefault(row.hour, []).append((-row.flows, row.SrcAddr, row.bytes))
    return {(hour, rank): (name, -count, size) for hour, rows in found.items() for rank, (count, name, size) in enumerate(sorted(rows)[:k], 1)}


@pytest.mark.parametrize("tracked", [200, 2_000])
def test_proven_ranks_are_exact(spark, flows, tracked):
    sketches = minute_sketches(flows, tracked).checkpoint()
    got = hourly_heavy_talkers(flows, sketches, 4, tracked).collect()
    want = brute_force(flows, 4)
    proven = {(row.hour, row.rank): (row.SrcAddr, row.flows, row.bytes) for row in got if row.proven}
    assert proven.items() <= want.items()
    # The busy sources and those of the quiet hour are found with any size.
    assert len(proven) >= 5 and (tracked == 200 or proven == want)


def test_even_traffic_is_not_claimed_to_be_proven(spark):
    even = spark.range(20_000).selectExpr("timestamp_seconds(id % 3600) AS TimeReceived", "concat('a', id) AS SrcAddr", "1L AS Bytes")
    assert not [row for row in hourly_heavy_talkers(even, minute_sketches(even, 100), 5, 100).collect() if row.proven]


def test_no_flows(spark):
    none = spark.createDataFrame([], "TimeReceived timestamp, SrcAddr string, Bytes long")
    assert hourly_heavy_talkers(none, minute_sketches(none)).collect() == []
