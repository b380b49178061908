"""Alerts on sliding windows of made-up floods and scans, against a plain count of every window."""

from collections import defaultdict

import pytest

from flowlens.streaming.metrics import run_ddos_15m, run_port_scan_1h
from flowlens.streaming.runner import StreamRun

HOUR = 3600
#: Second, source, destination and port of made-up flows: floods and scans that begin, pause and end, among single flows.
FIRST = ([(60 * (i % 40), f"s{i % 170}", "d1", 80) for i in range(900)] + [(HOUR + 7 * i, "scanner", f"d{i % 9}", i) for i in range(300)]
         + [(97 * i, f"q{i}", f"r{i}", 443) for i in range(400)] + [(8 * HOUR, "late", "d2", 22)])
#: Flows that come afterwards, the first of them nearly six hours late.
SECOND = ([(5 * HOUR + 5 * (i % 100), f"s{i}", "d3", 53) for i in range(130)]
          + [(20 * HOUR + i, "busy", "d4", 22) for i in range(700)] + [(30 * HOUR, "last", "d2", 22)])


def store(spark, folder, rows):
    made = (spark.createDataFrame(rows, "second long, SrcAddr string, DstAddr string, DstPort int")
            .selectExpr("timestamp_seconds(1704067200 + second) AS TimeReceived", "SrcAddr", "DstAddr", "DstPort", "3L AS Packets"))
    made.coalesce(1).write.mode("append").parquet(f"{folder}/flow_records.parquet")


def windows(rows, length, step, key, value):
    """Flows and distinct values by window start and key, counted one window at a time."""
    found = defaultdict(list)
    for row in rows:
        last = row[0] // step * step
        for start in range(last - length + step, last + step, step):
            found[(start, *(row[i] for i in key))].append(row[value])
    return {key: (len(set(values)), len(values)) for key, values in found.items()}


@pytest.mark.parametrize("parts", [[FIRST + SECOND], [FIRST, SECOND]])
def test_alerts_equal_a_count_of_every_window(spark, tmp_path, parts):
    folder, floods, scans = str(tmp_path), StreamRun(spark, "floods"), StreamRun(spark, "scans")
    for rows in parts:
        store(spark, folder, rows)
        got = [run_ddos_15m(spark, folder, run=StreamRun(spark, "", base=floods.base)).collect(),
               run_port_scan_1h(spark, folder, run=StreamRun(spark, "", base=scans.base)).collect()]
    rows = FIRST + SECOND
    second = lambda row: int(row.window_start.timestamp()) - 1704067200
    assert sorted((second(r), r.DstAddr, r.DstPort, r.sources, r.flows, r.packets) for r in got[0]) == sorted(
        (*key, sources, n, 3 * n) for key, (sources, n) in windows(rows, 900, 60, (2, 3), 1).items() if sources > 100)
    assert sorted((second(r), r.SrcAddr, r.ports, r.attempts) for r in got[1]) == sorted(
        (*key, ports, n) for key, (ports, n) in windows(rows, 3600, 300, (1,), 3).items() if ports > 50 or n > 500)


@pytest.mark.parametrize("job", [run_ddos_15m, run_port_scan_1h])
def test_no_more_is_kept_than_flows_came(spark, small_dir, job):
    run = StreamRun(spark, "kept")
    job(spark, small_dir, run=run)
    kept = sum(part.numRowsUpdated for progress in run.query.recentProgress for part in progress.stateOperators)
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet").count()
    assert kept + run.result("totals").count() <= flows
