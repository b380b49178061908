"""Alerts for silent exporters, on made-up flows that arrive in several runs."""

import tempfile

from flowlens.schema import FLOW_RECORD_SCHEMA
from flowlens.streaming.runner import StreamRun
from flowlens.streaming.silence import run_exporter_silence


def test_alerts_come_during_the_silence_and_late_rows_correct_them(spark):
    tables = tempfile.mkdtemp(prefix="silence-", dir="/tmp")
    base = StreamRun(spark, "silence").base

    def after(*flows):
        """Silences and alerts, in minutes of the hour, after these (exporter, minute) rows have arrived."""
        rows = spark.createDataFrame([(name, float(at)) for name, at in flows], "ExporterName string, minute double").selectExpr(
            "ExporterName", "timestamp_micros(CAST(minute * 60000000 AS long)) AS TimeReceived")
        missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in FLOW_RECORD_SCHEMA if f.name not in rows.columns]
        rows.selectExpr("*", *missing).select(FLOW_RECORD_SCHEMA.names).write.mode("append").parquet(f"{tables}/flow_records.parquet")
        found = run_exporter_silence(spark, tables, run=StreamRun(spark, "", base=base))
        silent = found.selectExpr("ExporterName", "unix_seconds(silent_since) / 60", "unix_seconds(resumed) / 60", "silent_minutes").collect()
        alerts = spark.read.parquet(f"{base}/alerts").selectExpr("ExporterName", "unix_seconds(silent_since) / 60").collect()
        return sorted(map(tuple, silent)), sorted(map(tuple, alerts))

    # b sends nothing more, and a's rows alone show it; exactly five minutes are no silence.
    assert after(("a", 0), ("b", 1), ("a", 5), ("b", 1)) == ([], [])
    assert after(("a", 6.5)) == ([("b", 1, None, 5.5)], [("b", 1)])
    assert after(("a", 10)) == ([("b", 1, None, 9)], [("b", 1)])
    # A late row moves the silence; the new one is an alert of its own.
    assert after(("b", 3)) == ([("b", 3, None, 7)], [("b", 1), ("b", 3)])
    assert after(("b", 12), ("a", 12)) == ([("b", 3, 12, 9)], [("b", 1), ("b", 3)])
    assert after(("b", 7.5)) == ([], [("b", 1), ("b", 3)])
