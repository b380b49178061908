"""Streaming metrics and detectors over the flow stream.

Each ``*_stream`` function turns a streaming flow DataFrame (already carrying its
watermark) into the streaming result; the matching ``run_*`` function runs it as a
checkpointed job to the end of a stored table and returns the written result.

Late rows: every job keeps a watermark of ``lateness`` (6 hours by default) on
TimeReceived, so rows arriving up to that late still update their windows, and
state for older windows is dropped.  Alerts on long sliding windows keep stored totals
instead of such state (``flowlens.streaming.sliding``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.topk_groups import top_k_per_group
from flowlens.plans.attacks import BRUTE_FORCE_PORTS
from flowlens.sources.tables import read_flow_stream
from flowlens.streaming.runner import StreamRun, batch_sink, before_end, keep_marker, table_sink, write_batch
from flowlens.streaming.sliding import SlidingAlert, run_sliding_alert

LATENESS = "6 hours"


def watermarked(stream: DataFrame, lateness: str = LATENESS, time_col: str = "TimeReceived") -> DataFrame:
    return stream.withWatermark(time_col, lateness).filter(before_end(time_col))


def realtime_5m_stream(flows: DataFrame) -> DataFrame:
    """Sliding 5-minute windows every 30 seconds: flows, bytes, packets."""
    agg = flows.groupBy(F.window("TimeReceived", "5 minutes", "30 seconds")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"), F.sum("Packets").alias("packets"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "flows", "bytes", "packets")


def minute_totals_stream(flows: DataFrame, key: str) -> DataFrame:
    """Tumbling one-minute bytes and flows per ``key``."""
    agg = flows.groupBy(F.window("TimeReceived", "1 minute"), key).agg(
        F.sum("Bytes").alias("bytes"), F.count(F.lit(1)).alias("flows"))
    return agg.select(F.col("window.start").alias("minute"), key, "bytes", "flows")


def ddos_15m_alert(min_sources: int = 100) -> SlidingAlert:
    """Sliding 15-minute windows every minute: (destination, port) pairs whose
    estimated distinct sources exceed ``min_sources``."""
    return SlidingAlert(length=900, step=60, keys=("DstAddr", "DstPort"), counted="SrcAddr", least=min_sources,
                        alarming=F.col("distinct") > min_sources, summed={"packets": "Packets"})


def port_scan_1h_alert(min_ports: int = 50, min_attempts: int = 500) -> SlidingAlert:
    """Sliding one-hour windows every 5 minutes: sources with many estimated distinct
    destination ports or many attempts."""
    return SlidingAlert(length=3600, step=300, keys=("SrcAddr",), counted="DstPort", least=min(min_ports, min_attempts),
                        alarming=(F.col("flows") > min_attempts) | (F.col("distinct") > min_ports), summed={})


def brute_sessions_stream(flows: DataFrame, ports: Sequence[int] = BRUTE_FORCE_PORTS, gap: str = "10 minutes",
                          min_attempts: int = 50) -> DataFrame:
    """Activity sessions per (source, target, service port): rows closer than ``gap``
    belong to one session; sessions with more than ``min_attempts`` rows."""
    rows = flows.filter(keep_marker(F.col("DstPort").isin(list(ports))))
    # A session window also joins rows that are exactly its gap apart.
    closer = F.session_window("TimeReceived", f"{gap} -1 microseconds")
    agg = rows.groupBy("SrcAddr", "DstAddr", "DstPort", closer).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("Bytes").alias("bytes"), F.max("TimeReceived").alias("last"))
    return agg.filter(F.col("attempts") > min_attempts).select(
        "SrcAddr", "DstAddr", "DstPort", F.col("session_window.start").alias("session_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap}")).alias("session_end"), "attempts", "bytes")


def minute_counts_stream(flows: DataFrame) -> DataFrame:
    agg = flows.groupBy(F.window("TimeReceived", "1 minute")).agg(F.count(F.lit(1)).alias("flows"))
    return agg.select(F.col("window.start").alias("minute"), "flows")


def rate_drop_alerts(minute_counts: DataFrame, lookback: int = 10, drop: float = 0.5, since=None) -> DataFrame:
    """Minutes whose flows fall below ``drop`` times the mean of the previous
    ``lookback`` minutes (minutes without rows count 0; the previous minutes must all
    lie inside the observed range, which begins at ``since`` if that is given).

    The baseline is an equi-join of each minute with its ``lookback`` predecessors
    (offsets exploded), so no single-partition window is needed.
    """
    secs = F.unix_seconds(F.col("minute"))
    counts = minute_counts.groupBy("minute").agg(F.sum("flows").alias("flows"))
    first = F.min("minute") if since is None else F.lit(since)
    bounds = counts.agg(first.alias("lo"), F.max("minute").alias("hi")).where("lo <= hi")
    every = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    filled = every.join(counts, "minute", "left").select("minute", F.coalesce("flows", F.lit(0)).alias("flows"))
    prior = filled.select(F.col("minute").alias("_pm"), F.col("flows").alias("_pf"),
                          F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("_off"))
    prior = prior.select((F.unix_seconds(F.col("_pm")) + F.col("_off") * 60).alias("_target"), "_pf")
    base = (filled.withColumn("_s", secs).join(prior, F.col("_s") == F.col("_target"), "inner")
            .groupBy("minute", "flows").agg(F.count(F.lit(1)).alias("_n"), F.avg("_pf").alias("baseline")))
    return (base.filter((F.col("_n") == lookback) & (F.col("flows") < F.lit(drop) * F.col("baseline")))
            .select("minute", F.col("flows").cast("long").alias("flows"), "baseline").orderBy("minute"))


# Bounded runs over a stored table ----------------------------------------------------

def _flow_source(spark: SparkSession, tables_dir: str, run: StreamRun, lateness: str,
                 max_files: int | None = None) -> DataFrame:
    return watermarked(run.source(read_flow_stream(spark, tables_dir, max_files), "TimeReceived"), lateness)


def _run_file_job(spark, tables_dir, name, build, lateness=LATENESS, run=None) -> DataFrame:
    run = run or StreamRun(spark, name)
    run.run(lambda r: table_sink(build(_flow_source(spark, tables_dir, r, lateness)), r))
    return run.result().drop("batch_id")


def run_realtime_5m(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    return _run_file_job(spark, tables_dir, "stream_realtime_5m", realtime_5m_stream, run=run)


def run_top_protocols_minute(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    return _run_file_job(spark, tables_dir, "stream_top_protocols_minute",
                         lambda s: minute_totals_stream(s, "Proto"), run=run)


def run_ddos_15m(spark: SparkSession, tables_dir: str, min_sources: int = 100,
                 run: StreamRun | None = None) -> DataFrame:
    found = run_sliding_alert(run or StreamRun(spark, "stream_ddos_15m"), read_flow_stream(spark, tables_dir), ddos_15m_alert(min_sources))
    return found.select("window_start", "DstAddr", "DstPort", F.col("distinct").alias("sources"), "flows", "packets")


def run_port_scan_1h(spark: SparkSession, tables_dir: str, min_ports: int = 50, min_attempts: int = 500,
                     run: StreamRun | None = None) -> DataFrame:
    found = run_sliding_alert(run or StreamRun(spark, "stream_port_scan_1h"), read_flow_stream(spark, tables_dir),
                              port_scan_1h_alert(min_ports, min_attempts))
    return found.select("window_start", "SrcAddr", F.col("distinct").alias("ports"), F.col("flows").alias("attempts"))


def run_brute_sessions(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    return _run_file_job(spark, tables_dir, "stream_brute_sessions", brute_sessions_stream, run=run)


def _run_top_minute(spark, tables_dir, name, key, k, prefilter=None, run=None) -> DataFrame:
    """Per-minute totals emitted once each minute is final (append mode); each
    micro-batch then ranks its finished minutes and writes them idempotently."""
    run = run or StreamRun(spark, name)

    def ranked(totals: DataFrame) -> DataFrame:
        return top_k_per_group(totals, ["minute"], "bytes", [key], k).select("minute", "rank", key, "bytes", "flows")

    def start(r: StreamRun):
        s = _flow_source(spark, tables_dir, r, LATENESS)
        if prefilter is not None:
            s = s.filter(keep_marker(prefilter))
        totals = minute_totals_stream(s, key)
        return batch_sink(totals, r, lambda batch, batch_id: write_batch(ranked(batch), r.output, batch_id),
                          tables={"output": ranked(spark.createDataFrame([], totals.schema))})

    run.run(start)
    return run.result().drop("batch_id")


def run_top_talkers_minute(spark: SparkSession, tables_dir: str, k: int = 10,
                           run: StreamRun | None = None) -> DataFrame:
    return _run_top_minute(spark, tables_dir, "stream_top_talkers_minute", "SrcAddr", k, run=run)


def run_top_asn_minute(spark: SparkSession, tables_dir: str, k: int = 10, run: StreamRun | None = None) -> DataFrame:
    return _run_top_minute(spark, tables_dir, "stream_top_asn_minute", "SrcAS", k, F.col("SrcAS") > 0, run=run)


def run_rate_drop(spark: SparkSession, tables_dir: str, lookback: int = 10, drop: float = 0.5,
                  run: StreamRun | None = None) -> DataFrame:
    """Alerts are written as soon as the watermark has passed their minute: each batch
    stores its finished minutes and compares them with those before."""
    run = run or StreamRun(spark, "stream_rate_drop")

    def start(r: StreamRun):
        def handle(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, f"{r.base}/minute_counts", batch_id)
            counts = r.result("minute_counts").where(F.col("batch_id") <= batch_id)
            seen = counts.where(F.col("batch_id") < batch_id).agg(F.min("minute"), F.max("minute")).first()
            if seen[0] is None:
                alerts = rate_drop_alerts(counts.drop("batch_id"), lookback, drop)
            else:
                since = max(seen[0], seen[1] - timedelta(minutes=lookback - 1))
                recent = counts.drop("batch_id").where(F.col("minute") >= since)
                alerts = rate_drop_alerts(recent, lookback, drop, since).where(F.col("minute") > seen[1])
            write_batch(alerts, r.output, batch_id)

        counts = minute_counts_stream(_flow_source(spark, tables_dir, r, LATENESS))
        empty = spark.createDataFrame([], "minute timestamp, flows long, baseline double")
        return batch_sink(counts, r, handle, tables={"minute_counts": counts, "output": empty})

    run.run(start)
    return run.result().drop("batch_id")


# Reference SQL (DuckDB, over the stored tables) of the final results these jobs reach
# at the end of a bounded run.

STREAM_REALTIME_5M_SQL = """
WITH r AS (SELECT floor(epoch(TimeReceived) / 30) * 30 AS s, Bytes, Packets FROM flow_records),
w AS (SELECT s - k * 30 AS ws, Bytes, Packets FROM r, range(0, 10) t(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, count(*)::BIGINT AS flows,
       sum(Bytes)::BIGINT AS bytes, sum(Packets)::BIGINT AS packets
FROM w GROUP BY ws
"""

STREAM_TOP_PROTOCOLS_MINUTE_SQL = """
SELECT date_trunc('minute', timezone('UTC', TimeReceived)) AS minute, Proto, sum(Bytes)::BIGINT AS bytes,
       count(*)::BIGINT AS flows
FROM flow_records GROUP BY 1, 2
"""


def _top_minute_sql(key: str, where: str = "TRUE", k: int = 10) -> str:
    return f"""
WITH m AS (SELECT date_trunc('minute', timezone('UTC', TimeReceived)) AS minute, {key}, sum(Bytes)::BIGINT AS bytes,
                  count(*)::BIGINT AS flows
           FROM flow_records WHERE {where} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY minute ORDER BY bytes DESC, {key}) AS rank FROM m)
SELECT minute, rank::INTEGER AS rank, {key}, bytes, flows FROM r WHERE rank <= {k}
"""


STREAM_TOP_TALKERS_MINUTE_SQL = _top_minute_sql("SrcAddr")
STREAM_TOP_ASN_MINUTE_SQL = _top_minute_sql("SrcAS", "SrcAS > 0")

STREAM_BRUTE_SESSIONS_SQL = f"""
WITH r AS (SELECT SrcAddr, DstAddr, DstPort, TimeReceived AS t, Bytes FROM flow_records
           WHERE DstPort IN ({", ".join(str(p) for p in BRUTE_FORCE_PORTS)})),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS brk
      FROM r WINDOW w AS (PARTITION BY SrcAddr, DstAddr, DstPort ORDER BY t)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY SrcAddr, DstAddr, DstPort ORDER BY t, brk DESC
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT SrcAddr, DstAddr, DstPort, min(t) AS session_start, max(t) + INTERVAL 10 MINUTE AS session_end,
       count(*)::BIGINT AS attempts, sum(Bytes)::BIGINT AS bytes
FROM s GROUP BY SrcAddr, DstAddr, DstPort, sid HAVING count(*) > 50
"""

STREAM_RATE_DROP_SQL = """
WITH c AS (SELECT date_trunc('minute', timezone('UTC', TimeReceived)) AS minute, count(*) AS flows
           FROM flow_records GROUP BY 1),
span AS (SELECT min(minute) AS lo, max(minute) AS hi FROM c),
every AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM span),
f AS (SELECT e.minute, coalesce(c.flows, 0) AS flows FROM every e LEFT JOIN c USING (minute)),
b AS (SELECT minute, flows, avg(flows) OVER w AS baseline, count(*) OVER w AS n
      FROM f WINDOW w AS (ORDER BY minute ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT minute, flows::BIGINT AS flows, baseline FROM b WHERE n = 10 AND flows < 0.5 * baseline
"""
