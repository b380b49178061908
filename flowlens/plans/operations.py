"""Operations and maintenance: arrival checks, exporter freshness, enrichment
coverage, sampled-volume estimates, JSON export, storage statistics, retention and
the hourly rollup with mergeable distinct-count sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import format_bytes, format_count, known_text, safe_div
from flowlens.functions.time import (as_instant, in_window, instant_lit, minutes_between, up_to, utc_date, utc_hour,
                                     utc_text)
from flowlens.operators.topk import top_k
from flowlens.plans.sqlparts import AS_OF_SQL, window_cte

# Precision of the HyperLogLog sketches of the rollup (2^14 registers: ~0.8 % error).
SKETCH_LG_K = 14
# Fields of the exported JSON flow record, in export order ("Protocol" carries Proto).
EXPORT_FIELDS = ("TimeReceived", "SamplingRate", "SrcAddr", "DstAddr", "SrcPort", "DstPort", "Protocol", "Bytes",
                 "Packets", "SrcAS", "DstAS", "SrcCountry", "DstCountry", "InIfName", "OutIfName")


def _window_count(flows: DataFrame, as_of, hours: int) -> F.Column:
    moment = as_instant(as_of)
    t = F.col("TimeReceived")
    if moment is None:
        end = F.current_timestamp()
        return F.count_if((t > end - F.expr(f"INTERVAL {hours} HOURS")) & (t <= end))
    from datetime import timedelta
    return F.count_if((t > instant_lit(moment - timedelta(hours=hours))) & (t <= instant_lit(moment)))


def flow_counts(flows: DataFrame, as_of=None) -> DataFrame:
    """All rows, rows of the last 24 hours and of the last hour, in one scan."""
    return flows.agg(F.count(F.lit(1)).alias("total"), _window_count(flows, as_of, 24).alias("last_24h"),
                     _window_count(flows, as_of, 1).alias("last_1h"))


FLOW_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS total,
       count_if(TimeReceived > {AS_OF_SQL} - INTERVAL 24 HOUR AND TimeReceived <= {AS_OF_SQL})::BIGINT AS last_24h,
       count_if(TimeReceived > {AS_OF_SQL} - INTERVAL 1 HOUR AND TimeReceived <= {AS_OF_SQL})::BIGINT AS last_1h
FROM flow_records
"""


def latest_flows(flows: DataFrame, k: int = 10) -> DataFrame:
    """The k newest rows (ties to the smallest source, destination, bytes, packets)."""
    rows = flows.select("TimeReceived", "SrcAddr", "DstAddr", "Bytes", "Packets")
    return top_k(rows, k, ["TimeReceived"], ["SrcAddr", "DstAddr", "Bytes", "Packets"])


LATEST_FLOWS_SQL = """
SELECT timezone('UTC', TimeReceived) AS TimeReceived, SrcAddr, DstAddr, Bytes, Packets FROM flow_records
ORDER BY TimeReceived DESC, SrcAddr, DstAddr, Bytes, Packets LIMIT 10
"""


def ops_stats(flows: DataFrame, as_of=None) -> DataFrame:
    """Four labelled totals with readable units, from one conditional aggregate."""
    moment = as_instant(as_of)
    from datetime import timedelta
    t = F.col("TimeReceived")
    if moment is None:
        recent = (t > F.current_timestamp() - F.expr("INTERVAL 24 HOURS")) & (t <= F.current_timestamp())
    else:
        recent = (t > instant_lit(moment - timedelta(hours=24))) & (t <= instant_lit(moment))
    agg = flows.agg(F.count(F.lit(1)).alias("total_flows"), F.count_if(recent).alias("flows_24h"),
                    F.sum("Bytes").alias("total_bytes"),
                    F.sum(F.when(recent, F.col("Bytes"))).alias("bytes_24h"))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("total_flows").alias("metric"), F.col("total_flows").cast("long").alias("value")),
        F.struct(F.lit("flows_24h").alias("metric"), F.col("flows_24h").cast("long").alias("value")),
        F.struct(F.lit("total_bytes").alias("metric"), F.coalesce("total_bytes", F.lit(0)).alias("value")),
        F.struct(F.lit("bytes_24h").alias("metric"), F.coalesce("bytes_24h", F.lit(0)).alias("value")),
    )).alias("r")).select("r.*")
    display = F.when(F.col("metric").contains("flows"), format_count("value")).otherwise(format_bytes("value"))
    return rows.withColumn("display", display)


def exporter_freshness(flows: DataFrame, as_of=None) -> DataFrame:
    """Flows, first and last seen and minutes of silence per exporter name."""
    rows = up_to(flows, as_of)
    agg = rows.groupBy("ExporterName").agg(F.count(F.lit(1)).alias("flows"), F.min("TimeReceived").alias("first_seen"),
                                           F.max("TimeReceived").alias("last_seen"))
    moment = as_instant(as_of)
    end = F.current_timestamp() if moment is None else instant_lit(moment)
    return agg.withColumn("silent_minutes", minutes_between(F.col("last_seen"), end))


EXPORTER_FRESHNESS_SQL = f"""
SELECT ExporterName, count(*)::BIGINT AS flows, timezone('UTC', min(TimeReceived)) AS first_seen,
       timezone('UTC', max(TimeReceived)) AS last_seen,
       (epoch_us({AS_OF_SQL}) - epoch_us(max(TimeReceived))) / 60000000.0 AS silent_minutes
FROM flow_records WHERE TimeReceived <= {AS_OF_SQL} GROUP BY ExporterName
"""


def enrichment_coverage(flows: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Fractions of recent flows with both interface names, both countries, both AS numbers."""
    w = in_window(flows, as_of, hours=hours)
    n = F.count(F.lit(1))
    iface = known_text("InIfName") & known_text("OutIfName")
    country = known_text("SrcCountry") & known_text("DstCountry")
    asn = (F.col("SrcAS") > 0) & (F.col("DstAS") > 0)
    return w.agg(n.alias("flows"), safe_div(F.count_if(iface), n).alias("iface_share"),
                 safe_div(F.count_if(country), n).alias("country_share"),
                 safe_div(F.count_if(F.coalesce(asn, F.lit(False))), n).alias("asn_share"))


ENRICHMENT_COVERAGE_SQL = f"""
WITH {window_cte('24 HOUR')}
SELECT count(*)::BIGINT AS flows,
       count_if(InIfName <> '' AND OutIfName <> '') / nullif(count(*), 0)::DOUBLE AS iface_share,
       count_if(SrcCountry <> '' AND DstCountry <> '') / nullif(count(*), 0)::DOUBLE AS country_share,
       count_if(SrcAS > 0 AND DstAS > 0) / nullif(count(*), 0)::DOUBLE AS asn_share
FROM w
"""


def sampled_volume_estimate(flows: DataFrame, default_rate: int = 1000) -> DataFrame:
    """Per UTC hour: sampled bytes and packets scaled by each flow's sampling rate
    (``default_rate`` when unknown), as exact 38-digit decimals."""
    known = F.col("SamplingRate") > 0
    rate = F.when(known, F.col("SamplingRate")).otherwise(F.lit(default_rate)).cast("decimal(38,0)")
    return (flows.groupBy(utc_hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.sum(F.col("Bytes").cast("decimal(38,0)") * rate).cast("decimal(38,0)").alias("est_bytes"),
                 F.sum(F.col("Packets").cast("decimal(38,0)") * rate).cast("decimal(38,0)").alias("est_packets"),
                 F.count_if(~F.coalesce(known, F.lit(False))).alias("unknown_rate_flows")))


SAMPLED_VOLUME_ESTIMATE_SQL = """
SELECT date_trunc('hour', timezone('UTC', TimeReceived)) AS hour, count(*)::BIGINT AS flows,
       sum(Bytes::HUGEINT * CASE WHEN SamplingRate > 0 THEN SamplingRate ELSE 1000 END)::DECIMAL(38,0) AS est_bytes,
       sum(Packets::HUGEINT * CASE WHEN SamplingRate > 0 THEN SamplingRate ELSE 1000 END)::DECIMAL(38,0) AS est_packets,
       count_if(NOT coalesce(SamplingRate > 0, false))::BIGINT AS unknown_rate_flows
FROM flow_records GROUP BY 1
"""


def export_records(flows: DataFrame, fields: Sequence[str] = EXPORT_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """One JSON object per flow (``value``), after the columns ``keep``; TimeReceived as ISO-8601 UTC text with
    microseconds, Proto exported as Protocol; null columns are left out."""
    cols = []
    for f in fields:
        if f == "TimeReceived":
            cols.append(F.concat(utc_text("TimeReceived", microseconds=True), F.lit("Z")).alias(f))
        elif f == "Protocol":
            cols.append(F.col("Proto").alias("Protocol"))
        else:
            cols.append(F.col(f))
    return flows.select(*keep, F.to_json(F.struct(*cols)).alias("value"))


def exporter_silence_alerts(flows: DataFrame, as_of=None, minutes: float = 5) -> DataFrame:
    """Exporters whose last flow is more than ``minutes`` old, with a message to send."""
    silent = exporter_freshness(flows, as_of).where(F.col("silent_minutes") > minutes)
    name = F.when(F.col("ExporterName") == "", "(no name)").otherwise(F.col("ExporterName"))
    message = F.format_string("Exporter %s has sent no flows for %.1f minutes", name, "silent_minutes")
    return silent.select("ExporterName", "last_seen", "silent_minutes", message.alias("message"))


def write_json_export(records: DataFrame, path: str, compression: str = "gzip", files: int | None = None) -> None:
    """Write export records as compressed JSON-lines text (one file per partition)."""
    out = records if files is None else records.repartition(files)
    out.write.mode("overwrite").option("compression", compression).text(path)


def _with_files(table: DataFrame) -> DataFrame:
    return table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
                        F.col("_metadata.file_modification_time").alias("_mtime"))


def table_size(table: DataFrame) -> DataFrame:
    """Rows, total bytes of the data files and newest file modification time.

    Per-file partial counts are aggregated first, so only one row per file reaches
    the final aggregate.
    """
    files = _with_files(table).groupBy("_file").agg(F.count(F.lit(1)).alias("n"), F.max("_size").alias("size"),
                                                    F.max("_mtime").alias("mtime"))
    return files.agg(F.sum("n").cast("long").alias("rows"), F.sum("size").cast("long").alias("bytes"),
                     F.max("mtime").alias("last_modified"))


def partition_stats(table: DataFrame) -> DataFrame:
    """Rows and stored bytes per UTC date, newest first.  Bytes are the sizes of the
    files holding that date (a date-partitioned table has its own files per date)."""
    t = _with_files(table)
    day = F.col("flow_date") if "flow_date" in table.columns else utc_date("TimeReceived")
    per_file = t.groupBy(day.alias("flow_date"), "_file").agg(F.count(F.lit(1)).alias("n"), F.max("_size").alias("size"))
    return (per_file.groupBy("flow_date").agg(F.sum("n").cast("long").alias("rows"),
                                              F.sum("size").cast("long").alias("bytes"))
            .orderBy(F.col("flow_date").desc()))


def retention_report(flows: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per UTC date: rows before and rows kept (TimeReceived >= as_of - days)."""
    moment = as_instant(as_of)
    from datetime import timedelta
    cutoff = F.current_timestamp() - F.expr(f"INTERVAL {days} DAYS") if moment is None else instant_lit(
        moment - timedelta(days=days))
    day = F.col("flow_date") if "flow_date" in flows.columns else utc_date("TimeReceived")
    return flows.groupBy(day.alias("flow_date")).agg(F.count(F.lit(1)).alias("rows_before"),
                                                     F.count_if(F.col("TimeReceived") >= cutoff).alias("rows_after"))


APPLY_RETENTION_SQL = f"""
SELECT timezone('UTC', TimeReceived)::DATE AS flow_date, count(*)::BIGINT AS rows_before,
       count_if(TimeReceived >= {AS_OF_SQL} - INTERVAL 7 DAY)::BIGINT AS rows_after
FROM flow_records GROUP BY 1
"""


def store_flows(flows: DataFrame, path: str, mode: str = "append") -> None:
    """Write flows as the stored table: partitioned by UTC date, sorted by time within files
    so the Parquet min/max statistics prune look-back windows.  Ranges of time are dealt
    to the tasks, so several of them write a large day."""
    out = flows if "flow_date" in flows.columns else flows.withColumn("flow_date", utc_date("TimeReceived"))
    tasks = int(flows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(tasks, "flow_date", "TimeReceived").sortWithinPartitions("flow_date", "TimeReceived")
     .write.mode(mode).partitionBy("flow_date").parquet(path))


def apply_retention(spark, table_path: str, output_path: str, as_of=None, days: int = 7) -> DataFrame:
    """Write the retained version of a flow table: rows with ``TimeReceived >= as_of - days``.

    The kept rows go to ``output_path`` (a new folder), partitioned by UTC date, so a
    date whose rows all expired has no partition at all; the table at ``table_path``
    is only read, and readers move to the new version once it is complete.  Returns
    the per-date report (rows before and after), computed from the same read.
    """
    moment = as_instant(as_of)
    from datetime import timedelta
    cutoff = instant_lit(moment - timedelta(days=days)) if moment else F.current_timestamp() - F.expr(
        f"INTERVAL {days} DAYS")
    table = spark.read.parquet(table_path)
    store_flows(table.filter(F.col("TimeReceived") >= cutoff), output_path, mode="errorifexists")
    return retention_report(table, as_of, days).orderBy("flow_date")


# Rollups ------------------------------------------------------------------------

ROLLUP_KEYS = ("ExporterName", "SrcAS", "DstAS", "Proto", "SrcCountry", "DstCountry")


def hourly_rollup(flows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Hourly aggregate: exact flows, bytes, packets; HLL sketches of source and
    destination addresses (mergeable into coarser grains) and their estimates."""
    keyed = flows.select(utc_hour().alias("hour"), "ExporterName", "SrcAS", "DstAS", "Proto",
                         F.coalesce("SrcCountry", F.lit("")).alias("SrcCountry"),
                         F.coalesce("DstCountry", F.lit("")).alias("DstCountry"), "Bytes", "Packets", "SrcAddr",
                         "DstAddr")
    agg = keyed.groupBy("hour", *ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"), F.sum("Packets").alias("packets"),
        F.hll_sketch_agg("SrcAddr", lg_k).alias("src_sketch"), F.hll_sketch_agg("DstAddr", lg_k).alias("dst_sketch"))
    return (agg.withColumn("src_ips", F.hll_sketch_estimate("src_sketch"))
            .withColumn("dst_ips", F.hll_sketch_estimate("dst_sketch"))
            .withColumn("flow_date", utc_date("hour")))


HOURLY_ROLLUP_COLUMNS = ["hour", *ROLLUP_KEYS, "flows", "bytes", "packets", "src_ips", "dst_ips"]


def write_rollup(rollup: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the rollup partitioned by UTC date, sketches included."""
    rollup.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("flow_date").parquet(path)


def daily_sources_from_rollup(rollup: DataFrame) -> DataFrame:
    """Per (UTC day, source AS): flows, bytes and distinct sources, merging the hourly
    sketches (an address seen in several hours counts once)."""
    day = F.col("flow_date") if "flow_date" in rollup.columns else utc_date("hour")
    agg = rollup.groupBy(day.alias("day"), "SrcAS").agg(
        F.sum("flows").cast("long").alias("flows"), F.sum("bytes").cast("long").alias("bytes"),
        F.hll_union_agg("src_sketch", True).alias("_u"))
    return agg.select("day", "SrcAS", "flows", "bytes", F.hll_sketch_estimate("_u").alias("src_ips"))
