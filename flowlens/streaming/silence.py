"""Alerts for exporters that fall silent while the stream runs.

What is kept per exporter are the spans in which its flows followed each other closely,
one more for every silence.  Late rows join or extend spans wherever they belong, so
they withdraw or correct a silence however late they come, and neither repeated rows nor
the order of arrival matter.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.time import floor_seconds, minutes_between
from flowlens.sources.tables import read_flow_stream
from flowlens.streaming.runner import StreamRun, write_batch
from flowlens.streaming.stored_totals import StoredTotals

ALERTS = "ExporterName string, silent_since timestamp, raised_at timestamp"


def joined_spans(spans: DataFrame, minutes: int) -> DataFrame:
    """The spans (ExporterName, first, last), joined where at most ``minutes`` lie between them."""
    in_order = Window.partitionBy("ExporterName").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(minutes_between(reached, "first") > minutes, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(in_order))
    return numbered.groupBy("ExporterName", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def activity_spans(flows: DataFrame, minutes: int) -> DataFrame:
    """Spans of each exporter's flows.  Flows are first combined within fixed stretches of
    that length, which no silence fits into, so a busy exporter leaves few rows to order."""
    stretches = flows.groupBy("ExporterName", floor_seconds("TimeReceived", minutes * 60).alias("stretch")).agg(
        F.min("TimeReceived").alias("first"), F.max("TimeReceived").alias("last"))
    return joined_spans(stretches.drop("stretch"), minutes)


def silences(spans: DataFrame, minutes: int) -> DataFrame:
    """Each silence of more than ``minutes``; resumed is null while it lasts."""
    spans = joined_spans(spans, minutes)
    latest: Column = spans.agg(F.max("last").alias("latest")).scalar()
    resumed = F.lead("first").over(Window.partitionBy("ExporterName").orderBy("first"))
    return (spans.select("ExporterName", F.col("last").alias("silent_since"), resumed.alias("resumed"))
            .withColumn("silent_minutes", minutes_between("silent_since", F.coalesce("resumed", latest)))
            .where(F.col("silent_minutes") > minutes))


def run_exporter_silence(spark: SparkSession, tables_dir: str, minutes: int = 5, run: StreamRun | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Follow the flow stream and return all silences up to its latest row.

    After every micro-batch, exporters whose silence has passed the limit get a row in
    the run's table ``alerts``, whether or not they ever send again.  An alert is raised
    once, also over restarts.
    """
    run = run or StreamRun(spark, "exporter_silence")
    store = StoredTotals(run, "spans", partial(joined_spans, minutes=minutes))
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(f"{run.base}/alerts/batch_id=-1")

    def alert(batch_id: int) -> None:
        raised = spark.read.schema(f"{ALERTS}, batch_id long").parquet(f"{run.base}/alerts").where(F.col("batch_id") < batch_id)
        lasting = silences(store.read(), minutes).where("resumed IS NULL").select(
            "ExporterName", "silent_since", F.current_timestamp().alias("raised_at"))
        known = raised.select(F.col("ExporterName").alias("name"), F.col("silent_since").alias("since"))
        new = lasting.join(known, F.col("ExporterName").eqNullSafe(F.col("name")) & (F.col("silent_since") == F.col("since")), "left_anti")
        write_batch(new, f"{run.base}/alerts", batch_id)

    store.add_from(read_flow_stream(spark, tables_dir, max_files), partial(activity_spans, minutes=minutes), then=alert)
    store.compact(F.lit(True))
    return silences(store.read(), minutes)


STREAM_EXPORTER_SILENCE_SQL = """
WITH times AS (SELECT DISTINCT ExporterName, TimeReceived FROM flow_records),
steps AS (SELECT ExporterName, TimeReceived AS since, lead(TimeReceived) OVER (PARTITION BY ExporterName ORDER BY TimeReceived) AS resumed,
                 max(TimeReceived) OVER () AS latest FROM times)
SELECT ExporterName, timezone('UTC', since) AS silent_since, timezone('UTC', resumed) AS resumed,
       (epoch_us(coalesce(resumed, latest)) - epoch_us(since)) / 60000000.0 AS silent_minutes
FROM steps WHERE epoch_us(coalesce(resumed, latest)) - epoch_us(since) > 300000000
"""
