"""Busiest sources per hour from sketches of fixed size.

The stream keeps one frequent-items sketch per minute, so its state doesn't grow with the
number of addresses.  The stored sketches merge into any longer period and name the few
candidates for its top; one filtered scan then takes exact totals of these alone, instead
of a shuffle of all addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.time import utc_hour
from flowlens.sources.tables import read_flow_stream
from flowlens.streaming.metrics import LATENESS, watermarked
from flowlens.streaming.runner import StreamRun, keep_marker, table_sink

#: Addresses that a sketch tracks.
TRACKED = 10_000
#: An address missing from a sketch has at most this many flows per flow and tracked address:
#: 3.5 is the sketch's error, which counts once for the estimate and once for leaving it out.
MISSED = 2 * 3.5


def minute_sketches(flows: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """(minute, flows, sketch) of the sources in a stream of flows; unknown sources don't count."""
    known = flows.filter(keep_marker(F.col("SrcAddr").isNotNull()))
    totals = known.groupBy(F.window("TimeReceived", "1 minute")).agg(
        F.count(F.lit(1)).alias("flows"), F.expr(f"approx_top_k_accumulate(SrcAddr, {int(tracked)})").alias("sketch"))
    return totals.select(F.col("window.start").alias("minute"), "flows", "sketch")


def hourly_candidates(sketches: DataFrame, k: int, tracked: int = TRACKED) -> DataFrame:
    """(hour, SrcAddr, missed): every source that may be among an hour's k busiest.

    ``missed`` is the most flows that a source can have which the sketches don't name.
    """
    hours = (sketches.groupBy(utc_hour("minute").alias("hour"))
             .agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"), F.sum("flows").alias("flows"))
             .select("hour", (F.col("flows") * MISSED / tracked).alias("missed"),
                     F.expr(f"approx_top_k_estimate(sketch, {int(tracked)})").alias("found")))
    least = F.coalesce(F.try_element_at("found", F.lit(k))["count"], F.lit(0)) - F.col("missed")
    return (hours.withColumn("least", least).select("hour", "missed", "least", F.inline("found"))
            .where("count >= least").select("hour", F.col("item").alias("SrcAddr"), "missed"))


def hourly_heavy_talkers(flows: DataFrame, sketches: DataFrame, k: int = 10, tracked: int = TRACKED) -> DataFrame:
    """The k sources with the most flows per UTC hour, ties to the smaller address.

    Flows and bytes are exact.  ``proven`` tells that no source which the sketches missed
    can belong at or above this rank; with traffic spread evenly over many more sources
    than are tracked, it is false or the hour has fewer rows.
    """
    totals = (flows.select(utc_hour().alias("hour"), "SrcAddr", "Bytes")
              .join(hourly_candidates(sketches, k, tracked), ["hour", "SrcAddr"])
              .groupBy("hour", "SrcAddr").agg(F.count(F.lit(1)).alias("flows"), F.sum("Bytes").alias("bytes"),
                                              F.first("missed").alias("missed")))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("flows"), "SrcAddr"))
    return (totals.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("hour", "rank", "SrcAddr", "flows", "bytes", (F.col("flows") > F.col("missed")).alias("proven")))


def run_heavy_talkers(spark: SparkSession, tables_dir: str, flows: DataFrame, k: int = 10, tracked: int = TRACKED,
                      run: StreamRun | None = None) -> DataFrame:
    """Sketch the flow stream to its end, then rank the busiest sources of ``flows`` per hour."""
    run = run or StreamRun(spark, "heavy_talkers")
    run.run(lambda r: table_sink(minute_sketches(watermarked(r.source(read_flow_stream(spark, tables_dir), "TimeReceived"), LATENESS),
                                                 tracked), r))
    return hourly_heavy_talkers(flows, run.result(), k, tracked)


HOURLY_HEAVY_TALKERS_SQL = """
WITH h AS (SELECT date_trunc('hour', timezone('UTC', TimeReceived)) AS hour, SrcAddr, count(*)::BIGINT AS flows, sum(Bytes)::BIGINT AS bytes
           FROM flow_records WHERE SrcAddr IS NOT NULL AND TimeReceived IS NOT NULL GROUP BY ALL),
r AS (SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY flows DESC, SrcAddr)::INTEGER AS rank, SrcAddr, flows, bytes FROM h)
SELECT *, true AS proven FROM r WHERE rank <= 10
"""
