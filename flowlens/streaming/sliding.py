"""Alerts on long windows that slide in short steps over the flow stream.

Every flow lies in many such windows.  Each micro-batch therefore stores totals by step
and key alone, about one row per flow at most.  Windows are put together from them once
they are final, and only for keys with enough flows nearby to reach the alert.

A window is final when the newest flow is ``LATENESS`` past its end; flows that come
later no longer change it.  A repeated micro-batch replaces what it wrote, so a restart
neither loses nor repeats alerts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.streaming.runner import StreamRun, batch_sink, write_batch

#: Seconds that flows may be late.
LATENESS = 6 * 3600
#: HLL sketch size (2^14 registers, ~0.8 % error; exact-ish list mode for small groups).
SKETCH_LG_K = 14


@dataclass(frozen=True)
class SlidingAlert:
    """Windows of ``length`` seconds, one every ``step`` seconds, whose totals by ``keys``
    satisfy ``alarming``.

    The totals are flows, the sums of the columns ``summed`` (name: column) and distinct,
    an estimate of the distinct values of ``counted``.  ``least`` is a number of flows that
    every alarming window exceeds.
    """

    length: int
    step: int
    keys: Sequence[str]
    counted: str
    alarming: Column
    least: int
    summed: dict[str, str]

    def step_totals(self, flows: DataFrame) -> DataFrame:
        """Totals by step and key, from which those of any window follow."""
        seconds = F.unix_seconds("TimeReceived")
        return (flows.where(F.col("TimeReceived").isNotNull())
                .groupBy((seconds - F.pmod(seconds, F.lit(self.step))).alias("start"), *self.keys)
                .agg(F.hll_sketch_agg(self.counted, SKETCH_LG_K).alias("sketch"), F.count(F.lit(1)).alias("flows"),
                     *(F.sum(column).alias(name) for name, column in self.summed.items())))

    def alerts(self, totals: DataFrame, after: int | None = None, upto: int | None = None) -> DataFrame:
        """The alarming windows that end later than ``after`` and not later than ``upto``."""
        if after is not None:
            totals = totals.where(F.col("start") > after - self.length)
        if upto is not None:
            totals = totals.where(F.col("start") < upto)
        reach = self.length - self.step
        near = F.sum("flows").over(Window.partitionBy(*self.keys).orderBy("start").rangeBetween(-reach, reach))
        starts = F.sequence(F.col("start") - reach, F.col("start"), F.lit(self.step).cast("long"))
        windows = (totals.withColumn("near", near).where(F.col("near") > self.least).withColumn("start", F.explode(starts))
                   .groupBy("start", *self.keys)
                   .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct"),
                        *(F.sum(name).alias(name) for name in ("flows", *self.summed))))
        end = F.col("start") + self.length
        if after is not None:
            windows = windows.where(end > after)
        if upto is not None:
            windows = windows.where(end <= upto)
        return windows.where(self.alarming).withColumn("window_start", F.timestamp_seconds("start")).drop("start")


def run_sliding_alert(run: StreamRun, flows: DataFrame, alert: SlidingAlert) -> DataFrame:
    """Follow a stream of flows; returns the alerts written, and for a bounded run also
    those of windows that aren't final yet."""
    spark = run.spark

    def final(before: int | None = None) -> int | None:
        """End of the last final window, as of all micro-batches or those before one."""
        newest = run.result("newest").where(F.lit(True) if before is None else F.col("batch_id") < before)
        start = newest.agg(F.max("start")).first()[0]
        return None if start is None else start - LATENESS

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(alert.step_totals(batch), f"{run.base}/totals", batch_id)
        totals = run.result("totals").where(F.col("batch_id") <= batch_id)
        write_batch(totals.where(F.col("batch_id") == batch_id).agg(F.max("start").alias("start")), f"{run.base}/newest", batch_id)
        write_batch(alert.alerts(totals.drop("batch_id"), final(batch_id), final(batch_id + 1)), run.output, batch_id)

    none = alert.step_totals(spark.createDataFrame([], flows.schema))
    run.run(lambda r: batch_sink(flows, r, handle, tables={"totals": none, "newest": none.select("start"), "output": alert.alerts(none)}),
            drain=False)
    written = run.result().drop("batch_id")
    if "processingTime" in run.trigger:
        return written
    return written.unionByName(alert.alerts(run.result("totals").drop("batch_id"), final()))
