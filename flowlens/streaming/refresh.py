"""Dashboard refresh cycle: recompute every page's analyses on a fixed interval.

The flow table is watched as a stream.  Each trigger (every ``interval`` when live,
or once per batch of new files in a bounded run) moves the page clock to the newest
flow time seen and recomputes every analysis of every page over the stored table at
that instant.  Each result is written to ``{output}/{page}/{analysis}/cycle={id}``
(idempotent per micro-batch, so a restart from the checkpoint repeats nothing) and
one summary row per analysis is appended to ``{output}/_cycles``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.sources.tables import load_flows, read_flow_stream
from flowlens.streaming.runner import StreamRun

# An analysis of a page: (stored flows, as_of) -> result.
Analysis = Callable[[DataFrame, object], DataFrame]

CYCLE_SCHEMA = T.StructType([
    T.StructField("cycle", T.LongType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("analysis", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])


#: Bytes of stored flows that one task reads at most.
READ_BYTES = 16 << 20


def small_reads(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads files in parts of ``READ_BYTES`` at most.

    Before a shuffle, a task keeps totals for all groups of the flows that it reads.
    Where few flows share a group, these take many times the room of the stored flows,
    so the part that a task reads bounds its memory.
    """
    session, size = spark.newSession(), "spark.sql.files.maxPartitionBytes"
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    given = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(size))
    session.conf.set(size, min(given, READ_BYTES))
    return session


def refresh_pages(spark: SparkSession, flows: DataFrame, pages: Mapping[str, Mapping[str, Analysis]], as_of,
                  output: str, cycle: int) -> list[tuple]:
    """Run every analysis of every page at ``as_of``; write each result and return
    the summary rows."""
    import time

    summary = []
    for page, analyses in pages.items():
        for name, analysis in analyses.items():
            start = time.time()
            path = f"{output}/{page}/{name}/cycle={cycle}"
            analysis(flows, as_of).write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
            summary.append((cycle, as_of, page, name, rows, round(time.time() - start, 3)))
    return summary


def _writer(spark: SparkSession, tables_dir: str, pages: Mapping[str, Mapping[str, Analysis]], run: StreamRun):
    cycles = f"{run.output}/_cycles"

    def handle(batch: DataFrame, batch_id: int) -> None:
        micros = batch.agg(F.unix_micros(F.max("TimeReceived"))).first()[0]
        if micros is None:
            return
        newest = datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)
        # Re-listed every cycle, so files stored since the last cycle are included.
        stored = load_flows(small_reads(spark), tables_dir)
        rows = refresh_pages(spark, stored, pages, newest, run.output, batch_id)
        spark.createDataFrame(rows, CYCLE_SCHEMA).write.mode("overwrite").parquet(f"{cycles}/batch={batch_id}")

    return (read_flow_stream(spark, tables_dir).select("TimeReceived").writeStream
            .option("checkpointLocation", run.checkpoint).foreachBatch(handle))


def start_refresh_cycle(spark: SparkSession, tables_dir: str, pages: Mapping[str, Mapping[str, Analysis]],
                        interval: str = "30 seconds", run: StreamRun | None = None):
    """Live refresh on a processing-time trigger; returns the running StreamingQuery."""
    run = run or StreamRun(spark, "page_refresh_cycle")
    return _writer(spark, tables_dir, pages, run).trigger(processingTime=interval).start()


def run_refresh_cycle(spark: SparkSession, tables_dir: str, pages: Mapping[str, Mapping[str, Analysis]],
                      run: StreamRun | None = None) -> DataFrame:
    """Refresh ``pages`` for the flows stored now and stop; returns the cycle summary."""
    run = run or StreamRun(spark, "page_refresh_cycle")
    _writer(spark, tables_dir, pages, run).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{run.output}/_cycles").drop("batch")
