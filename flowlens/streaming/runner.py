"""Running streaming jobs, live or to the end of a stored table.

The same job runs in two ways:

* live, with an interval: the query keeps running and its output grows;
* bounded: the query takes all rows that are there and stops.  Windows and sessions
  that are still open then are closed on a copy of the checkpoint, which gets an
  end-of-input marker.  The job's own checkpoint never sees the marker, so a later run
  goes on with new rows as if it had never stopped.

Every micro-batch writes its own folder and a repeated batch replaces it, so a restart
after a failure neither loses nor repeats rows.  All folders lie below the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import run_dir

END_OF_INPUT = datetime(9999, 1, 1, tzinfo=timezone.utc)


def before_end(time_col: str) -> Column:
    """Keeps real rows and drops the end-of-input marker.  It references the event-time
    column, so the optimizer keeps it above the watermark operator."""
    return F.col(time_col) < F.lit(END_OF_INPUT)


def keep_marker(cond: Column, time_col: str = "TimeReceived") -> Column:
    """``cond`` as a filter that lets the end-of-input marker through.

    A filter on other columns would be pushed below the watermark operator and drop
    the marker before the watermark sees it; tying the predicate to the event-time
    column keeps it above.  Real rows are filtered by ``cond`` alone.
    """
    return F.when(before_end(time_col), cond).otherwise(F.lit(True))


def _copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder within any file system that Spark can reach."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(path) for path in (source, target)]
    systems = [path.getFileSystem(conf) for path in paths]
    jvm.org.apache.hadoop.fs.FileUtil.copy(systems[0], paths[0], systems[1], paths[1], False, conf)


class StreamRun:
    """Folders and runs of one streaming job.

    ``base`` resumes the job that wrote there.  ``every``, such as '60 seconds', makes
    the job live; ``query`` is then the running query.
    """

    def __init__(self, spark: SparkSession, name: str, base: str | None = None, every: str | None = None,
                 earlier: StreamRun | None = None):
        self.spark = spark
        self.base = base or run_dir(spark, name)
        self.trigger = {"processingTime": every} if every else {"availableNow": True}
        self.earlier = earlier
        self.closing: StreamRun | None = None
        self.query = None
        self.control = earlier.control if earlier else f"{self.base}/control"
        self.checkpoint = f"{self.base}/checkpoint"
        self.output = f"{self.base}/output"

    def run(self, start: Callable[[StreamRun], object], drain: bool = True) -> None:
        """Start the query (a function of a run returning a StreamingQuery).  A bounded
        run waits for it and then closes its open windows, if ``drain`` is set."""
        self.query = start(self)
        if "processingTime" in self.trigger:
            return
        self.query.awaitTermination()
        if drain:
            closing = StreamRun(self.spark, "", base=f"{self.base}/closing/{uuid.uuid4().hex}", earlier=self)
            _copy_folder(self.spark, self.checkpoint, closing.checkpoint)
            start(closing).awaitTermination()
            self.closing = closing

    def source(self, stream: DataFrame, time_col: str) -> DataFrame:
        """``stream`` with the end-of-input marker, which only a run that closes windows reads."""
        schema = T.StructType([T.StructField(time_col, T.TimestampType())])
        self.spark.createDataFrame([(END_OF_INPUT,)], schema).coalesce(1).write.mode("ignore").parquet(self.control)
        reader = self.spark.readStream.schema(schema)
        if self.earlier is None:
            reader = reader.option("pathGlobFilter", "no-marker")
        return stream.unionByName(reader.parquet(self.control), allowMissingColumns=True)

    def result(self, name: str = "output") -> DataFrame:
        """What the job has written to its table ``name``, with the windows that were
        still open at the end of a bounded run."""
        parts = [run for run in (self.earlier, self, self.closing) if run is not None]
        tables = [self.spark.read.parquet(f"{run.base}/{name}") for run in parts]
        whole = tables[0]
        for table in tables[1:]:
            whole = whole.unionByName(table)
        return whole


def table_sink(df: DataFrame, run: StreamRun, name: str = "output", checkpoint: str | None = None):
    """Append each micro-batch to the run's table ``name``."""
    folder = f"{run.base}/{name}"
    return batch_sink(df, run, lambda batch, batch_id: write_batch(batch, folder, batch_id), checkpoint=checkpoint, tables={name: df})


def batch_sink(df: DataFrame, run: StreamRun, handle: Callable[[DataFrame, int], None], mode: str = "append",
               checkpoint: str | None = None, tables: dict[str, DataFrame] | None = None):
    """foreachBatch sink; ``handle(batch_df, batch_id)`` must be idempotent per batch id.
    ``tables`` names the tables it writes, which exist from the start, empty, with the
    columns given."""
    for name, columns in (tables or {}).items():
        run.spark.createDataFrame([], columns.schema).write.mode("ignore").parquet(f"{run.base}/{name}/batch_id=-1")
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint or run.checkpoint)
            .foreachBatch(handle).trigger(**run.trigger).start())


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
