"""Continuous export: raw flows from the topic, enriched and published as JSON records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans import ingest as plans
from flowlens.plans.operations import export_records
from flowlens.sources.tables import load_table, read_message_stream
from flowlens.streaming.ingest import enrich, replay_dedup
from flowlens.streaming.runner import StreamRun, batch_sink, table_sink


def kafka_publisher(servers: str, topic: str, compression: str = "gzip") -> Callable[[DataFrame, int], None]:
    """Publishes batches of records to a Kafka topic, keyed by msg_id.  Needs the Kafka
    connector on the classpath."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.selectExpr("CAST(msg_id AS STRING) AS key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("kafka.compression.type", compression)
         .option("topic", topic).save())

    return publish


def run_export(spark: SparkSession, tables_dir: str, run: StreamRun | None = None, messages: DataFrame | None = None,
               publish: Callable[[DataFrame, int], None] | None = None, max_files: int | None = None) -> StreamRun:
    """Export every accepted message once replays are removed, as (msg_id, value).

    Records go to the run's compressed table ``records`` or, batch by batch, to
    ``publish``.  After a restart no record is missing; a publisher may then see a
    record again, with the same msg_id and value.
    """
    run = run or StreamRun(spark, "stream_export_flows")
    lookup = plans.geo_lookup(load_table(spark, tables_dir, "geo_prefixes"))
    interfaces = load_table(spark, tables_dir, "interfaces")

    def start(r: StreamRun):
        topic = read_message_stream(spark, tables_dir, max_files) if messages is None else messages
        kept = replay_dedup(r.source(topic, "published"))
        records = export_records(enrich(plans.decode(plans.with_verdict(kept)), lookup, interfaces), keep=("msg_id",))
        return table_sink(records, r, "records") if publish is None else batch_sink(records, r, publish)

    run.run(start)
    return run
