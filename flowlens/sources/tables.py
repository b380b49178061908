"""Readers for the stored tables and their streams.

A table ``name`` lives at ``{tables_dir}/{name}.parquet``: either one Parquet file
or a folder (possibly partitioned by ``flow_date``).  Schemas are always explicit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.schema import FLOW_MESSAGE_SCHEMA, FLOW_RECORD_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None and not _is_partitioned(table_path(tables_dir, name)):
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def load_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow fact table.  A date-partitioned folder keeps its ``flow_date`` column,
    which the time-window filter uses for partition pruning."""
    return load_table(spark, tables_dir, "flow_records")


def _is_partitioned(path: str) -> bool:
    local = path.removeprefix("file:")
    if not os.path.isdir(local):
        return False
    return any(entry.startswith("flow_date=") for entry in os.listdir(local))


def _stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None) -> DataFrame:
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stored = jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(conf).getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    # A single stored file: stream it through a glob rooted at its folder.
    return reader.option("basePath", tables_dir).parquet(path[:-1] + "*")


def read_flow_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Stored flows as a stream (file source, explicit schema)."""
    return _stream(spark, tables_dir, "flow_records", FLOW_RECORD_SCHEMA, max_files)


def read_message_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The raw flow topic as a stream (file copy of the topic, explicit schema)."""
    return _stream(spark, tables_dir, "flow_messages", FLOW_MESSAGE_SCHEMA, max_files)


def read_kafka_messages(spark: SparkSession, bootstrap: str, topic: str, **options) -> DataFrame:
    """The live flow topic from Kafka, shaped like ``flow_messages``.

    Needs the Kafka connector on the classpath; ``msg_id`` packs partition and offset.
    """
    from pyspark.sql import functions as F

    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("published"),
        F.col("value").cast("string").alias("value"),
    )
