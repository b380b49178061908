"""Dimension lookups: protocol, service and AS provider names.

The dimension tables are fixed-size lookups; the joins are written as plain
left joins so Spark's size-checked broadcast (autoBroadcastJoinThreshold and AQE)
broadcasts them while small and falls back to a shuffled join if one ever grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_asn_names(asn_names: DataFrame) -> DataFrame:
    """One provider per AS: the entry with the highest list_pos, outer spaces trimmed."""
    return (asn_names.groupBy("asn")
            .agg(F.max_by(F.trim(F.col("provider")), F.col("list_pos")).alias("provider_name")))


def with_provider(df: DataFrame, asn_col: str, asn_names: DataFrame, out: str = "provider") -> DataFrame:
    """Add the current provider name of ``asn_col``, else 'AS' followed by the number."""
    names = current_asn_names(asn_names).withColumnRenamed("asn", "_lk_asn")
    joined = df.join(names, df[asn_col] == names["_lk_asn"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("provider_name"),
                                              F.concat(F.lit("AS"), F.col(asn_col).cast("string"))))
            .drop("_lk_asn", "provider_name"))


def with_protocol_name(df: DataFrame, protocol_names: DataFrame, out: str = "protocol_name",
                       fallback_prefix: str = "Protocolo ") -> DataFrame:
    """Add the protocol name of ``Proto``, else ``fallback_prefix`` and the number."""
    names = protocol_names.select(F.col("proto").alias("_lk_proto"), F.col("name").alias("_lk_name"))
    joined = df.join(names, df["Proto"] == names["_lk_proto"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_lk_name"),
                                              F.concat(F.lit(fallback_prefix), F.col("Proto").cast("string"))))
            .drop("_lk_proto", "_lk_name"))


def with_service_name(df: DataFrame, service_ports: DataFrame, port_col: str = "DstPort",
                      out: str = "service_name", fallback: str | Column = "Unknown") -> DataFrame:
    """Add the service name of the port, else ``fallback``."""
    names = service_ports.select(F.col("port").alias("_lk_port"), F.col("name").alias("_lk_name"))
    joined = df.join(names, df[port_col] == names["_lk_port"], "left")
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return joined.withColumn(out, F.coalesce(F.col("_lk_name"), fb)).drop("_lk_port", "_lk_name")
