"""Upkeep of the stored hourly rollup as flows arrive.

Every micro-batch adds the aggregate of its own flows, with mergeable sketches of their
addresses, so stored hours stay right when the flows behind them are gone.  The parts
are merged about once a day, and expired hours leave the stored rollup then.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.time import as_instant, instant_lit, utc_date
from flowlens.plans.operations import HOURLY_ROLLUP_COLUMNS, ROLLUP_KEYS, hourly_rollup
from flowlens.sources.tables import read_flow_stream
from flowlens.streaming.runner import StreamRun
from flowlens.streaming.stored_totals import MOST_PARTS, StoredTotals

KEEP_DAYS = 90
#: Dimensions of the long-range report and the rollup's columns that hold them.
DIMENSIONS = {"exporter": "ExporterName", "src_as": "SrcAS", "dst_as": "DstAS", "protocol": "Proto", "src_country": "SrcCountry",
              "dst_country": "DstCountry"}


def _oldest(as_of, days: int) -> Column:
    """The first hour that is kept."""
    moment, age = as_instant(as_of), timedelta(days=days)
    return F.current_timestamp() - F.lit(age) if moment is None else instant_lit(moment - age)


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per hour and group, with merged sketches."""
    return parts.groupBy("hour", *ROLLUP_KEYS).agg(
        *(F.sum(c).alias(c) for c in ("flows", "bytes", "packets")),
        *(F.hll_union_agg(c).alias(c) for c in ("src_sketch", "dst_sketch")))


def current_totals(spark: SparkSession, tables_dir: str, as_of=None, days: int = KEEP_DAYS, run: StreamRun | None = None,
                   max_files: int | None = None, most_parts: int = MOST_PARTS) -> DataFrame:
    """Add the flows that are new since the last run and return all stored totals, with
    sketches, without hours that began more than ``days`` ago."""
    store = rollup_store(run or StreamRun(spark, "rollup_upkeep"))
    store.add_from(read_flow_stream(spark, tables_dir, max_files),
                   lambda flows: hourly_rollup(flows).drop("src_ips", "dst_ips", "flow_date"))
    oldest = _oldest(as_of, days)
    store.compact(F.col("hour") >= oldest, most_parts, overdue=F.col("hour") < oldest - F.expr("INTERVAL 1 DAY"))
    return store.read().where(F.col("hour") >= oldest)


def _with_estimates(merged: DataFrame) -> DataFrame:
    return merged.withColumns({"src_ips": F.hll_sketch_estimate("src_sketch"), "dst_ips": F.hll_sketch_estimate("dst_sketch")})


def run_rollup_upkeep(spark: SparkSession, tables_dir: str, as_of=None, days: int = KEEP_DAYS, run: StreamRun | None = None,
                      max_files: int | None = None, most_parts: int = MOST_PARTS) -> DataFrame:
    """The current rollup, once the flows that are new have been added."""
    merged = merge_parts(current_totals(spark, tables_dir, as_of, days, run, max_files, most_parts))
    return _with_estimates(merged).select(*HOURLY_ROLLUP_COLUMNS)


def long_range_report(totals: DataFrame, as_of) -> DataFrame:
    """Flows, volume and distinct addresses before ``as_of`` (a whole hour) per day and
    value of each dimension, a null country being ''.

    Stored totals hold every flow once, whether it is still in the flow table or not.
    """
    moment = as_instant(as_of)
    end = F.date_trunc("hour", F.current_timestamp()) if moment is None else instant_lit(moment)
    values = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("value"))
                       for name, column in DIMENSIONS.items()))
    rows = totals.where(F.col("hour") < end).withColumn("v", F.explode(values))
    merged = rows.groupBy(utc_date("hour").alias("day"), "v.dimension", "v.value").agg(
        *(F.sum(c).alias(c) for c in ("flows", "bytes", "packets")),
        *(F.hll_union_agg(c).alias(c) for c in ("src_sketch", "dst_sketch")))
    return _with_estimates(merged).drop("src_sketch", "dst_sketch")


def rollup_store(run: StreamRun) -> StoredTotals:
    return StoredTotals(run, "rollup", merge_parts)
