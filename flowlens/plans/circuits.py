"""Traffic of circuits under the descriptions that their interfaces had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.time import in_window
from flowlens.plans.sqlparts import window_cte


def description_history(interfaces: DataFrame) -> DataFrame:
    """One row (exporter_name, if_name, history) per interface: when its description
    changed and to what, oldest first.  Polls that found no change leave no trace, so a
    history stays short however often an interface is polled.  Of descriptions polled at
    the same instant the smallest counts; none counts as ''."""
    keys = ["exporter_name", "if_name"]
    polls = interfaces.groupBy(*keys, "polled_at").agg(F.coalesce(F.min("if_description"), F.lit("")).alias("text"))
    before = F.lag("text").over(Window.partitionBy(*keys).orderBy("polled_at"))
    changes = polls.withColumn("before", before).where("before IS NULL OR before <> text")
    return changes.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("polled_at", "text"))).alias("history"))


def circuit_traffic(flows: DataFrame, interfaces: DataFrame, as_of=None, days: int = 7, default_rate: int = 1000) -> DataFrame:
    """Estimated bytes in and out of each interface, by the description valid when each
    flow passed.

    Flows from before the first poll count for the description it found.  The history of
    an interface comes with an equality join; the valid entry is then picked from it.
    """
    rate = F.when(F.col("SamplingRate") > 0, F.col("SamplingRate")).otherwise(default_rate)
    sides = F.array(*(F.struct(F.col(name).alias("if_name"), F.lit(side).alias("side")) for name, side in (("InIfName", "in"), ("OutIfName", "out"))))
    passed = (in_window(flows, as_of, days=days).where("ExporterName <> ''")
              .select("ExporterName", "TimeReceived", (F.col("Bytes").cast("decimal(19,0)") * rate.cast("decimal(19,0)")).alias("volume"),
                      F.inline(sides)).where("if_name <> ''"))
    history = description_history(interfaces).withColumnsRenamed({"exporter_name": "_exporter", "if_name": "_name"})
    known = passed.join(history, (F.col("ExporterName") == F.col("_exporter")) & (F.col("if_name") == F.col("_name")), "left")
    valid = F.filter("history", lambda change: change["polled_at"] <= F.col("TimeReceived"))
    circuit = F.coalesce(F.try_element_at(valid, F.lit(-1))["text"], F.try_element_at("history", F.lit(1))["text"], F.lit(""))

    def total(side: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("volume"))), F.lit(0)).cast("decimal(38,0)").alias(f"{side}_bytes")

    return known.groupBy("ExporterName", "if_name", circuit.alias("circuit")).agg(
        total("in"), total("out"), F.min("TimeReceived").alias("first_flow"), F.max("TimeReceived").alias("last_flow"))


CIRCUIT_TRAFFIC_SQL = f"""
WITH {window_cte('7 DAY')},
sides AS (SELECT ExporterName, TimeReceived, InIfName AS if_name, Bytes::HUGEINT * CASE WHEN SamplingRate > 0 THEN SamplingRate ELSE 1000 END AS i, 0 AS o FROM w
          UNION ALL
          SELECT ExporterName, TimeReceived, OutIfName, 0, Bytes::HUGEINT * CASE WHEN SamplingRate > 0 THEN SamplingRate ELSE 1000 END FROM w),
polls AS (SELECT exporter_name, if_name, polled_at, coalesce(min(if_description), '') AS text FROM interfaces GROUP BY ALL),
earliest AS (SELECT exporter_name, if_name, arg_min(text, polled_at) AS text FROM polls GROUP BY ALL)
SELECT s.ExporterName, s.if_name, coalesce(p.text, e.text, '') AS circuit, sum(i)::DECIMAL(38, 0) AS in_bytes, sum(o)::DECIMAL(38, 0) AS out_bytes,
       timezone('UTC', min(TimeReceived)) AS first_flow, timezone('UTC', max(TimeReceived)) AS last_flow
FROM (SELECT * FROM sides WHERE ExporterName <> '' AND if_name <> '') s
ASOF LEFT JOIN polls p ON p.exporter_name = s.ExporterName AND p.if_name = s.if_name AND p.polled_at <= s.TimeReceived
LEFT JOIN earliest e ON e.exporter_name = s.ExporterName AND e.if_name = s.if_name
GROUP BY ALL
"""
