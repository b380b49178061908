"""Finds the minutes in which an exporter's flows are missing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.time import as_instant, instant_lit, utc_date, utc_minute
from flowlens.plans.sqlparts import AS_OF_SQL

MINUTE = 60


def flow_gap_report(flows: DataFrame, as_of, days: int = 7, min_days: int = 3) -> DataFrame:
    """Silent minutes of exporters that send at that time on at least ``min_days`` other
    UTC dates of the period [as_of - days, as_of).

    active_days and expected_flows describe that minute on those dates; gap_start is the
    first minute of the silence that the minute belongs to.  The time before an
    exporter's first row doesn't count.  All work after the first aggregation is on one
    row per exporter and minute.
    """
    end = as_instant(as_of)
    start = end - timedelta(days=days)
    first = flows.groupBy("ExporterName").agg(F.min("TimeReceived").alias("first"))
    rows = flows.where((F.col("TimeReceived") >= instant_lit(start)) & (F.col("TimeReceived") < instant_lit(end)))
    if "flow_date" in flows.columns:
        rows = rows.where(F.col("flow_date").between(F.lit(start.date()), F.lit(end.date())))
    minute = F.unix_seconds(utc_minute())
    active = rows.groupBy("ExporterName", minute.alias("at")).agg(F.count("*").alias("flows"))

    time_of_day = F.pmod("at", F.lit(86_400))
    usual = (active.groupBy(F.col("ExporterName").alias("name"), time_of_day.alias("time"))
             .agg(F.count("*").alias("active_days"), F.avg("flows").alias("expected_flows")).where(F.col("active_days") >= min_days))
    # An exporter known from before the period is silent from its beginning on.
    opening = (first.where(F.col("first") < instant_lit(start))
               .select("ExporterName", F.lit(int(start.timestamp()) - MINUTE).cast("long").alias("at")))
    next_active = F.lead("at", 1, int(end.timestamp())).over(Window.partitionBy("ExporterName").orderBy("at"))
    silent = (active.select("ExporterName", "at").union(opening).withColumn("until", next_active)
              .where(F.col("until") > F.col("at") + MINUTE)
              .select("ExporterName", (F.col("at") + MINUTE).alias("gap_start"),
                      F.explode(F.sequence(F.col("at") + MINUTE, F.col("until") - MINUTE, F.lit(MINUTE).cast("long"))).alias("at")))
    return (silent.join(usual, F.col("ExporterName").eqNullSafe(F.col("name")) & (time_of_day == F.col("time")))
            .select("ExporterName", F.timestamp_seconds("at").alias("minute"), "active_days", "expected_flows",
                    F.timestamp_seconds("gap_start").alias("gap_start")))


FLOW_GAP_REPORT_SQL = f"""
WITH seen AS (SELECT ExporterName, min(TimeReceived) AS first FROM flow_records GROUP BY 1),
active AS (SELECT ExporterName, date_trunc('minute', timezone('UTC', TimeReceived)) AS minute, count(*) AS flows FROM flow_records
           WHERE TimeReceived >= {AS_OF_SQL} - INTERVAL 7 DAY AND TimeReceived < {AS_OF_SQL} GROUP BY ALL),
usual AS (SELECT ExporterName, minute::TIME AS time, count(*) AS active_days, avg(flows) AS expected_flows FROM active
          GROUP BY ALL HAVING count(*) >= 3),
grid AS (SELECT ExporterName, unnest(range(timezone('UTC', {AS_OF_SQL}) - INTERVAL 7 DAY, timezone('UTC', {AS_OF_SQL}), INTERVAL 1 MINUTE)) AS minute,
                timezone('UTC', first) AS first FROM seen),
marked AS (SELECT g.ExporterName, g.minute, a.minute IS NOT NULL AS sent FROM grid g
           LEFT JOIN active a ON a.ExporterName IS NOT DISTINCT FROM g.ExporterName AND a.minute = g.minute
           WHERE g.minute >= date_trunc('minute', g.first)),
runs AS (SELECT *, count_if(sent) OVER (PARTITION BY ExporterName ORDER BY minute) AS run FROM marked),
silent AS (SELECT *, min(minute) OVER (PARTITION BY ExporterName, run) AS gap_start FROM runs WHERE NOT sent)
SELECT s.ExporterName, s.minute, u.active_days::BIGINT AS active_days, u.expected_flows, s.gap_start
FROM silent s JOIN usual u ON u.ExporterName IS NOT DISTINCT FROM s.ExporterName AND u.time = s.minute::TIME
"""
