"""Source addresses that are new, returning or gone, day by day.

The job keeps which addresses were seen on which day.  That is all that any later range
of days needs, so the flows themselves may be gone by then.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.time import utc_date
from flowlens.sources.tables import load_flows, read_flow_stream
from flowlens.streaming.runner import StreamRun
from flowlens.streaming.stored_totals import MOST_PARTS, StoredTotals


def address_days(flows: DataFrame) -> DataFrame:
    """The days on which each source address was seen, by incoming boundary."""
    return flows.select(utc_date("TimeReceived").alias("day"), "InIfBoundary", "SrcAddr").distinct()


def address_churn(seen: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Addresses per day of the range and boundary: active that day, new (on no earlier
    day of the range), returning, and gone (seen only the day before).

    An address meets only its own days, so no task holds the addresses of a day.
    """
    in_order = Window.partitionBy("InIfBoundary", "SrcAddr").orderBy("day")
    rows = seen.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).select("day", "InIfBoundary", "SrcAddr").distinct()
    rows = rows.withColumns({"before": F.lag("day").over(in_order), "after": F.lead("day").over(in_order)})
    known, next_day = F.col("SrcAddr").isNotNull(), F.date_add("day", 1)
    days = rows.groupBy("day", "InIfBoundary").agg(
        F.count_if(known).alias("active"), F.count_if(known & F.col("before").isNull()).alias("new"),
        F.count_if(known & ~F.col("after").eqNullSafe(next_day)).alias("leaving"))
    none = F.lit(0).cast("long")
    left = days.where(F.col("day") < F.lit(last_day)).select(
        next_day.alias("day"), "InIfBoundary", none.alias("active"), none.alias("new"), F.col("leaving").alias("gone"))
    return (days.select("day", "InIfBoundary", "active", "new", none.alias("gone")).unionByName(left)
            .groupBy("day", "InIfBoundary").agg(*(F.sum(c).alias(c) for c in ("active", "new", "gone")))
            .select("day", "InIfBoundary", "active", "new", (F.col("active") - F.col("new")).alias("returning"), "gone"))


def run_address_churn(spark: SparkSession, tables_dir: str, first_day: date | None = None, last_day: date | None = None,
                      run: StreamRun | None = None, most_parts: int = MOST_PARTS) -> DataFrame:
    """Add the days of new flows to the store and report a range of days, by default all
    that the flow table covers now."""
    store = StoredTotals(run or StreamRun(spark, "address_churn"), "address_days", lambda rows: rows.distinct())
    store.add_from(read_flow_stream(spark, tables_dir), address_days)
    store.compact(F.lit(True), most_parts)
    if first_day is None or last_day is None:
        day = utc_date("TimeReceived")
        stored = load_flows(spark, tables_dir).agg(F.min(day), F.max(day)).first()
        first_day, last_day = first_day or stored[0], last_day or stored[1]
    return address_churn(store.read(), first_day, last_day)


ADDRESS_CHURN_SQL = """
WITH s AS (SELECT DISTINCT timezone('UTC', TimeReceived)::DATE AS day, InIfBoundary, SrcAddr FROM flow_records),
d AS (SELECT day, InIfBoundary FROM s UNION
      SELECT day + 1, InIfBoundary FROM s WHERE day < (SELECT max(day) FROM s)),
f AS (SELECT InIfBoundary, SrcAddr, min(day) AS first FROM s GROUP BY ALL),
a AS (SELECT day, InIfBoundary, count(*) AS active, count_if(day = first) AS new
      FROM s JOIN f USING (InIfBoundary, SrcAddr) GROUP BY ALL),
g AS (SELECT day + 1 AS day, InIfBoundary, count(*) AS gone FROM s
      WHERE NOT EXISTS (FROM s AS t WHERE t.day = s.day + 1 AND t.InIfBoundary = s.InIfBoundary AND t.SrcAddr = s.SrcAddr)
      GROUP BY ALL)
SELECT day, InIfBoundary, coalesce(active, 0)::BIGINT AS active, coalesce(new, 0)::BIGINT AS new,
       (coalesce(active, 0) - coalesce(new, 0))::BIGINT AS returning, coalesce(gone, 0)::BIGINT AS gone
FROM d LEFT JOIN a USING (day, InIfBoundary) LEFT JOIN g USING (day, InIfBoundary)
"""
