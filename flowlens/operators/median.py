"""Exact median of a number column without gathering its distinct values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values per factor of e; a range spans about a thousandth of its values.
RANGES = 1000


def exact_median(rows: DataFrame, column: str) -> DataFrame:
    """One row (median): the middle value, or the mean of the two middle ones; null
    without values.

    Rows are counted per value, then per range of values.  There are some 87,000 ranges at
    most, so one task finds those that hold the middle, and only their values are ordered.
    """
    value, n = F.col("value"), F.col("n")
    place = F.signum(value) * F.floor(F.log1p(F.abs(value.cast("double"))) * RANGES)
    counts = (rows.select(F.col(column).alias("value")).where("value IS NOT NULL").groupBy("value")
              .agg(F.count("*").alias("n")).withColumn("range", place))
    upto = F.sum("n").over(Window.orderBy("range"))
    ranges = (counts.groupBy("range").agg(F.sum("n").alias("n"))
              .select("range", (upto - n).alias("before"), upto.alias("upto"), F.sum("n").over(Window.partitionBy()).alias("rows")))
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = ranges.where((F.col("before") < high) & (F.col("upto") >= low)).select("range", "before", "rows")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    values = counts.join(F.broadcast(middle), "range").withColumn("reached", reached)
    return values.agg(((F.min(F.when(F.col("reached") >= low, value)) + F.min(F.when(F.col("reached") >= high, value))) / 2)
                      .cast("double").alias("median"))
