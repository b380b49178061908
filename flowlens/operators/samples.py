"""Bounded per-group samples of distinct values, safe for hot groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_distinct_sample(df: DataFrame, keys: Sequence[str], value: str, n: int, out: str,
                            salt_buckets: int = 64) -> DataFrame:
    """Per group of ``keys``: the ``n`` smallest distinct values of ``value`` as a sorted array.

    Distinct pairs are formed with a partial aggregation, then ranked in two steps:
    first inside ``salt_buckets`` hash slices of each group (so one hot group with
    millions of distinct values is spread over many tasks), then among the at most
    ``salt_buckets * n`` survivors of the group.  No group is ever collected whole.
    """
    pairs = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    salted = pairs.withColumn("_slice", F.pmod(F.xxhash64(F.col(value)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_slice").orderBy(F.col(value))
    first = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n)
    w2 = Window.partitionBy(*keys).orderBy(F.col(value))
    second = first.withColumn("_r2", F.row_number().over(w2)).filter(F.col("_r2") <= n)
    return second.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(out))
