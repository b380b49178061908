"""Exact top-k within groups without sorting a hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], by: str, keys: Sequence[str], k: int,
                    rank: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The k rows with the largest ``by`` in each group (ties to the smaller keys), ranked 1..k.

    Rows are first ranked inside hash slices of each group; only the k best of each
    slice survive, so the final per-group ranking sees at most ``salt_buckets * k`` rows.
    """
    order = [F.col(by).desc()] + [F.col(c).asc() for c in keys]
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*order)))
    first = first.filter(F.col("_r") <= k).drop("_r", "_slice")
    final = first.withColumn(rank, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int"))
    return final.filter(F.col(rank) <= k)
