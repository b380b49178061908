"""Top-k with deterministic tie-breaks, ranks and shares of the rows shown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: Sequence[str | Column], keys: Sequence[str]) -> list[Column]:
    cols = [F.col(c).desc() if isinstance(c, str) else c for c in by]
    return cols + [F.col(k).asc() for k in keys]


def top_k(df: DataFrame, k: int | None, by: Sequence[str | Column], keys: Sequence[str]) -> DataFrame:
    """The k rows with the largest ``by`` (strings mean descending), ties to the smaller keys.

    ``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject: each task
    keeps its own k best rows and only those reach the final merge.
    """
    ordered = df.orderBy(*_order(by, keys))
    return ordered if k is None else ordered.limit(k)


def ranked(df: DataFrame, by: Sequence[str | Column], keys: Sequence[str], name: str = "rank") -> DataFrame:
    """Add rank 1..n in the top-k order.  Only for already limited frames (<= k rows)."""
    w = Window.orderBy(*_order(by, keys))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def share_of_shown(df: DataFrame, measure: str, name: str = "percent") -> DataFrame:
    """measure * 100 / sum of measure over the rows of the frame (a limited top-k)."""
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(measure).cast("double") * F.lit(100.0), total.cast("double")))
