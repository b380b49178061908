"""Joins of large tables with selections that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import shared_dir

#: Rows that are sent to every executor, at most: some megabytes.
BROADCAST_ROWS = 100_000


def stored_selection(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, for joins with much larger tables.

    The optimizer can't foresee how few rows a selection leaves and would shuffle the
    larger table.  Up to ``BROADCAST_ROWS`` rows are therefore broadcast, so that the
    larger table is filtered where it is read; more rows are joined as usual.
    """
    shared_dir(rows.sparkSession)
    stored = rows.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
