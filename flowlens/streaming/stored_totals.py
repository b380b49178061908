"""Totals that a streaming job keeps and adds to.

Every micro-batch adds a part with the totals of its own rows.  From time to time the
parts are merged into a version of the table, without what has expired, so neither the
number of parts nor the size of what is read grows with the age of the job.  A version
counts once its entry in the list of versions is written; readers of an earlier one
aren't disturbed, and a merge that failed half-way is repeated.  Old parts and versions
are never read again; removing them is left to the storage's lifecycle rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.streaming.runner import StreamRun, batch_sink, write_batch

#: Parts that are left before they are merged.
MOST_PARTS = 24


class StoredTotals:
    """The totals that ``run`` keeps under ``name``.  ``merge`` sums rows that belong together."""

    def __init__(self, run: StreamRun, name: str, merge: Callable[[DataFrame], DataFrame]):
        self.run, self.name, self.merge = run, name, merge
        self.folder = f"{run.base}/{name}"

    def add_from(self, flows: DataFrame, total: Callable[[DataFrame], DataFrame], then: Callable[[int], None] | None = None) -> None:
        """Add ``total`` of all flows that the run has not seen yet; after each batch,
        ``then`` gets its number."""
        def add(batch: DataFrame, batch_id: int) -> None:
            write_batch(total(batch), self.folder, batch_id)
            if then:
                then(batch_id)

        empty = total(self.run.spark.createDataFrame([], flows.schema))
        empty.write.mode("ignore").parquet(f"{self.folder}-merged/version=0")
        self._list_version(0, -1, "ignore")
        self.run.run(lambda r: batch_sink(flows, r, add, tables={self.name: empty}), drain=False)

    def _list_version(self, version: int, upto: int, mode: str) -> None:
        entry = self.run.spark.createDataFrame([(upto,)], "upto long")
        entry.coalesce(1).write.mode(mode).parquet(f"{self.folder}-versions/version={version}")

    def _current(self) -> tuple[DataFrame, DataFrame, int]:
        """Rows of the current version, the parts that it doesn't hold yet, and its number."""
        read = self.run.spark.read
        version, upto = read.parquet(f"{self.folder}-versions").orderBy(F.desc("version")).select("version", "upto").first()
        merged = read.parquet(f"{self.folder}-merged/version={version}")
        return merged, read.parquet(self.folder).where(F.col("batch_id") > upto), version

    def read(self) -> DataFrame:
        """All totals, which ``merge`` still has to sum over versions and parts."""
        merged, parts, _ = self._current()
        return merged.unionByName(parts.drop("batch_id"))

    def compact(self, keep: Column, most_parts: int = MOST_PARTS, overdue: Column | None = None) -> None:
        """Merge all that satisfies ``keep`` into a new version, if there are more than
        ``most_parts`` parts or if rows are stored that are ``overdue`` to go."""
        merged, parts, version = self._current()
        rows = merged.unionByName(parts.drop("batch_id"))
        count, last = parts.agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
        if count > most_parts or overdue is not None and not rows.where(overdue).isEmpty():
            if last is None:
                last = self.run.spark.read.parquet(f"{self.folder}-versions").agg(F.max("upto")).first()[0]
            self.merge(rows.where(keep)).write.mode("overwrite").parquet(f"{self.folder}-merged/version={version + 1}")
            self._list_version(version + 1, last, "overwrite")
