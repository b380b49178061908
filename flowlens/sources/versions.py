"""Versions of the date-partitioned flow table, as lists of the date folders they hold.

Expired dates leave by a new list, not by rewriting the table: only the date that the
cutoff divides is written anew.  Readers of an earlier version go on undisturbed.  A
version counts once its list is written, so a job that failed half-way is repeated.
Folders that no version in use names are left to the storage's lifecycle rules.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.time import instant_lit
from flowlens.plans.operations import store_flows


class FlowVersions:
    """The versions listed in ``folder``, a shared folder of their own."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _write(self, version: int, dates: list[tuple[date, str]]) -> None:
        """Lists a version; fails if another job has listed one of that number."""
        entry = self.spark.createDataFrame([(dates,)], "dates array<struct<flow_date: date, stored_in: string>>")
        entry.coalesce(1).write.parquet(f"{self.folder}/lists/version={version}")

    def adopt(self, table_path: str) -> None:
        """Make the flow table at ``table_path`` the first version, where it is."""
        days = self.spark.read.parquet(table_path).select("flow_date").distinct().collect()
        self._write(0, sorted((day.flow_date, table_path.rstrip("/")) for day in days))

    def latest(self) -> int:
        return self.spark.read.parquet(f"{self.folder}/lists").agg(F.max("version")).first()[0]

    def dates(self, version: int | None = None) -> dict[date, str]:
        """The dates of a version, by default the latest, with the table that holds each."""
        version = self.latest() if version is None else version
        return dict(self.spark.read.parquet(f"{self.folder}/lists/version={version}").first().dates)

    def read(self, version: int | None = None) -> DataFrame:
        """The flows of a version, by default the latest."""
        return self._rows(self.dates(version))

    def _rows(self, dates: dict[date, str]) -> DataFrame:
        tables = [self.spark.read.option("basePath", table).parquet(*(f"{table}/flow_date={day}" for day, held in dates.items() if held == table))
                  for table in dict.fromkeys(dates.values())]
        if not tables:
            some = self.spark.read.parquet(f"{self.folder}/lists").where("size(dates) > 0").select("dates").first().dates[0]
            return self._rows(dict([some])).limit(0)
        rows = tables[0]
        for table in tables[1:]:
            rows = rows.unionByName(table)
        return rows

    def expire(self, cutoff: datetime) -> int:
        """List a version without flows from before ``cutoff`` (an aware UTC time) and return its number."""
        version = self.latest()
        dates, day = self.dates(version), cutoff.date()
        kept = {d: table for d, table in dates.items() if d >= day}
        if day in kept and cutoff.time() != datetime.min.time():
            rest = self._rows({day: kept[day]}).where(F.col("TimeReceived") >= instant_lit(cutoff))
            del kept[day]
            if not rest.isEmpty():
                kept[day] = f"{self.folder}/divided/{version + 1}"
                store_flows(rest, kept[day], mode="overwrite")
        self._write(version + 1, sorted(kept.items()))
        return version + 1
