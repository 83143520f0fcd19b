"""Erase listeners from every layer of a warehouse: raw logs, dimension, facts, marts and old versions.

A table is never changed in place. Its remaining rows are written first, then counted in a small
table of the request, and only then do they replace it. A run that was stopped can start again at any point: tables
that are counted keep their counts, and replacing a table twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.dates import PERIOD_END, PERIOD_START
from cadenza.plans import warehouse
from cadenza.plans.warehouse import Dimensions, VersionedTable, Warehouse
from cadenza.sources import files

COUNTS = "table_name string, rows_removed long, rows_kept long, version int"


class _Request:
    """One request over one warehouse; its own tables lie below ``<root>/_erasure/<request>``."""

    def __init__(self, spark: SparkSession, root: str, listeners: DataFrame, request: str) -> None:
        self.spark, self.own = spark, f"{root}/_erasure/{request}"
        self.listeners = listeners.select("user_id").distinct()

    def counts(self, *names: str) -> DataFrame:
        return self.spark.read.schema(COUNTS).parquet(*(f"{self.own}/counts/{name}" for name in names))

    def _mark(self, step: str, name: str, *values: int | None) -> None:
        row = self.spark.createDataFrame([(name, *values, *[None] * (3 - len(values)))], COUNTS)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.own}/{step}/{name}")

    def _is_marked(self, step: str, name: str) -> bool:
        return files.table_exists(self.spark, f"{self.own}/{step}/{name}")

    def _write_kept(self, name: str, before: DataFrame, path: str, partition_by: list[str] | None, version: int | None = None) -> None:
        kept = before.join(self.listeners, "user_id", "left_anti").select(*before.columns)
        files.write_table(kept, path, partition_by)
        left = self.spark.read.parquet(path).count()
        self._mark("counts", name, before.count() - left, left, version)

    def erase(self, name: str, path: str, partition_by: list[str] | None = None) -> None:
        """Erase from a table that is one folder."""
        staged = f"{self.own}/staged/{name}"
        if not self._is_marked("counts", name):
            self._write_kept(name, self.spark.read.parquet(path), staged, None)
        if not self._is_marked("replaced", name):
            files.write_table(self.spark.read.parquet(staged), path, partition_by)
            self._mark("replaced", name)
        _empty(self.spark, staged)

    def erase_versions(self, name: str, path: str, partition_by: list[str] | None = None) -> None:
        """Erase from a table that keeps versions: a new one takes over, and the older ones lose all rows."""
        table = VersionedTable(self.spark, path)
        if not self._is_marked("counts", name):
            version = table.next_version()
            self._write_kept(name, table.read(), table.folder(version), partition_by, version)
        version = self.counts(name).first().version
        if table.current_version() < version:
            table.finish(version)
        for old in range(1, version):
            if files.table_exists(self.spark, table.folder(old)):
                _empty(self.spark, table.folder(old))


def _empty(spark: SparkSession, path: str) -> None:
    """Leave a table with the same columns but no rows."""
    schema = spark.read.parquet(path).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def erase_listeners(
    spark: SparkSession, root: str, listeners: DataFrame, request: str,
    start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
) -> DataFrame:
    """Remove every row of ``listeners`` (user_id) from the warehouse below ``root``.

    Raw plays and subscription events, the user dimension and both facts lose their rows, and so do
    deliveries that earlier runs staged. All other rows keep their surrogate keys. The counts of
    dropped plays and the four audience marts are built anew from what is left, and lists of earlier
    corrections to them are emptied. Returns one row per
    table: table_name, rows_removed, rows_kept. ``request`` names the run: one that was stopped goes
    on when it is called again with the same name and listeners. ``start`` and ``end`` are the days that
    the play fact covers.
    """
    wh, job = Warehouse(root), _Request(spark, root, listeners, request)
    job.erase("raw_plays", wh.raw("plays"))
    job.erase("raw_subscriptions", wh.raw("subscription_events"))
    job.erase_versions("user_dimension", wh.dw("dim_user"))
    job.erase_versions("play_fact", wh.dw("fact_streams"), ["date_id"])
    job.erase("subscription_fact", wh.dw("fact_subscriptions"), ["date_id"])
    if files.table_exists(spark, f"{wh.dw('late_plays')}/_versions"):
        job.erase_versions("late_plays", wh.dw("late_plays"))
        version, added = job.counts("late_plays").first().version, VersionedTable(spark, wh.dw("late_plays_added"))
        if added.current_version() == version - 1:  # nothing was left to add before, so nothing is now
            added.finish(version)
    for delivery in files.folders_in(spark, f"{root}/_incoming"):
        job.erase(f"incoming_{delivery}", f"{root}/_incoming/{delivery}")

    dims = Dimensions(*(VersionedTable(spark, wh.dw(f"dim_{name}")).read() for name in ("artist", "track", "user")))
    dropped = warehouse.dropped_plays(spark.read.parquet(wh.raw("plays")), dims, start, end)
    files.write_table(dropped, wh.dw("fact_streams_dropped"))
    warehouse.store_marts(spark, wh, dims)
    for table in (wh.mart("artist_dau_mau_changes"), wh.mart("artist_dau_mau_corrected")):  # figures from before
        for version in files.folders_in(spark, table):
            if version.startswith("v="):
                _empty(spark, f"{table}/{version}")
    tables = ("raw_plays", "raw_subscriptions", "user_dimension", "play_fact", "subscription_fact")
    return job.counts(*tables).drop("version")
