"""Erasing listeners from a built warehouse: counts, marts, old versions and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza import session
from cadenza.plans import erasure, warehouse
from cadenza.plans.warehouse import Dimensions, VersionedTable, Warehouse
from cadenza.sources.raw import RawTables

from .conftest import data_dir

VERSIONED = ("dim_user", "fact_streams")


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_erased_listeners_are_nowhere_and_all_else_stays(spark, tmp_path, monkeypatch):
    t = RawTables(session.prepare(spark), data_dir("sf0.001"))
    root, wh = str(tmp_path), Warehouse(str(tmp_path))
    period = dt.date(2024, 1, 1), dt.date(2024, 1, 31)  # few days, so few partitions
    plays, events = t.plays.where("listened_at < '2024-02-01'"), t.subscription_events.where("event_at < '2024-02-15'")
    warehouse.refresh_warehouse(spark, plays, t.artist_snapshots, t.track_meta, events, root, *period)
    for name in VERSIONED:  # an older version of each
        table = VersionedTable(spark, wh.dw(name))
        warehouse.files.write_table(table.read(), table.folder(2), ["date_id"] if name == "fact_streams" else None)
        table.finish(2)
    asked = t.plays.where("user_id LIKE '%0' OR user_id LIKE '%7'").select("user_id")
    users = {r.user_id for r in asked.collect()}
    facts = [VersionedTable(spark, wh.dw(name)) for name in VERSIONED]
    paths = {"raw_plays": wh.raw("plays"), "raw_subscriptions": wh.raw("subscription_events"), "user_dimension": facts[0].folder(2),
             "play_fact": facts[1].folder(2), "subscription_fact": wh.dw("fact_subscriptions")}
    before = {name: spark.createDataFrame(spark.read.parquet(path).collect(), spark.read.parquet(path).schema) for name, path in paths.items()}

    # Stop the run before and after each of its steps; every restart goes on.
    steps, stopped = [0], [True]
    write, mark = erasure.files.write_table, erasure._Request._mark

    def may_stop(step):
        def run(*args):
            steps[0] += 1
            if stopped[0] and steps[0] % 4 == 0:
                raise InterruptedError
            return step(*args)
        return run

    monkeypatch.setattr(erasure.files, "write_table", may_stop(write))
    monkeypatch.setattr(erasure._Request, "_mark", may_stop(mark))
    for _ in range(4):
        with pytest.raises(InterruptedError):
            erasure.erase_listeners(spark, root, asked, "request", *period)
    stopped[0] = False
    report = {r.table_name: (r.rows_removed, r.rows_kept) for r in erasure.erase_listeners(spark, root, asked, "request", *period).collect()}

    paths |= {"user_dimension": facts[0].folder(facts[0].current_version()), "play_fact": facts[1].folder(facts[1].current_version())}
    for name, path in paths.items():
        left = before[name].where(~F.col("user_id").isin(users))
        assert same(spark.read.parquet(path).select(*left.columns), left), name
        assert report[name] == (before[name].count() - left.count(), left.count())
    assert all(removed for removed, _ in report.values())

    # No file below the root holds an erased user's id or key.
    keys = {r.user_key for r in before["user_dimension"].where(F.col("user_id").isin(users)).collect()}
    for folder in {p.parent.parent if "=" in p.parent.name and "v=" not in p.parent.name else p.parent for p in tmp_path.rglob("*.parquet") if p.is_file()}:
        stored = spark.read.parquet(str(folder))
        if "user_id" in stored.columns:
            assert stored.where(F.col("user_id").isin(users)).isEmpty(), folder
        if "user_key" in stored.columns:
            assert stored.where(F.col("user_key").isin(keys)).isEmpty(), folder

    dims = Dimensions(*(VersionedTable(spark, wh.dw(f"dim_{n}")).read() for n in ("artist", "track", "user")))
    fact = facts[1].read()
    assert same(spark.read.parquet(wh.mart("artist_dau_mau")), warehouse.artist_dau_mau(fact, dims.artists))
    assert same(spark.read.parquet(wh.mart("user_retention")), warehouse.user_retention(fact))
    assert same(spark.read.parquet(wh.mart("top_tracks")), warehouse.track_completion(fact, dims.artists, dims.tracks))
