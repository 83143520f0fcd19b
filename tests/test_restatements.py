"""Late plays correct the stored DAU/MAU mart, also after a stop."""

import datetime as dt

import pytest

from cadenza import session
from cadenza.plans import erasure
from cadenza.plans import warehouse as wh
from cadenza.sources.raw import RawTables

from .conftest import data_dir


def figures(mart):
    return {(r.date_id, r.artist_id): (r.dau, r.mau, r.listening_hours) for r in mart.collect()}


def test_mart_equals_a_full_build_and_changes_are_listed_once(spark, tmp_path, monkeypatch):
    t = RawTables(session.prepare(spark), data_dir("sf0.001"))
    root = str(tmp_path / "warehouse")
    period = dt.date(2024, 1, 10), dt.date(2024, 2, 10)  # two months in few partitions
    in_time = t.plays.where("loaded_at < date_trunc('DAY', listened_at) + INTERVAL 1 DAY")
    wh.refresh_warehouse(spark, in_time, t.artist_snapshots, t.track_meta, t.subscription_events, root, *period)
    stored = lambda: spark.read.parquet(f"{root}/mart/artist_dau_mau")
    old = figures(stored())

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    # Stopped once all is counted, when the other marts are due: the next run lists the same changes.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(wh, "store_marts", stop)
        wh.catch_up_late_plays(spark, t.plays, t.subscription_events, root, *period)
    late = wh.catch_up_late_plays(spark, t.plays, t.subscription_events, root, *period)
    assert late.count() > 0

    full = wh.artist_dau_mau(wh.VersionedTable(spark, f"{root}/dw/fact_streams").read(), wh.VersionedTable(spark, f"{root}/dw/dim_artist").read())
    assert stored().exceptAll(full).isEmpty() and full.exceptAll(stored()).isEmpty()
    new = figures(full)
    changed = {key: (*old.get(key, (None,) * 3), *now) for key, now in new.items() if old.get(key) != now}
    got = wh.latest_dau_mau_changes(spark, root).collect()
    assert {(r.date_id, r.artist_id): (r.old_dau, r.old_mau, r.old_hours, r.new_dau, r.new_mau, r.new_hours) for r in got} == changed
    assert 0 < len(got) == len(changed) < len(new)

    assert wh.catch_up_late_plays(spark, t.plays, t.subscription_events, root, *period).isEmpty()
    assert wh.latest_dau_mau_changes(spark, root).isEmpty()
    assert stored().exceptAll(full).isEmpty() and stored().count() == len(new)
    with monkeypatch.context() as patched:  # nothing is late, so no mart is built again
        patched.setattr(wh, "store_marts", stop)
        assert wh.catch_up_late_plays(spark, t.plays, t.subscription_events, root, *period).isEmpty()

    one = late.select("user_id").limit(1).collect()[0].user_id
    erasure.erase_listeners(spark, root, spark.createDataFrame([(one,)], "user_id string"), "request", *period)
    for version in (1, 2):
        for name in ("changes", "corrected"):
            assert spark.read.parquet(f"{root}/mart/artist_dau_mau_{name}/v={version}").isEmpty()
    others = t.plays.where(f"user_id <> '{one}'")
    assert wh.catch_up_late_plays(spark, others, t.subscription_events, root, *period).isEmpty()
    left = wh.artist_dau_mau(wh.VersionedTable(spark, f"{root}/dw/fact_streams").read(), wh.VersionedTable(spark, f"{root}/dw/dim_artist").read())
    assert stored().exceptAll(left).isEmpty() and stored().count() == left.count() > 0
