"""Warehouse rules: versioned artists, surrogate keys, calendar, retention offsets, funnel, facts."""

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.operators import scd2
from cadenza.operators.keys import assign_keys
from cadenza.plans import warehouse as wh
from cadenza.plans import warehouse_job
from cadenza.sources.raw import ARTIST_SNAPSHOTS, SCHEMAS, read_table

from .conftest import data_dir

D = dt.date


def snapshots(spark, rows):
    full = [
        (a, name, f, p, 100, False, d, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
        for a, name, f, p, d in rows
    ]
    return spark.createDataFrame(full, ARTIST_SNAPSHOTS)


def differs(x, y):
    return x is not None and y is not None and x != y


def by_version(d):
    return (d["artist_id"], d["valid_from"])


def brute_force_history(rows):
    """Apply snapshots one date at a time, exactly as the rule states."""
    dim = []
    for day in sorted({r[4] for r in rows}):
        snap = {r[0]: r for r in rows if r[4] == day}
        current = {d["artist_id"]: d for d in dim if d["is_current"]}
        changed = set()
        for a, row in snap.items():
            if a in current:
                cur = current[a]
                diff = differs
                if diff(cur["followers"], row[2]) or diff(cur["popularity"], row[3]):
                    changed.add(a)
        for d in dim:
            if d["is_current"] and d["artist_id"] in changed:
                d["is_current"] = False
                d["valid_to"] = day - dt.timedelta(days=1)
        current = {d["artist_id"] for d in dim if d["is_current"]}
        for a, row in snap.items():
            if a not in current:
                dim.append(dict(artist_id=a, artist_name=row[1], followers=row[2], popularity=row[3],
                                valid_from=day, valid_to=None, is_current=True))
    return dim


def _months(n):
    return [D(2024 + (i // 12), i % 12 + 1, 1) for i in range(n)]


def test_history_matches_brute_force_on_random_snapshots(spark):
    rng = random.Random(5)
    rows = []
    for a in range(30):
        for day in _months(8):
            if rng.random() < 0.2:
                continue  # the artist skips this snapshot
            f = rng.choice([None, 10, 10, 11, 12])
            p = rng.choice([None, 5, 5, 6])
            rows.append((f"a{a}", rng.choice(["Name", "NAME ", "Name"]), f, p, day))
    got = scd2.build_history(snapshots(spark, rows)).collect()
    want = brute_force_history(rows)
    key = by_version
    got_rows = sorted((r.asDict() for r in got), key=key)
    want_rows = sorted(want, key=key)
    cols = ["artist_id", "artist_name", "followers", "popularity", "valid_from", "valid_to", "is_current"]
    assert [[g[c] for c in cols] for g in got_rows] == [[w[c] for c in cols] for w in want_rows]


def test_incremental_load_equals_full_build(spark):
    rows = [
        ("a1", "A", 10, 1, D(2024, 1, 1)), ("a1", "A", 11, 1, D(2024, 2, 1)),
        ("a2", "B", None, 1, D(2024, 1, 1)), ("a2", "B", 11, 1, D(2024, 2, 1)),
        ("a3", "C", 5, 1, D(2024, 2, 1)), ("a1", "A", 11, 2, D(2024, 3, 1)),
    ]
    full = scd2.build_history(snapshots(spark, rows))
    dim = scd2.with_artist_keys(scd2.build_history(snapshots(spark, [r for r in rows if r[4] == D(2024, 1, 1)])))
    for day in [D(2024, 2, 1), D(2024, 3, 1)]:
        dim = scd2.apply_snapshot(dim, snapshots(spark, [r for r in rows if r[4] == day]), day)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    cols = ["artist_id", "followers", "popularity", "valid_from", "valid_to", "is_current"]
    assert Counter(map(tuple, dim.select(cols).collect())) == Counter(map(tuple, full.select(cols).collect()))
    keys = [r.artist_key for r in dim.collect()]
    assert len(keys) == len(set(keys))
    assert dim.where("is_current").groupBy("artist_id").count().where("count > 1").isEmpty()


def test_null_follower_change_is_not_a_change(spark):
    rows = [("a", "A", None, 1, D(2024, 1, 1)), ("a", "A", 11, 1, D(2024, 2, 1))]
    assert scd2.build_history(snapshots(spark, rows)).count() == 1


def test_keys_kept_and_reassignment_changes_nothing(spark):
    members = spark.createDataFrame([(f"u{i}",) for i in range(100)], "user_id string")
    existing = spark.createDataFrame([(f"u{i}", i + 1) for i in range(0, 100, 3)], "user_id string, user_key long")
    first = assign_keys(members, ["user_id"], "user_key", existing, buckets=7)
    rows = {r.user_id: r for r in first.collect()}
    assert len(rows) == 100
    assert all(rows[f"u{i}"].user_key == i + 1 and not rows[f"u{i}"].is_new for i in range(0, 100, 3))
    assert len({r.user_key for r in rows.values()}) == 100
    again = assign_keys(members, ["user_id"], "user_key", first.select("user_id", "user_key"), buckets=7)
    assert {r.user_id: r.user_key for r in again.collect()} == {k: v.user_key for k, v in rows.items()}


def test_calendar(spark):
    cal = wh.date_dimension(spark)
    assert cal.count() == 1461
    first = cal.where(F.col("date_id") == 20220101).first()
    assert (first.week, first.year, first.day_of_week, first.is_weekend) == (52, 2022, 6, True)
    assert first.month_name == "January  " and first.day_name == "Saturday "


def _fact(spark, rows):
    return spark.createDataFrame(rows, "date_id int, user_id string, artist_id string, track_id string, completed boolean, duration_ms int")


def test_retention_crosses_month_ends(spark):
    fact = _fact(spark, [(20240131, "u", "a", "t", True, 1), (20240201, "u", "a", "t", True, 1)])
    real = {(r.cohort_date_id, r.days_since_first): r.retention_rate for r in wh.user_retention(fact).collect()}
    assert real == {(20240131, 0): 100.0, (20240131, 1): 100.0}
    keyed = {(r.cohort_date_id, r.days_since_first) for r in wh.user_retention(fact, date_math="key").collect()}
    assert keyed == {(20240131, 0)}


def test_dau_never_exceeds_mau_and_hours_null_when_unknown(spark):
    fact = _fact(spark, [(20240101, "u1", "a", "t", True, None), (20240102, "u1", "a", "t", True, 3_600_000),
                         (20240102, "u2", "a", "t", None, None)])
    names = spark.createDataFrame([("a", "A", True)], "artist_id string, artist_name string, is_current boolean")
    rows = {r.date_id: r for r in wh.artist_dau_mau(fact, names).collect()}
    assert rows[20240101].listening_hours is None and rows[20240102].listening_hours == 1.0
    assert rows[20240102].mau == 2 and rows[20240101].dau_mau_ratio == 50.0
    assert all(r.dau <= r.mau for r in rows.values())


def test_track_completion_counts_null_only_as_a_play(spark):
    fact = _fact(spark, [(20240101, "u", "a", "t", True, 1), (20240101, "u", "a", "t", False, 1),
                         (20240101, "u", "a", "t", None, 1)])
    names = spark.createDataFrame([("a", "A", True)], "artist_id string, artist_name string, is_current boolean")
    tracks = spark.createDataFrame([("t", "T", None, 0.5, 0.25)], "track_id string, track_name string, release_date date, danceability double, energy double")
    row = wh.track_completion(fact, names, tracks).first()
    assert (row.total_streams, row.completed_streams, row.completion_rate) == (3, 1, 33.33)


def test_daily_load_twice_appends_nothing(spark, tmp_path):
    t = data_dir("sf0.001")
    plays = read_table(spark, t, "plays")
    dims = wh.store_dimensions(
        wh.build_dimensions(plays, read_table(spark, t, "artist_snapshots"), read_table(spark, t, "track_meta"),
                            read_table(spark, t, "subscription_events")),
        str(tmp_path / "dw"),
    )
    fact = str(tmp_path / "fact")
    first = wh.load_fact_day(plays, dims, fact, D(2024, 6, 1), str(tmp_path / "in1"))
    n = first.count()
    second = wh.load_fact_day(plays, dims, fact, D(2024, 6, 1), str(tmp_path / "in2"))
    assert second.count() == 0
    assert spark.read.parquet(fact).count() == n


def test_backfill_resume_equals_single_run(spark, tmp_path):
    t = data_dir("sf0.001")
    plays = read_table(spark, t, "plays")
    dims = wh.store_dimensions(
        wh.build_dimensions(plays, read_table(spark, t, "artist_snapshots"), read_table(spark, t, "track_meta"),
                            read_table(spark, t, "subscription_events")),
        str(tmp_path / "dw"),
    )
    start, end = D(2024, 1, 1), D(2024, 6, 30)
    once = str(tmp_path / "once")
    wh.backfill_fact(plays, dims, once, start, end)
    resumed = str(tmp_path / "resumed")
    assert wh.backfill_fact(plays, dims, resumed, start, end, stop_after_chunks=2, months_per_job=1) == 2
    assert wh.backfill_fact(plays, dims, resumed, start, end, months_per_job=1, resume=True) == 4
    assert wh.backfill_fact(plays, dims, resumed, start, end, months_per_job=1, resume=True) == 0
    a = spark.read.parquet(once).drop("stream_id")
    b = spark.read.parquet(resumed).drop("stream_id")
    assert a.count() == b.count() and a.exceptAll(b).isEmpty()


@pytest.mark.parametrize("scale", ["odd"])
def test_refresh_twice_changes_nothing(spark, tmp_path, scale):
    t = data_dir(scale)
    args = [read_table(spark, t, n) for n in ("plays", "artist_snapshots", "track_meta", "subscription_events")]
    root = str(tmp_path / "wh")
    first = wh.refresh_warehouse(spark, *args, root).collect()
    dim1 = spark.read.parquet(f"{root}/dw/dim_artist/v=1").collect()
    second = wh.refresh_warehouse(spark, *args, root).collect()
    dim2 = spark.read.parquet(f"{root}/dw/dim_artist/v=2").collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))
    assert Counter(map(tuple, dim1)) == Counter(map(tuple, dim2))
    # Plays that come or go between two runs come or go in the fact.
    fewer = [args[0].where("stream_id % 2 = 0"), *args[1:]]
    less = wh.refresh_warehouse(spark, *fewer, root).count()
    assert 0 < less < len(first) and wh.refresh_warehouse(spark, *args, root).count() == len(first)


def test_defaults_fill_only_omitted_columns(spark):
    now = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("a", None)], "artist_id string, is_current boolean")
    out = wh.apply_defaults(rows, "dw.dim_artist", now).first()
    assert out.is_current is None and out.valid_from == D(2025, 1, 2)
    users = wh.apply_defaults(spark.createDataFrame([("u",)], "user_id string"), "dw.dim_user", now).first()
    assert users.plan_type == "free"


def test_daily_increments_match_a_full_build(spark, tmp_path):
    t = data_dir("sf0.001")
    plays, snaps, meta, events = (
        read_table(spark, t, n) for n in ("plays", "artist_snapshots", "track_meta", "subscription_events")
    )

    def arrived(day):
        until = F.lit(day + dt.timedelta(days=1)).cast("timestamp")
        return [plays.where(F.col("loaded_at") < until), snaps.where(F.col("snapshot_date") <= F.lit(day)),
                meta.where(F.col("loaded_at") < until), events.where(F.col("loaded_at") < until)]

    grown, whole = str(tmp_path / "grown"), str(tmp_path / "whole")
    wh.refresh_warehouse(spark, *arrived(D(2025, 2, 26)), grown, D(2024, 1, 1), D(2025, 2, 26))
    for day in (D(2025, 2, 28), D(2025, 3, 1)):
        tables = arrived(day - dt.timedelta(days=1))
        tables[1] = snaps.where(F.col("snapshot_date") <= F.lit(day))
        wh.daily_increment(spark, *tables, grown, day)
    tables = arrived(D(2025, 2, 28))
    tables[1] = snaps.where(F.col("snapshot_date") <= F.lit(D(2025, 3, 1)))
    wh.refresh_warehouse(spark, *tables, whole, D(2024, 1, 1), D(2025, 2, 28))
    for name in ("artist_dau_mau", "user_retention", "conversion_funnel", "top_tracks"):
        a, b = (spark.read.parquet(f"{root}/mart/{name}") for root in (grown, whole))
        assert a.count() == b.count() > 0 and a.exceptAll(b).isEmpty(), name
    for name, keys in (("dim_user", ["user_key"]), ("dim_track", ["track_key", "artist_key"]), ("dim_artist", ["artist_key", "monthly_listeners", "verified", "artist_name"])):
        a, b = (wh.VersionedTable(spark, f"{root}/dw/{name}").read().drop(*keys) for root in (grown, whole))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty(), name


def test_materialize_replaces_a_layer_table(spark, tmp_path):
    from cadenza import session

    session.prepare(spark)  # jobs switch the session to dynamic partition overwrite
    store = wh.Warehouse(str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "date_id int, v string")
    store.materialize(first, "mart", "t", ["date_id"])
    again = store.materialize(first.limit(1).where("date_id = 1"), "mart", "t", ["date_id"])
    assert [tuple(r) for r in again.select("date_id", "v").collect()] == [(1, "a")]
    with pytest.raises(ValueError):
        store.materialize(first, "scratch", "t")


def test_reports_spread_the_plays_of_a_popular_artist(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more artists than Spark broadcasts by itself
    try:
        mart = warehouse_job.daily_artist_listeners(spark, data_dir("sf0.001"))
        plan = mart._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(date_id#\d+, artist_id#\d+, user_id#", plan)


def test_listeners_are_shuffled_once_a_month_for_both_counts(spark):
    rows = [(20240101, "a", "u", 1), (20240101, "a", "u", 2), (20240102, "a", "u", None), (20240102, "a", "v", 4), (20240102, "a", None, 5), (20240201, "a", "v", 6), (20240201, "b", None, 7)]
    fact = spark.createDataFrame(rows, "date_id int, artist_id string, user_id string, duration_ms int")
    names = spark.createDataFrame([("a", "A", True), ("b", "B", True)], "artist_id string, artist_name string, is_current boolean")
    mart = wh.artist_dau_mau(fact, names)
    got = {(r.date_id, r.artist_id): (r.dau, r.mau) for r in mart.collect()}
    assert got == {(20240101, "a"): (1, 2), (20240102, "a"): (3, 2), (20240201, "a"): (1, 1), (20240201, "b"): (1, 0)}
    shuffles = re.findall(r"hashpartitioning\((.*)\)", mart._jdf.queryExecution().executedPlan().toString())
    by_listener = {keys for keys in shuffles if "user_id" in keys}
    assert len(by_listener) == 1 and "date_id" not in by_listener.pop()


def test_dropped_plays_are_counted_before_tracks_are_looked_up(spark):
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("t1", "a1", day), ("t2", "a1", day), ("t2", "a1", day), ("t1", "a2", day), (None, "a1", day), ("t2", "a2", None), ("t1", "a1", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))]
    plays = spark.createDataFrame(rows, "track_id string, artist_id string, listened_at timestamp")
    dims = wh.Dimensions(spark.createDataFrame([("a1", True)], "artist_id string, is_current boolean"), spark.createDataFrame([("t1",)], "track_id string"), plays)
    dropped = wh.dropped_plays(plays, dims, D(2024, 1, 1), D(2024, 12, 31))
    assert {r.reason: r.plays for r in dropped.collect()} == {"unknown_track": 4, "unknown_artist": 1, "outside_load_range": 1}
    plan = dropped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2


def test_all_versions_mart_spreads_the_listeners_of_a_popular_artist(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    artist = snapshots(spark, [("a", "A", 1, 1, D(2024, 1, 1))])
    rows = {
        "plays": [(i, f"u{i}", "t", "a", at, 1000, True, None, None, None, at) for i in range(20)],
        "track_meta": [("t", "a", *[None] * 10)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    artist.write.parquet(str(tmp_path / "artist_snapshots.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = warehouse_job.artist_dau_mau_all_versions(spark, str(tmp_path))
        plan = mart._jdf.queryExecution().executedPlan().toString()
        assert [(r.dau, r.mau) for r in mart.collect()] == [(20, 20)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(\w+#\d+, artist_id#\d+, user_id#", plan)
