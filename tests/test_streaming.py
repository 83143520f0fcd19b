"""Streaming jobs end equal to their batch counterparts, also across a stop and restart."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators.dedup import dedupe_plays
from cadenza.plans import listening
from cadenza.sources.raw import read_table
from cadenza.streaming import plays as streams

from .conftest import data_dir


def arrive(plays, folder, parts, first, last):
    """Write slices ``first``..``last`` (of ``parts`` in arrival order) as new files."""
    # A test-sized table: numbering it in one window partition is fine here.
    ranked = plays.withColumn("_slice", F.ntile(parts).over(Window.orderBy("loaded_at", "stream_id")))
    for i in range(first, last + 1):
        staging = f"{folder}/staging-{i:02d}"
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.parquet(staging)
        part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
        shutil.copy(f"{staging}/{part}", f"{folder}/incoming/part-{i:02d}.parquet")


@pytest.fixture(scope="module")
def plays(spark):
    return read_table(spark, data_dir("sf0.001"), "plays")


def test_restart_gives_the_batch_result(spark, plays, tmp_path):
    source = tmp_path / "src"
    (source / "incoming").mkdir(parents=True)
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    reports = ("daily_artist_listeners", "listening_sessions", "hourly_track_plays")
    arrive(plays, str(source), 4, 0, 1)
    streams.run_to_end(streams.start_play_stream(
        spark, str(source / "incoming"), "*.parquet", root, checkpoint, reports, max_files_per_trigger=1))
    arrive(plays, str(source), 4, 2, 3)
    streams.run_to_end(streams.start_play_stream(
        spark, str(source / "incoming"), "*.parquet", root, checkpoint, reports, max_files_per_trigger=1))
    tables = streams.PlayStreamTables(spark, root)
    kept = spark.read.parquet(tables.kept).select(*plays.columns)
    want = dedupe_plays(plays)
    assert kept.count() == want.count() and kept.exceptAll(want).isEmpty()
    sessions = spark.read.parquet(tables.report("listening_sessions")).drop("user_bucket")
    batch = listening.listening_sessions(plays)
    assert sessions.select(*batch.columns).exceptAll(batch).isEmpty()
    assert sessions.count() == batch.count()
    daily = spark.read.parquet(tables.report("daily_artist_listeners"))
    expected = want.groupBy(F.to_date("listened_at").alias("play_date"), "artist_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    assert daily.select(*expected.columns).exceptAll(expected).isEmpty()
    assert daily.count() == expected.count()


def test_late_copy_meets_its_original(spark, plays, tmp_path):
    one = plays.orderBy("stream_id").limit(5)
    copy = one.limit(1).withColumn("stream_id", F.col("stream_id") + 10**9).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 15 DAYS"))
    src = tmp_path / "src"
    one.coalesce(1).write.parquet(str(src / "a"))
    copy.coalesce(1).write.parquet(str(src / "b"))
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for name in ("a", "b"):
        part = next(p for p in (src / name).iterdir() if p.suffix == ".parquet")
        shutil.copy(part, incoming / f"{name}.parquet")
        streams.run_to_end(streams.start_play_stream(spark, str(incoming), "*.parquet", root, checkpoint))
    kept = spark.read.parquet(streams.PlayStreamTables(spark, root).kept)
    assert sorted(r.stream_id for r in kept.collect()) == sorted(r.stream_id for r in one.collect())


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_only_days_with_a_second_copy_are_deduplicated_again(spark, plays, tmp_path):
    some = plays.where("listened_at >= '2024-05-01' AND listened_at < '2024-05-04'")
    want = dedupe_plays(some)
    one = want.orderBy("stream_id").limit(1)
    earlier = one.withColumn("stream_id", F.lit(-1).cast("bigint"))
    incoming, root = tmp_path / "incoming", str(tmp_path / "out")
    incoming.mkdir()
    kept = streams.PlayStreamTables(spark, root).kept
    for name, rows in (("a", some), ("b", earlier)):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        shutil.copy(next(p for p in (tmp_path / name).iterdir() if p.suffix == ".parquet"), incoming / f"{name}.parquet")
        streams.run_to_end(streams.start_play_stream(spark, str(incoming), "*.parquet", root, str(tmp_path / "ckpt")))
        if name == "a":
            assert shuffles(streams.kept_plays(spark, kept)) == 0
    got = streams.kept_plays(spark, kept).select(*plays.columns)
    expected = want.exceptAll(one).unionByName(earlier)
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()


def test_sessions_shuffle_plays_once_and_their_parts_once(plays):
    assert shuffles(listening.sessions_of(plays)) == 2


@pytest.mark.parametrize("table, column", [("plays", "listened_at"), ("subscription_events", "event_at")])
def test_a_batch_reads_only_its_own_days(spark, tmp_path, table, column):
    rows = read_table(spark, data_dir("sf0.001"), table)
    at = F.to_date(column)
    days = sorted(r[0] for r in rows.select(at).distinct().collect())
    first, other, asked = days[5], days[10], days[20]  # apart from each other, and the first stays readable for its columns
    incoming, out, checkpoint = tmp_path / "incoming", str(tmp_path / "out"), str(tmp_path / "ckpt")
    incoming.mkdir()

    def deliver(name, some):
        some.coalesce(1).write.parquet(str(tmp_path / name))
        shutil.copy(next(p for p in (tmp_path / name).iterdir() if p.suffix == ".parquet"), incoming / f"{name}.parquet")
        if table == "plays":
            reports = ("daily_artist_listeners", "hourly_track_plays", "listening_sessions")
            streams.run_to_end(streams.start_play_stream(spark, str(incoming), "*.parquet", out, checkpoint, reports))
        else:
            streams.run_to_end(streams.start_subscription_stream(spark, str(incoming), "*.parquet", out, checkpoint))

    deliver("a", rows.where(at.isin([first, other])).unionByName(rows.where(at == asked).limit(1)))
    spoiled = [p for day in (f"date_id={other:%Y%m%d}", f"play_date={other}") for p in (tmp_path / "out").rglob(f"{day}/*.parquet") if "plays_dedup" in str(p) or table != "plays"]
    assert spoiled
    for path in spoiled:  # made unreadable for this test: a batch that opens it fails
        path.write_bytes(b"no parquet file")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    deliver("b", rows.where(at == asked))
