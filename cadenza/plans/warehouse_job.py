"""Runnable warehouse jobs: each takes a session and the folder holding the raw tables.

Reports "over the play fact" use ``qualifying_plays``: the plays a full backfill loads (UTC day
in the play period, known track, known artist), with natural ids. It is the same row set as the
stored fact without the cost of building keyed dimensions first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import session
from cadenza.functions.dates import PERIOD_END, PERIOD_START, date_id, timestamp_range_filter, utc_day
from cadenza.functions.text import missing_to_null
from cadenza.operators import scd2
from cadenza.plans import catalogue
from cadenza.plans import subscriptions as subs
from cadenza.plans import warehouse as wh
from cadenza.sources import files
from cadenza.sources.raw import RawTables


def _tables(spark: SparkSession, folder: str) -> RawTables:
    session.prepare(spark)
    return RawTables(spark, folder)


def qualifying_plays(
    plays: DataFrame,
    track_meta: DataFrame,
    snapshots: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Fact rows (natural ids) of a backfill of ``start``..``end``: plays of known tracks and
    artists, repeats included.

    Artists are looked up before tracks. Plays joined by artist last would stay dealt out by artist for
    the reports that group by artist, and one task would hold all plays of a very popular one.
    """
    p = plays.join(snapshots.select("artist_id").distinct(), "artist_id", "left_semi")
    return _of_known_tracks(p, track_meta, start, end)


def _of_known_tracks(plays: DataFrame, track_meta: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Fact rows (natural ids) of the plays of known tracks in ``start``..``end``."""
    p = plays.where(timestamp_range_filter("listened_at", start, end))
    p = p.join(track_meta.select("track_id").distinct(), "track_id", "left_semi")
    return p.select(date_id(utc_day("listened_at")).alias("date_id"), *wh.FACT_COLUMNS[1:])


def fact_plays(t: RawTables) -> DataFrame:
    """The rows of a full backfill, with natural ids."""
    session.prepare(t.spark)
    return qualifying_plays(t.plays, t.track_meta, t.artist_snapshots)


def _history(t: RawTables) -> DataFrame:
    return scd2.build_history(t.artist_snapshots)


def store_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Store ``mart`` as the named mart (replacing the previous build) and read it back."""
    path = f"{session.storage_root(spark)}/warehouse/mart/{name}"
    files.write_table(mart, path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------------------------
# dimensions


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return wh.date_dimension(spark)


def track_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    artists = scd2.with_artist_keys(_history(t))
    return wh.track_dimension(t.track_meta, artists)


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return wh.user_dimension(t.plays, t.subscription_events)


def artist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the versioned artist dimension and switch to it after checking it."""
    t = _tables(spark, folder)
    table = wh.VersionedTable(spark, f"{session.storage_root(spark)}/warehouse/dw/dim_artist")
    previous = table.read() if table.current_version() else None
    dim = scd2.with_artist_keys(
        scd2.build_history(t.artist_snapshots),
        previous.select("artist_id", "valid_from", "artist_key") if previous is not None else None,
    )
    table.replace(
        dim,
        [wh.require_clean_dimension(["artist_key"], ["artist_key", "artist_id", "artist_name", "valid_from"]),
         wh.current_only_one],
    )
    return table.read()


# ----------------------------------------------------------------------------------------------
# facts


def _dims(t: RawTables, root: str) -> wh.Dimensions:
    dims = wh.build_dimensions(t.plays, t.artist_snapshots, t.track_meta, t.subscription_events)
    return wh.store_dimensions(dims, f"{root}/dw")


def _fact_natural(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*wh.FACT_COLUMNS)


def streams_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole play period into an empty fact (quarter by quarter), report dropped plays."""
    t = _tables(spark, folder)
    root = session.run_folder(session.storage_root(spark), "backfill")
    dims = _dims(t, root)
    wh.backfill_fact(t.plays, dims, f"{root}/fact_streams")
    files.write_table(
        wh.dropped_plays(t.plays, dims, PERIOD_START, PERIOD_END), f"{root}/fact_streams_dropped"
    )
    return _fact_natural(spark, f"{root}/fact_streams")


def streams_backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A backfill stopped after a few months and started again ends as one uninterrupted run."""
    t = _tables(spark, folder)
    root = session.run_folder(session.storage_root(spark), "backfill_resume")
    dims = _dims(t, root)
    fact = f"{root}/fact_streams"
    wh.backfill_fact(t.plays, dims, fact, stop_after_chunks=3)
    wh.backfill_fact(t.plays, dims, fact, resume=True)
    return _fact_natural(spark, fact)


def streams_daily_load(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Load one UTC day (default yesterday) into a fact holding every other day, then load it
    again; returns the rows the first load appended."""
    day = day or dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    t = _tables(spark, folder)
    root = session.run_folder(session.storage_root(spark), "daily_load")
    dims = _dims(t, root)
    fact = f"{root}/fact_streams"
    before = day - dt.timedelta(days=1)
    after = day + dt.timedelta(days=1)
    wh.write_fact_days(wh.fact_rows(wh.resolve_plays(t.plays, dims, PERIOD_START, before)), fact)
    wh.write_fact_days(wh.fact_rows(wh.resolve_plays(t.plays, dims, after, PERIOD_END)), fact)
    appended = wh.load_fact_day(t.plays, dims, fact, day, f"{root}/incoming/first")
    again = wh.load_fact_day(t.plays, dims, fact, day, f"{root}/incoming/second")
    if not again.isEmpty():
        raise RuntimeError("a second load of the same day appended rows")
    return appended.select(*wh.FACT_COLUMNS)


def subscriptions_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription fact rows keyed through the user dimension; a reload adds nothing."""
    t = _tables(spark, folder)
    users = wh.user_dimension(t.plays, t.subscription_events).select("user_id", "user_key")
    root = session.run_folder(session.storage_root(spark), "subscriptions")
    path = f"{root}/fact_subscriptions"
    for _ in range(2):
        incoming = subs.subscription_facts(t.subscription_events).join(users, "user_id")
        if files.table_exists(spark, path):
            incoming = incoming.join(
                spark.read.parquet(path).select(*subs.EVENT_KEY), subs.EVENT_KEY, "left_anti"
            )
        incoming.write.mode("append").partitionBy("date_id").parquet(path)
    return spark.read.parquet(path).select("date_id", "user_id", "event_type", "plan_type", "event_at")


def fact_dropped_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays a full backfill leaves out of the fact, counted by reason (outside the load
    range, unknown track, unknown artist), for reconciling the fact with the raw log."""
    t = _tables(spark, folder)
    artists = scd2.build_history(t.artist_snapshots).select("artist_id", "is_current")
    tracks = t.track_meta.select("track_id").distinct()
    dims = wh.Dimensions(artists=artists, tracks=tracks, users=t.plays.select("user_id"))
    return wh.dropped_plays(t.plays, dims, PERIOD_START, PERIOD_END)


def plays_day_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact partitioned by day, ordered by artist then time, with column statistics and
    a bloom filter on user_id for point lookups; returns the stored rows."""
    t = _tables(spark, folder)
    path = f"{session.run_folder(session.storage_root(spark), 'layout')}/fact_streams"
    (
        fact_plays(t)
        .repartitionByRange("date_id", "artist_id", "listened_at")
        .sortWithinPartitions("date_id", "artist_id", "listened_at")
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .option("parquet.statistics.truncate.length", "64")
        .partitionBy("date_id")
        .parquet(path)
    )
    return spark.read.parquet(path).select(*wh.FACT_COLUMNS)


# ----------------------------------------------------------------------------------------------
# audience marts


def daily_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return wh.daily_artist_listeners(fact_plays(t), _history(t))


def monthly_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return wh.monthly_artist_listeners(fact_plays(_tables(spark, folder)))


def artist_dau_mau(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return store_mart(spark, "artist_dau_mau", wh.artist_dau_mau(fact_plays(t), _history(t)))


def artist_dau_mau_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and monthly listeners per artist, over plays that any version of the artist covers.

    A later snapshot may rename an artist, but changes no number of an earlier month.
    """
    t = _tables(spark, folder)
    history = _history(t)
    began = history.groupBy(F.col("artist_id").alias("known_artist")).agg(F.min("valid_from").alias("began"))
    # As in qualifying_plays, artists are looked up before tracks.
    covered = t.plays.join(began, (F.col("artist_id") == F.col("known_artist")) & (utc_day("listened_at") >= F.col("began")), "left_semi")
    return wh.artist_dau_mau(_of_known_tracks(covered, t.track_meta), history)


def retention_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Do users who start on a paid plan come back more often?"""
    t = _tables(spark, folder)
    return wh.retention_by_plan(fact_plays(t), t.subscription_events)


def genre_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Which genres are heard, month by month? Stored as the genre mart."""
    t = _tables(spark, folder)
    first = catalogue.deduplicate_tracks(t.catalog_tracks).select("track_id", missing_to_null("track_genre").alias("track_genre"))
    return store_mart(spark, "genre_listening", wh.genre_listening(fact_plays(t), first))


def artist_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date, how many artists opened, closed or kept a version."""
    t = _tables(spark, folder)
    return scd2.snapshot_changes(t.artist_snapshots)


def user_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return wh.user_active_days(fact_plays(_tables(spark, folder)))


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return wh.user_cohorts(fact_plays(_tables(spark, folder)))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    mart = wh.user_retention(fact_plays(_tables(spark, folder)))
    return store_mart(spark, "user_retention", mart)


def user_retention_date_key(spark: SparkSession, folder: str) -> DataFrame:
    return wh.user_retention(fact_plays(_tables(spark, folder)), date_math="key")


def track_completion(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    # The mart needs only the tracks' latest attributes, not their keys.
    tracks = wh.latest_track_rows(t.track_meta)
    mart = wh.track_completion(fact_plays(t), _history(t), tracks)
    stored = store_mart(spark, "top_tracks", mart)
    return stored.orderBy(F.col("total_streams").desc(), "track_id", "artist_name")


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return store_mart(spark, "conversion_funnel", subs.conversion_funnel(subs.subscription_facts(t.subscription_events)))


# ----------------------------------------------------------------------------------------------
# whole runs


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse job over the raw tables; returns the play fact rows."""
    t = _tables(spark, folder)
    root = f"{session.storage_root(spark)}/warehouse_refresh"
    return wh.refresh_warehouse(
        spark, t.plays, t.artist_snapshots, t.track_meta, t.subscription_events, root
    )


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each stage of the catalogue job and of the play fact load."""
    from cadenza.plans import catalogue_job

    t = _tables(spark, folder)
    counts = catalogue_job.stage_counts(t.catalog_tracks, t.chart_songs, t.watch_terms)
    plays = [("plays_read", t.plays), ("facts_loaded", fact_plays(t))]
    return counts.unionByName(catalogue_job.count_stages(plays))


def warehouse_daily_increment(spark: SparkSession, folder: str, run_day: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Build the warehouse from what had arrived a day before ``run_day``, then do that day's run.

    On the first of a month the run also applies the new artist snapshot.
    """
    t = _tables(spark, folder)
    root = session.run_folder(session.storage_root(spark), "warehouse_daily")
    before, load_day = run_day - dt.timedelta(days=2), run_day - dt.timedelta(days=1)

    def arrived(last: dt.date) -> list[DataFrame]:
        by = lambda df: df.where(F.col("loaded_at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
        snapshots = t.artist_snapshots.where(F.col("snapshot_date") <= F.lit(last))
        return [by(t.plays), snapshots, by(t.track_meta), by(t.subscription_events)]

    wh.refresh_warehouse(spark, *arrived(before), root, PERIOD_START, before)
    plays, _, tracks, events = arrived(load_day)
    return wh.daily_increment(spark, plays, t.artist_snapshots, tracks, events, root, run_day)
