"""Artist profile reports from the monthly snapshots, and the versioned artist dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import utc_day
from cadenza.operators import scd2
from cadenza.operators.dedup import dedupe_plays, keep_first
from cadenza.operators.matching import name_terms, terms_of_kind

PROFILE_COLUMNS = [
    "artist_id", "artist_name", "followers", "popularity", "monthly_listeners", "verified",
    "snapshot_date",
]


def latest_artist_profiles(snapshots: DataFrame) -> DataFrame:
    """Each artist's row with the greatest snapshot_date (text exactly as stored)."""
    snaps = scd2.one_row_per_snapshot(snapshots)
    return keep_first(snaps, ["artist_id"], [F.col("snapshot_date").desc()]).select(*PROFILE_COLUMNS)


def artist_follower_growth(snapshots: DataFrame) -> DataFrame:
    """Change in followers and popularity between each artist's consecutive snapshots."""
    snaps = scd2.one_row_per_snapshot(snapshots)
    w = Window.partitionBy("artist_id").orderBy("snapshot_date")
    return (
        snaps.select(
            "artist_id",
            "snapshot_date",
            F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
            "followers",
            (F.col("followers") - F.lag("followers").over(w)).alias("follower_change"),
            "popularity",
            (F.col("popularity").cast("int") - F.lag("popularity").over(w).cast("int")).alias(
                "popularity_change"
            ),
        )
        .where(F.col("prev_snapshot_date").isNotNull())
    )


def artist_history(snapshots: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The versioned artist dimension from all snapshots, with stable keys."""
    return scd2.with_artist_keys(scd2.build_history(snapshots), existing)


def plays_with_artist_version(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Every play with the artist version valid on its UTC day (NULLs when none was)."""
    p = plays.select("stream_id", "artist_id", utc_day("listened_at").alias("play_date"))
    h = history.select(
        F.col("artist_id").alias("_aid"), "artist_name", "followers", "popularity", "verified",
        "valid_from", "valid_to",
    )
    cond = (
        (p["artist_id"] == h["_aid"])
        & (h["valid_from"] <= p["play_date"])
        & (h["valid_to"].isNull() | (p["play_date"] <= h["valid_to"]))
    )
    return p.join(h, cond, "left").select(
        "stream_id", "artist_id", "play_date", "artist_name", "followers", "popularity",
        "verified", "valid_from",
    )


def artist_term_matches(profiles: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """(artist_id, term) for every artist whose lower-cased name contains an artist term."""
    terms = terms_of_kind(watch_terms, "artist")
    named = profiles.select("artist_id", F.lower("artist_name").alias("name"))
    return named.join(name_terms(named.select("name"), terms), "name").select("artist_id", "term")


def watchlist_listening(plays: DataFrame, snapshots: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Monthly listeners, plays and distinct artists per watched artist term."""
    matches = artist_term_matches(latest_artist_profiles(snapshots), watch_terms)
    p = dedupe_plays(plays).withColumn("day", utc_day("listened_at"))
    # One row per artist, month and listener before meeting the (small) match table.
    per_user = p.groupBy(
        "artist_id",
        F.year("day").cast("int").alias("year"),
        F.month("day").cast("int").alias("month"),
        "user_id",
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_user.join(matches, "artist_id")
    return joined.groupBy("term", "year", "month").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.sum("n").cast("bigint").alias("plays"),
        F.count_distinct("artist_id").alias("artists"),
    )


# ----------------------------------------------------------------------------------------------
# runnable reports


def _tables(spark, folder):
    from cadenza import session
    from cadenza.sources.raw import RawTables

    session.prepare(spark)
    return RawTables(spark, folder)


def run_latest_artist_profiles(spark, folder):
    return latest_artist_profiles(_tables(spark, folder).artist_snapshots)


def run_artist_follower_growth(spark, folder):
    return artist_follower_growth(_tables(spark, folder).artist_snapshots)


def run_artist_history(spark, folder):
    return artist_history(_tables(spark, folder).artist_snapshots)


def run_plays_with_artist_version(spark, folder):
    t = _tables(spark, folder)
    return plays_with_artist_version(t.plays, scd2.build_history(t.artist_snapshots))


def run_watchlist_listening(spark, folder):
    t = _tables(spark, folder)
    return watchlist_listening(t.plays, t.artist_snapshots, t.watch_terms)
