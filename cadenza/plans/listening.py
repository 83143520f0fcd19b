"""Listening reports over the raw play log.

Most reports first drop redelivered copies (``dedupe_plays``) and then aggregate. Plans are
written so that a very heavy listener or artist never ends up whole in one task:

* aggregations shuffle on their full grouping key after a map-side partial aggregate;
* joins to dimension-like tables happen after plays were reduced to one row per join key;
* per-listener ordering (sessions) is computed per listener *and hour*, with a small
  carry-over step between hours, instead of one window over all of a listener's plays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import PERIOD_END, PERIOD_START, timestamp_range_filter, utc_day
from cadenza.functions.numbers import percent
from cadenza.functions.text import strip_space
from cadenza.operators.dedup import dedupe_plays, keep_first

#: Inactivity that ends a listening session.
SESSION_GAP = dt.timedelta(minutes=30)


def _norm(c: str) -> Column:
    return strip_space(F.lower(F.col(c)))


def _year_month(day: Column) -> list[Column]:
    return [F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")]


def in_period(plays: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Plays whose UTC day lies in ``start``..``end`` (pushed to the Parquet scan)."""
    return plays.where(timestamp_range_filter("listened_at", start, end))


def artist_country_reach(plays: DataFrame) -> DataFrame:
    """Per artist, month and country (as stored): distinct listeners and plays."""
    p = dedupe_plays(plays).withColumn("day", utc_day("listened_at"))
    return p.groupBy("artist_id", *_year_month(F.col("day")), "country_code").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def source_device_mix(plays: DataFrame) -> DataFrame:
    """Monthly plays and completion by normalised source and device."""
    p = dedupe_plays(plays).withColumn("day", utc_day("listened_at"))
    agg = p.groupBy(
        *_year_month(F.col("day")),
        _norm("source").alias("source"),
        _norm("device_type").alias("device_type"),
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("completed")).alias("completed_plays"),
    )
    return agg.withColumn("completion_rate", percent("completed_plays", "plays"))


def completion_by_hour(plays: DataFrame) -> DataFrame:
    """Completion rate by UTC hour of day and normalised source."""
    p = dedupe_plays(plays)
    agg = p.groupBy(
        F.hour("listened_at").cast("int").alias("hour"), _norm("source").alias("source")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("completed")).alias("completed_plays"),
    )
    return agg.withColumn("completion_rate", percent("completed_plays", "plays"))


def user_daily_listening(plays: DataFrame) -> DataFrame:
    """Per listener and UTC day: plays, distinct tracks, minutes and completed plays."""
    p = dedupe_plays(plays)
    return p.groupBy("user_id", utc_day("listened_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        (F.sum(F.coalesce(F.col("duration_ms").cast("bigint"), F.lit(0))).cast("double") / 60000.0).alias(
            "minutes"
        ),
        F.count_if(F.col("completed")).alias("completed_plays"),
    )


def top_tracks_per_artist(plays: DataFrame, k: int = 3) -> DataFrame:
    """Each artist's ``k`` most played tracks (ties by track_id)."""
    counts = dedupe_plays(plays).groupBy("artist_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("artist_id").orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return (
        counts.withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("artist_id", F.col("place").cast("int"), "track_id", "plays")
    )


def track_weekly_trend(plays: DataFrame) -> DataFrame:
    """Weekly plays per track (Monday weeks) beside the previous week's plays."""
    p = in_period(dedupe_plays(plays))
    weekly = p.groupBy(
        "track_id", F.date_trunc("week", "listened_at").cast("date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("track_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_plays = F.lag("plays").over(w)
    return weekly.select(
        "track_id",
        "week_start",
        "plays",
        F.when(prev_week == F.date_sub("week_start", 7), prev_plays)
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("prev_week_plays"),
    ).withColumn("change", F.col("plays") - F.col("prev_week_plays"))


def listening_sessions(plays: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Split each listener's plays into sessions separated by more than ``gap`` of silence."""
    return sessions_of(dedupe_plays(plays), gap)


def sessions_of(p: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of already deduplicated plays.

    A play opens a session when the previous play of the same listener started more than
    ``gap`` earlier. Plays are first joined to parts of sessions inside (listener, hour) slots, so
    no task sorts more than one listener-hour of plays, however heavy the listener. Then only the
    parts, a few for each active hour, are brought together by listener and joined to sessions.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)

    def numbered(rows: DataFrame, by: list[str], start: str, end: str, name: str) -> DataFrame:
        """``rows`` with a number that grows where more than ``gap`` lies between the last ``end`` and ``start``."""
        order = Window.partitionBy(*by).orderBy(start)
        silence = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        opened = rows.withColumn("_opens", (silence > gap_us).cast("int"))
        return opened.withColumn(name, F.coalesce(F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))

    p = p.where("user_id IS NOT NULL AND listened_at IS NOT NULL").select(
        "user_id", F.date_trunc("hour", "listened_at").alias("_slot"), "listened_at", "track_id", "duration_ms")
    parts = numbered(p, ["user_id", "_slot"], "listened_at", "listened_at", "_part").groupBy("user_id", "_slot", "_part").agg(
        F.min("listened_at").alias("_start"), F.max("listened_at").alias("_end"), F.count(F.lit(1)).alias("_plays"),
        F.collect_set("track_id").alias("_tracks"),
        F.sum(F.coalesce(F.col("duration_ms").cast("bigint"), F.lit(0))).alias("_ms"))
    # A row for each track of a part; the part's sums are taken from its first row.
    tracks = numbered(parts, ["user_id"], "_start", "_end", "_session").select(
        "user_id", "_session", "_start", "_end", "_plays", "_ms", F.posexplode_outer("_tracks").alias("_at", "_track"))
    once = lambda column: F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col(column)).otherwise(0)).cast("bigint")
    return tracks.groupBy("user_id", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        once("_plays").alias("plays"),
        F.count_distinct("_track").alias("distinct_tracks"),
        once("_ms").alias("listened_ms"),
    ).drop("_session")


def calendar_days(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` (a bounded, parameter-sized table)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def rolling_weekly_listeners(
    plays: DataFrame, first_day: dt.date = dt.date(2024, 1, 7), last_day: dt.date = PERIOD_END
) -> DataFrame:
    """Per day: distinct listeners that day and over the seven days ending that day."""
    active = in_period(plays).select("user_id", utc_day("listened_at").alias("active_day")).distinct()
    # An active day counts until its week ends or the listener's next active day takes over, so
    # that nobody is counted twice on a day and the counts combine before they are shuffled.
    next_day = F.lead("active_day").over(Window.partitionBy("user_id").orderBy("active_day"))
    last_day_counted = F.least(F.date_add("active_day", 6), F.date_sub(next_day, 1))
    counts = (
        active.select("active_day", last_day_counted.alias("until"))
        .select("active_day", F.explode(F.sequence("active_day", "until")).alias("day"))
        .groupBy("day")
        .agg(F.count_if(F.col("day") == F.col("active_day")).alias("daily_listeners"), F.count("*").alias("weekly_listeners"))
    )
    days = calendar_days(plays.sparkSession, first_day, last_day)
    return days.join(counts, "day", "left").fillna(0, ["daily_listeners", "weekly_listeners"])


def new_vs_returning_listeners(plays: DataFrame) -> DataFrame:
    """Per day: listeners playing for the first time and listeners who had played before."""
    active = in_period(plays).select("user_id", utc_day("listened_at").alias("day")).distinct()
    w = Window.partitionBy("user_id")
    active = active.withColumn("_first", F.min("day").over(w))
    return active.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("_first")).alias("new_listeners"),
        F.count_if(F.col("day") != F.col("_first")).alias("returning_listeners"),
    )


def lapsed_listeners(
    plays: DataFrame, as_of: dt.date = PERIOD_END, gap_days: int = 30
) -> DataFrame:
    """Listeners whose last play day is before ``as_of - gap_days``."""
    p = in_period(dedupe_plays(plays), PERIOD_START, as_of)
    per_user = p.groupBy("user_id").agg(
        F.max(utc_day("listened_at")).alias("last_play_date"), F.count(F.lit(1)).alias("plays")
    )
    cutoff = as_of - dt.timedelta(days=gap_days)
    return per_user.where(F.col("last_play_date") < F.lit(cutoff)).select(
        "user_id",
        "last_play_date",
        "plays",
        F.datediff(F.lit(as_of), F.col("last_play_date")).cast("int").alias("days_inactive"),
    )


def duplicate_play_report(plays: DataFrame) -> DataFrame:
    """Play identities carried by two or more raw rows."""
    return (
        plays.groupBy("user_id", "track_id", "listened_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("stream_id").alias("first_stream_id"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


#: Arrival lag buckets: (name, lower bound in seconds, upper bound in seconds or None).
LAG_BUCKETS = [("on_time", 0, 3600), ("late", 3600, 86400), ("very_late", 86400, None)]


def lag_bucket(loaded_at: Column, listened_at: Column) -> tuple[Column, Column]:
    """(bucket name, lag in whole seconds truncated toward zero) of one play."""
    lag_us = F.unix_micros(loaded_at) - F.unix_micros(listened_at)
    bucket = (
        F.when(lag_us < 0, F.lit("early"))
        .when(lag_us < 3600 * 1_000_000, F.lit("on_time"))
        .when(lag_us < 86400 * 1_000_000, F.lit("late"))
        .otherwise(F.lit("very_late"))
    )
    seconds = F.when(lag_us >= 0, F.floor(lag_us / 1_000_000)).otherwise(
        F.ceil(lag_us / 1_000_000)
    )
    return bucket, seconds.cast("bigint")


def late_play_report(plays: DataFrame) -> DataFrame:
    """Per UTC load day and lag bucket: plays and the largest lag in seconds."""
    bucket, seconds = lag_bucket(F.col("loaded_at"), F.col("listened_at"))
    return plays.groupBy(
        utc_day("loaded_at").alias("load_date"), bucket.alias("lag_bucket")
    ).agg(F.count(F.lit(1)).alias("plays"), F.max(seconds).alias("max_lag_seconds"))


def latest_tracks(track_meta: DataFrame) -> DataFrame:
    """Each track's latest delivery (greatest loaded_at)."""
    return keep_first(track_meta, ["track_id"], [F.col("loaded_at").desc()])


def explicit_listening_share(plays: DataFrame, track_meta: DataFrame) -> DataFrame:
    """Per country and month: share of plays that were of explicit tracks."""
    p = in_period(dedupe_plays(plays)).withColumn("day", utc_day("listened_at"))
    # Reduce plays to one row per track, country and month before joining track attributes.
    per_track = p.groupBy("track_id", "country_code", *_year_month(F.col("day"))).agg(
        F.count(F.lit(1)).alias("n")
    )
    flags = latest_tracks(track_meta).select("track_id", "explicit").where(
        F.col("explicit").isNotNull()
    )
    joined = per_track.join(flags, "track_id")
    agg = joined.groupBy("country_code", "year", "month").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.sum(F.when(F.col("explicit"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(
            "explicit_plays"
        ),
    )
    return agg.withColumn("explicit_share", percent("explicit_plays", "plays"))


def plan_periods(subscription_events: DataFrame) -> DataFrame:
    """Per user, periods during which a plan held: from an event with a plan to the next one.

    Several events at one instant resolve to the greatest plan_type.
    """
    ev = (
        subscription_events.where(F.col("plan_type").isNotNull())
        .groupBy("user_id", "event_at")
        .agg(F.max("plan_type").alias("plan_type"))
    )
    w = Window.partitionBy("user_id").orderBy("event_at")
    return ev.select(
        "user_id",
        F.col("event_at").alias("valid_from"),
        F.lead("event_at").over(w).alias("valid_to"),
        "plan_type",
    )


def listening_by_plan(plays: DataFrame, subscription_events: DataFrame) -> DataFrame:
    """Monthly listeners, plays and hours split by the plan held at the moment of each play.

    The as-of lookup is an equi-join on (user, month): each plan period is listed under every
    month it overlaps, so a heavy listener's plays are spread over months and each play meets
    only the few periods of its own month.
    """
    p = in_period(dedupe_plays(plays)).select(
        "user_id",
        "listened_at",
        "duration_ms",
        F.trunc(utc_day("listened_at"), "month").alias("month_start"),
    )
    periods = plan_periods(subscription_events)
    first = F.trunc(utc_day("valid_from"), "month")
    until = F.coalesce(utc_day("valid_to"), F.lit(PERIOD_END))
    last = F.greatest(first, F.trunc(F.least(until, F.lit(PERIOD_END)), "month"))
    spans = periods.select(
        "user_id",
        "valid_from",
        "valid_to",
        "plan_type",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    cond = (
        (p["user_id"] == spans["user_id"])
        & (p["month_start"] == spans["month_start"])
        & (spans["valid_from"] <= p["listened_at"])
        & (spans["valid_to"].isNull() | (p["listened_at"] < spans["valid_to"]))
    )
    matched = p.join(spans, cond, "left").select(
        p["user_id"], p["month_start"], p["duration_ms"], spans["plan_type"]
    )
    # A play before the month's first period gets the period that was open when the month began
    # (its valid_from lies in an earlier month), which the sequence above lists for every month
    # it spans; a play with no earlier period at all is on the free plan.
    matched = matched.withColumn("plan_type", F.coalesce("plan_type", F.lit("free")))
    return matched.groupBy(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        "plan_type",
    ).agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(F.col("duration_ms").cast("double") / 3_600_000.0), F.lit(0.0)).alias(
            "hours"
        ),
    )


# ----------------------------------------------------------------------------------------------
# runnable reports: (session, folder of raw tables) -> DataFrame


def _tables(spark, folder):
    from cadenza import session
    from cadenza.sources.raw import RawTables

    session.prepare(spark)
    return RawTables(spark, folder)


def run_artist_country_reach(spark, folder):
    return artist_country_reach(_tables(spark, folder).plays)


def run_source_device_mix(spark, folder):
    return source_device_mix(_tables(spark, folder).plays)


def run_completion_by_hour(spark, folder):
    return completion_by_hour(_tables(spark, folder).plays)


def run_user_daily_listening(spark, folder):
    return user_daily_listening(_tables(spark, folder).plays)


def run_top_tracks_per_artist(spark, folder):
    return top_tracks_per_artist(_tables(spark, folder).plays)


def run_track_weekly_trend(spark, folder):
    return track_weekly_trend(_tables(spark, folder).plays)


def run_listening_sessions(spark, folder):
    return listening_sessions(_tables(spark, folder).plays)


def run_rolling_weekly_listeners(spark, folder):
    return rolling_weekly_listeners(_tables(spark, folder).plays)


def run_new_vs_returning_listeners(spark, folder):
    return new_vs_returning_listeners(_tables(spark, folder).plays)


def run_lapsed_listeners(spark, folder):
    return lapsed_listeners(_tables(spark, folder).plays)


def run_duplicate_play_report(spark, folder):
    return duplicate_play_report(_tables(spark, folder).plays)


def run_explicit_listening_share(spark, folder):
    t = _tables(spark, folder)
    return explicit_listening_share(t.plays, t.track_meta)


def run_listening_by_plan(spark, folder):
    t = _tables(spark, folder)
    return listening_by_plan(t.plays, t.subscription_events)
