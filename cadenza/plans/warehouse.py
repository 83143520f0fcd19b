"""The listening warehouse: calendar, dimensions, facts and the audience marts.

Layers are Parquet tables below a root folder: ``raw/``, ``dw/`` and ``mart/``. Dimensions are
rewritten as new versions beside the old ones and switched only after a successful write and
check (``VersionedTable``); the play fact is partitioned by ``date_id`` and loaded per day with
dynamic partition overwrite, so a re-run or a restart replaces whole days and never doubles rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.dates import (
    PERIOD_END,
    PERIOD_START,
    date_id,
    timestamp_range_filter,
    utc_day,
)
from cadenza.functions.numbers import percent
from cadenza.operators import quality, scd2
from cadenza.operators.dedup import keep_first
from cadenza.operators.keys import assign_keys
from cadenza.plans import subscriptions as subs
from cadenza.sources import files
from cadenza.sources.raw import ARTIST_SNAPSHOTS

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

FACT_COLUMNS = [
    "date_id", "user_id", "track_id", "artist_id", "listened_at", "duration_ms", "completed",
    "source",
]

TRACK_DIM_COLUMNS = [
    "track_key", "track_id", "artist_id", "artist_key", "track_name", "album_name",
    "release_date", "duration_ms", "explicit", "danceability", "energy", "valence", "tempo",
]

USER_DIM_COLUMNS = [
    "user_key", "user_id", "country_code", "device_type", "plan_type", "first_seen_date",
    "last_seen_date",
]


# ----------------------------------------------------------------------------------------------
# calendar


def date_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, pad: int = 9
) -> DataFrame:
    """One row per day: key, date, year, quarter, month, padded month name, ISO week, day of week
    (Sunday = 0), padded day name and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    dow = (F.dayofweek(d) - 1).cast("smallint")
    return days.select(
        date_id(d).alias("date_id"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.rpad(F.date_format(d, "MMMM"), pad, " ").alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), pad, " ").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


# ----------------------------------------------------------------------------------------------
# column defaults


def column_defaults(now: dt.datetime) -> dict[str, dict[str, object]]:
    """Values the warehouse tables give to columns a load leaves out, per table."""
    today = now.date()
    return {
        "raw.streams": {"loaded_at": now},
        "raw.artists": {"verified": False, "loaded_at": now},
        "raw.tracks": {"loaded_at": now},
        "raw.user_subscriptions": {"loaded_at": now},
        "dw.dim_artist": {"valid_from": today, "is_current": True},
        "dw.dim_user": {"plan_type": "free"},
    }


def apply_defaults(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Add the table's defaulted columns that ``df`` omits; columns it carries keep their values,
    explicit NULLs included. The clock is a parameter so that loads are repeatable."""
    missing = {
        name: F.lit(value)
        for name, value in column_defaults(now)[table].items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def load_artist_deliveries(deliveries: list[DataFrame], path: str, now: dt.datetime) -> None:
    """Append artist deliveries to the raw artist table, in one job.

    A column that a delivery omits gets the table's default, or NULL where it has none.
    """
    complete = [
        apply_defaults(d, "raw.artists", now).select(
            *(F.col(f.name) if f.name in {*d.columns, *column_defaults(now)["raw.artists"]} else F.lit(None).cast(f.dataType).alias(f.name)
              for f in ARTIST_SNAPSHOTS))
        for d in deliveries
    ]
    reduce(DataFrame.unionByName, complete).write.mode("append").parquet(path)


# ----------------------------------------------------------------------------------------------
# dimensions


def latest_track_rows(track_meta: DataFrame) -> DataFrame:
    """Each track's latest delivery (greatest loaded_at)."""
    return keep_first(track_meta, ["track_id"], [F.col("loaded_at").desc()])


def track_dimension(
    track_meta: DataFrame, artist_dim: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """One row per delivered track with its latest delivery and its artist's current key."""
    latest = latest_track_rows(track_meta)
    current = artist_dim.where("is_current").select("artist_id", "artist_key")
    tracks = latest.join(current, "artist_id", "left")
    keyed = assign_keys(
        tracks, ["track_id"], "track_key",
        existing.select("track_id", "track_key") if existing is not None else None,
    )
    return keyed.select(*TRACK_DIM_COLUMNS)


def user_dimension(
    plays: DataFrame, subscription_events: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """One row per user of either log: play dates, latest country and device, latest plan."""
    last_play = F.struct("listened_at", "stream_id")
    play_stats = plays.groupBy("user_id").agg(
        F.min(utc_day("listened_at")).alias("first_seen_date"),
        F.max(utc_day("listened_at")).alias("last_seen_date"),
        F.max_by(F.struct("country_code", "device_type"), last_play).alias("_last"),
    )
    plans = (
        subscription_events.where(F.col("plan_type").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by("plan_type", F.struct("event_at", "plan_type")).alias("_plan"))
    )
    users = play_stats.join(plans, "user_id", "full").select(
        "user_id",
        F.col("_last.country_code").alias("country_code"),
        F.col("_last.device_type").alias("device_type"),
        F.coalesce("_plan", F.lit("free")).alias("plan_type"),
        "first_seen_date",
        "last_seen_date",
    )
    # Users known only from subscriptions also belong to the dimension.
    only_subs = subscription_events.select("user_id").distinct().join(users, "user_id", "left_anti")
    users = users.unionByName(only_subs, allowMissingColumns=True).withColumn(
        "plan_type", F.coalesce("plan_type", F.lit("free"))
    )
    keyed = assign_keys(
        users, ["user_id"], "user_key",
        existing.select("user_id", "user_key") if existing is not None else None,
    )
    return keyed.select(*USER_DIM_COLUMNS)


@dataclass
class Dimensions:
    artists: DataFrame
    tracks: DataFrame
    users: DataFrame


def build_dimensions(
    plays: DataFrame, snapshots: DataFrame, track_meta: DataFrame, subscription_events: DataFrame
) -> Dimensions:
    """Dimension plans (not yet stored)."""
    artists = scd2.with_artist_keys(scd2.build_history(snapshots))
    return Dimensions(
        artists=artists,
        tracks=track_dimension(track_meta, artists),
        users=user_dimension(plays, subscription_events),
    )


def store_dimensions(dims: Dimensions, folder: str) -> Dimensions:
    """Write the dimensions below ``folder`` and return them read back.

    Keys are fixed once stored, and every later fact job reads the stored tables instead of
    recomputing them from the logs.
    """
    spark = dims.artists.sparkSession
    out = {}
    for name in ("artists", "tracks", "users"):
        path = f"{folder}/dim_{name}"
        files.write_table(getattr(dims, name), path)
        out[name] = spark.read.parquet(path)
    return Dimensions(**out)


# ----------------------------------------------------------------------------------------------
# play fact


def resolve_plays(plays: DataFrame, dims: Dimensions, start: dt.date, end: dt.date) -> DataFrame:
    """Plays of UTC days ``start``..``end`` with user, track and current artist keys.

    Plays with an unknown track or artist are dropped (inner joins). The natural ids stay on
    the rows so reports need no join back.
    """
    p = plays.where(timestamp_range_filter("listened_at", start, end))
    artists = dims.artists.where("is_current").select("artist_id", "artist_key")
    tracks = dims.tracks.select("track_id", "track_key")
    users = dims.users.select("user_id", "user_key")
    return (
        p.join(tracks, "track_id")
        .join(artists, "artist_id")
        .join(users, "user_id")
        .select(
            date_id(utc_day("listened_at")).alias("date_id"),
            "user_key", "track_key", "artist_key",
            "user_id", "track_id", "artist_id",
            "listened_at", "duration_ms", "completed", "source", "stream_id",
        )
    )


def dropped_plays(plays: DataFrame, dims: Dimensions, start: dt.date, end: dt.date) -> DataFrame:
    """Counts of plays left out of the fact, by reason (first failing rule)."""
    tracks = dims.tracks.select("track_id").withColumn("_t", F.lit(True))
    artists = dims.artists.where("is_current").select("artist_id").withColumn("_a", F.lit(True))
    in_range = timestamp_range_filter("listened_at", start, end)
    # Plays are counted first, so that a track and artist are looked up once, not once a play.
    counted = plays.groupBy("track_id", "artist_id", in_range.alias("_in_range")).agg(F.count(F.lit(1)).alias("plays"))
    tagged = counted.join(tracks, "track_id", "left").join(artists, "artist_id", "left")
    reason = (
        F.when(~F.col("_in_range"), F.lit("outside_load_range"))
        .when(F.col("_t").isNull(), F.lit("unknown_track"))
        .when(F.col("_a").isNull(), F.lit("unknown_artist"))
    )
    return (
        tagged.select(reason.alias("reason"), "plays")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("plays").alias("plays"))
    )


def fact_rows(resolved: DataFrame) -> DataFrame:
    """The stored fact columns (keys) of resolved plays."""
    return resolved.select(
        "date_id", "user_key", "track_key", "artist_key", "listened_at", "duration_ms",
        "completed", "source", "stream_id", "user_id", "track_id", "artist_id",
    )


def with_natural_ids(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS)


def write_fact_days(fact: DataFrame, path: str, replace_all: bool = False) -> None:
    """Replace the ``date_id`` partitions present in ``fact``, or with ``replace_all`` the table."""
    (
        # Rebalancing splits a large day over several tasks by its measured size, without a
        # sampling pass over the resolved plays, so a day is written as a few ordered files.
        fact.hint("rebalance", F.col("date_id"))
        .sortWithinPartitions("date_id", "artist_id", "listened_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("date_id")
        .parquet(path)
    )


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def month_chunks(start: dt.date, end: dt.date, months: int = 1) -> list[tuple[dt.date, dt.date]]:
    """Consecutive ranges of ``months`` calendar months covering ``start``..``end``."""
    chunks, lo = [], start
    while lo <= end:
        nxt = lo.replace(day=1)
        for _ in range(months):
            nxt = (nxt + dt.timedelta(days=32)).replace(day=1)
        hi = min(end, nxt - dt.timedelta(days=1))
        chunks.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return chunks


LOAD_LOG_SCHEMA = T.StructType([T.StructField("date_id", T.IntegerType())])


def completed_days(spark: SparkSession, log_path: str) -> set[int]:
    """Days recorded as loaded; the log is a small table with one row per day."""
    if not files.table_exists(spark, log_path):
        return set()
    return {r[0] for r in spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path).collect()}


def backfill_fact(
    plays: DataFrame,
    dims: Dimensions,
    fact_path: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    stop_after_chunks: int | None = None,
    months_per_job: int = 3,
    resume: bool = False,
) -> int:
    """Load every day of ``start``..``end`` into the fact, ``months_per_job`` months per job.

    Each job overwrites its days' partitions and, only after its commit, appends those days to
    the load log ``<fact_path>_log``. The log belongs to one run: a new run replaces the fact and
    the log, whatever they hold. With ``resume``, a stopped run over the same input goes on: it
    skips logged days and redoes the rest, and since a job replaces whole partitions, an
    interrupted job leaves nothing that survives the redo. Returns the number of jobs run.
    """
    spark = plays.sparkSession
    log_path = f"{fact_path}_log"
    done = completed_days(spark, log_path) if resume else set()
    if not resume:  # from here on, a stop leaves a run that can be resumed
        spark.createDataFrame([], LOAD_LOG_SCHEMA).write.mode("overwrite").parquet(log_path)
    jobs = 0
    for lo, hi in month_chunks(start, end, months_per_job):
        keys = [int(d.strftime("%Y%m%d")) for d in days_between(lo, hi)]
        if all(k in done for k in keys):
            continue
        if stop_after_chunks is not None and jobs >= stop_after_chunks:
            break
        write_fact_days(fact_rows(resolve_plays(plays, dims, lo, hi)), fact_path, replace_all=not done and not jobs)
        spark.createDataFrame([(k,) for k in keys if k not in done], LOAD_LOG_SCHEMA).write.mode(
            "append"
        ).parquet(log_path)
        jobs += 1
    return jobs


def load_fact_day(
    plays: DataFrame, dims: Dimensions, fact_path: str, day: dt.date, staging: str
) -> DataFrame:
    """Append one UTC day of plays, skipping plays whose (listened_at, user) is already loaded.

    The batch is first written to ``staging`` (a fresh folder), then appended to the day's
    partition; the staged rows are returned, so the result does not change when the fact does.
    Only the partition of ``day`` is read and written.
    """
    spark = plays.sparkSession
    key = int(day.strftime("%Y%m%d"))
    batch = fact_rows(resolve_plays(plays, dims, day, day))
    if files.table_exists(spark, fact_path):
        loaded = spark.read.parquet(fact_path).where(F.col("date_id") == key).select(
            "listened_at", "user_key"
        )
        batch = batch.join(loaded, ["listened_at", "user_key"], "left_anti")
    batch.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("append").partitionBy("date_id").parquet(fact_path)
    return staged


# ----------------------------------------------------------------------------------------------
# audience marts over the play fact (natural ids on the rows)


def _current_names(artist_dim: DataFrame) -> DataFrame:
    return artist_dim.where("is_current").select("artist_id", "artist_name")


def _user_artist_days(fact: DataFrame) -> DataFrame:
    """Plays reduced once to (day, artist, listener) with summed durations."""
    return fact.groupBy("date_id", "artist_id", "user_id").agg(
        F.sum(F.col("duration_ms").cast("bigint")).alias("ms")
    )


def daily_artist_listeners(fact: DataFrame, artist_dim: DataFrame) -> DataFrame:
    """Per day and artist: distinct listeners and hours (NULL when no duration is known)."""
    daily = _user_artist_days(fact).groupBy("date_id", "artist_id").agg(
        F.count(F.lit(1)).alias("dau"),
        (F.sum("ms").cast("double") / 3_600_000.0).alias("listening_hours"),
    )
    return daily.join(_current_names(artist_dim), "artist_id", "left").select(
        "date_id", "artist_id", "artist_name", "dau", "listening_hours"
    )


def monthly_artist_listeners(fact: DataFrame) -> DataFrame:
    """Per calendar month and artist: distinct listeners."""
    return fact.groupBy(
        (F.col("date_id") / 10000).cast("int").alias("year"),
        ((F.col("date_id") / 100).cast("int") % 100).cast("int").alias("month"),
        "artist_id",
    ).agg(F.count_distinct("user_id").alias("mau"))


def artist_dau_mau(fact: DataFrame, artist_dim: DataFrame) -> DataFrame:
    """Daily listeners, hours, the month's listeners and their ratio (percent) per artist-day.

    Every play of ``fact`` counts, under whichever version of its artist; only the name is that
    of the current version.
    """
    # The days on which a listener heard an artist in a month are the bits of one number. So a listener
    # is shuffled once a month, not once a day, and the same rows give both counts.
    listeners = fact.groupBy((F.col("date_id") / 100).cast("int").alias("month_id"), "artist_id", "user_id").agg(
        F.expr("bit_or(shiftleft(1L, date_id % 100))").alias("days"))
    per_day = F.array(*(F.count_if(F.getbit("days", F.lit(day)) == 1) for day in range(32)))
    monthly = listeners.groupBy("month_id", "artist_id").agg(F.count("user_id").alias("mau"), per_day.alias("dau"))
    counts = monthly.select("month_id", "artist_id", "mau", F.posexplode("dau").alias("day", "dau")).where("dau > 0")
    hours = fact.groupBy("date_id", "artist_id").agg(
        (F.sum(F.col("duration_ms").cast("bigint")).cast("double") / 3_600_000.0).alias("listening_hours"))
    counted = counts.withColumn("date_id", F.col("month_id") * 100 + F.col("day")).join(hours, ["date_id", "artist_id"])
    return counted.join(_current_names(artist_dim), "artist_id", "left").select(
        "date_id", "artist_id", "artist_name", "dau", "listening_hours", "mau",
        percent("dau", "mau").alias("dau_mau_ratio"),
    )


def user_active_days(fact: DataFrame) -> DataFrame:
    return fact.select("user_id", "date_id").distinct()


def user_cohorts(fact: DataFrame) -> DataFrame:
    """Each listener's first play day and the size of that day's cohort."""
    firsts = fact.groupBy("user_id").agg(F.min("date_id").alias("cohort_date_id"))
    sizes = firsts.groupBy("cohort_date_id").agg(F.count(F.lit(1)).alias("cohort_size"))
    return firsts.join(sizes, "cohort_date_id").select("user_id", "cohort_date_id", "cohort_size")


def _cohort_days(fact: DataFrame) -> DataFrame:
    """Each listener's active days with the first of them."""
    first = F.min("date_id").over(Window.partitionBy("user_id"))
    return user_active_days(fact).withColumn("cohort_date_id", first)


def _retained(days: DataFrame, by: list[str], max_days: int = 30, date_math: str = "calendar") -> DataFrame:
    if date_math == "key":
        offset = F.col("date_id") - F.col("cohort_date_id")
    else:
        as_date = lambda c: F.to_date(F.col(c).cast("string"), "yyyyMMdd")
        offset = F.datediff(as_date("date_id"), as_date("cohort_date_id"))
    counted = (
        days.withColumn("days_since_first", offset.cast("int")).where(F.col("days_since_first").between(0, max_days))
        .groupBy(*by, "days_since_first").agg(F.count(F.lit(1)).alias("retained_users"))
    )
    # Everyone is active on the first day, so offset 0 counts the whole cohort.
    size = F.max(F.when(F.col("days_since_first") == 0, F.col("retained_users"))).over(Window.partitionBy(*by))
    return counted.withColumn("cohort_size", size).select(
        *by, "days_since_first", "retained_users", "cohort_size", percent("retained_users", "cohort_size").alias("retention_rate"))


def user_retention(fact: DataFrame, max_days: int = 30, date_math: str = "calendar") -> DataFrame:
    """Share of each daily cohort active on each of the next ``max_days`` days.

    ``date_math="key"`` reproduces offsets taken as differences of yyyymmdd numbers.
    """
    return _retained(_cohort_days(fact), ["cohort_date_id"], max_days, date_math)


def retention_by_plan(fact: DataFrame, subscription_events: DataFrame) -> DataFrame:
    """Daily cohort retention split by the plan each user held at the end of their first day.

    The plan is that of the latest subscription event up to then that names one, else ``free``.
    """
    days = _cohort_days(fact)
    firsts = days.where("date_id = cohort_date_id").select("user_id", "cohort_date_id")
    events = subscription_events.where("plan_type IS NOT NULL").select("user_id", "plan_type", "event_at", date_id(utc_day("event_at")).alias("event_day"))
    plans = (
        events.join(firsts, "user_id").where("event_day <= cohort_date_id")
        .groupBy("user_id").agg(F.max_by("plan_type", F.struct("event_at", "plan_type")).alias("plan_type"))
    )
    planned = days.join(plans, "user_id", "left").fillna("free", "plan_type")
    return _retained(planned, ["cohort_date_id", "plan_type"])


def genre_listening(fact: DataFrame, tracks: DataFrame) -> DataFrame:
    """Monthly listeners, plays, completion and hours per genre; ``tracks`` has a genre per track."""
    year, month = (F.col("date_id") / 10000).cast("int"), ((F.col("date_id") / 100).cast("int") % 100).cast("int")
    heard = fact.groupBy(year.alias("year"), month.alias("month"), "track_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("completed")).alias("done"), F.sum(F.col("duration_ms").cast("bigint")).alias("ms"))
    return (
        heard.join(tracks.where("track_genre IS NOT NULL").select("track_id", "track_genre"), "track_id")
        .groupBy("year", "month", "track_genre").agg(
            F.count_distinct("user_id").alias("listeners"), F.sum("n").cast("bigint").alias("plays"),
            F.sum("done").cast("bigint").alias("_done"), (F.sum("ms").cast("double") / 3_600_000.0).alias("hours"))
        .select("year", "month", "track_genre", "listeners", "plays", percent("_done", "plays").alias("completion_rate"), "hours")
    )


def track_completion(fact: DataFrame, artist_dim: DataFrame, track_dim: DataFrame) -> DataFrame:
    """Per track and credited artist name: plays, completed plays, rate and sound profile."""
    per_pair = fact.groupBy("track_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("completed")).alias("done")
    )
    named = per_pair.join(_current_names(artist_dim), "artist_id", "left")
    tracks = track_dim.select("track_id", "track_name", "release_date", "danceability", "energy")
    rows = named.join(tracks, "track_id", "left").groupBy(
        "track_id", "artist_name", "track_name", "release_date", "danceability", "energy"
    ).agg(
        F.sum("n").cast("bigint").alias("total_streams"),
        F.sum("done").cast("bigint").alias("completed_streams"),
    )
    return rows.select(
        "track_id", "track_name", "artist_name", "release_date", "total_streams",
        "completed_streams",
        percent("completed_streams", "total_streams").alias("completion_rate"),
        F.col("danceability").cast("double").alias("avg_danceability"),
        F.col("energy").cast("double").alias("avg_energy"),
    ).orderBy(F.col("total_streams").desc(), "track_id", "artist_name")


# ----------------------------------------------------------------------------------------------
# versioned tables


class VersionedTable:
    """A table rewritten as a new version folder and switched to only after success.

    ``<path>/v=<n>`` holds version n. ``<path>/_versions`` lists the finished ones, and readers
    use the latest. Writing a version never touches the one being read, and finishing it adds a
    row, so that a stop at any point leaves a current version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int | None:
        if not files.table_exists(self.spark, f"{self.path}/_versions"):
            return None
        return self.spark.read.parquet(f"{self.path}/_versions").agg(F.max("version")).first()[0]

    def folder(self, version: int | None) -> str:
        if version is None:
            raise FileNotFoundError(self.path)
        return f"{self.path}/v={version}"

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def finish(self, version: int) -> None:
        """Make a completely written version the current one."""
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder(self.current_version()))

    def replace(self, df: DataFrame, checks=()) -> int:
        """Write ``df`` as a new version, run ``checks`` on what was written, then switch."""
        v = self.next_version()
        df.write.mode("overwrite").parquet(self.folder(v))
        written = self.spark.read.parquet(self.folder(v))
        for check in checks:
            check(written)
        self.finish(v)
        return v


def require_clean_dimension(keys: list[str], required: list[str]):
    """A check that fails when ``keys`` repeat or ``required`` columns hold NULLs."""

    def check(df: DataFrame) -> None:
        dup = quality.check_unique(df, keys)
        if not dup.isEmpty():
            raise ValueError(f"duplicate keys {keys}: {dup.limit(5).collect()}")
        nulls = quality.check_not_null(df, required).where("null_rows > 0")
        if not nulls.isEmpty():
            raise ValueError(f"required columns hold NULLs: {nulls.collect()}")

    return check


def current_only_one(df: DataFrame) -> None:
    dup = quality.check_unique(df.where("is_current"), ["artist_id"])
    if not dup.isEmpty():
        raise ValueError("more than one current row per artist")


# ----------------------------------------------------------------------------------------------
# whole warehouse run


@dataclass
class Warehouse:
    """Paths of the warehouse layers below one root."""

    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def dw(self, name: str) -> str:
        return f"{self.root}/dw/{name}"

    def mart(self, name: str) -> str:
        return f"{self.root}/mart/{name}"

    def materialize(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Store ``df`` as table ``name`` of the ``raw``, ``dw`` or ``mart`` layer, replacing the
        previous build, and return the stored table."""
        if layer not in ("raw", "dw", "mart"):
            raise ValueError(f"unknown layer {layer}")
        path = f"{self.root}/{layer}/{name}"
        files.write_table(df, path, partition_by)
        return df.sparkSession.read.parquet(path)


def refresh_warehouse(
    spark: SparkSession,
    plays: DataFrame,
    snapshots: DataFrame,
    track_meta: DataFrame,
    subscription_events: DataFrame,
    root: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Calendar, dimensions, facts, checks and the four marts; returns the play fact rows.

    Re-running on the same inputs rewrites identical tables: dimension keys are kept from the
    previous version, fact days are replaced whole, marts are rebuilt from the fact.
    """
    wh = Warehouse(root)
    for name, df in [
        ("plays", plays), ("artist_snapshots", snapshots), ("track_meta", track_meta),
        ("subscription_events", subscription_events),
    ]:
        files.write_table(df, wh.raw(name))
    plays = spark.read.parquet(wh.raw("plays"))
    snapshots = spark.read.parquet(wh.raw("artist_snapshots"))
    track_meta = spark.read.parquet(wh.raw("track_meta"))
    subscription_events = spark.read.parquet(wh.raw("subscription_events"))

    calendar = VersionedTable(spark, wh.dw("dim_date"))
    calendar.replace(date_dimension(spark), [require_clean_dimension(["date_id"], ["date_id", "full_date"])])

    artist_table = VersionedTable(spark, wh.dw("dim_artist"))
    previous = artist_table.read() if artist_table.current_version() else None
    artists = scd2.with_artist_keys(
        scd2.build_history(snapshots),
        previous.select("artist_id", "valid_from", "artist_key") if previous is not None else None,
    )
    artist_table.replace(
        artists,
        [require_clean_dimension(["artist_key"], ["artist_key", "artist_id", "artist_name", "valid_from"]),
         current_only_one],
    )
    artists = artist_table.read()

    track_table = VersionedTable(spark, wh.dw("dim_track"))
    prev_tracks = track_table.read() if track_table.current_version() else None
    track_table.replace(
        track_dimension(track_meta, artists, prev_tracks),
        [require_clean_dimension(["track_key"], ["track_key", "track_id"]),
         require_clean_dimension(["track_id"], ["track_id"])],
    )
    user_table = VersionedTable(spark, wh.dw("dim_user"))
    prev_users = user_table.read() if user_table.current_version() else None
    user_table.replace(
        user_dimension(plays, subscription_events, prev_users),
        [require_clean_dimension(["user_key"], ["user_key", "user_id"]),
         require_clean_dimension(["user_id"], ["user_id"])],
    )
    dims = Dimensions(artists, track_table.read(), user_table.read())

    # Each refresh loads every day again, into a version of its own.
    facts = VersionedTable(spark, wh.dw("fact_streams"))
    version = facts.next_version()
    backfill_fact(plays, dims, facts.folder(version), start, end)
    facts.finish(version)
    files.write_table(dropped_plays(plays, dims, start, end), wh.dw("fact_streams_dropped"))
    sub_facts = subs.subscription_facts(subscription_events).join(
        dims.users.select("user_id", "user_key"), "user_id"
    )
    files.write_table(sub_facts, wh.dw("fact_subscriptions"), ["date_id"])
    store_marts(spark, wh, dims)
    return with_natural_ids(facts.read())


def store_marts(spark: SparkSession, wh: Warehouse, dims: Dimensions, but: tuple[str, ...] = ()) -> dict[str, int]:
    """Rebuild the four audience marts, or those not in ``but``, from the current facts; returns the rows of each."""
    fact = VersionedTable(spark, wh.dw("fact_streams")).read()
    marts = {
        "artist_dau_mau": artist_dau_mau(fact, dims.artists),
        "user_retention": user_retention(fact),
        "conversion_funnel": subs.conversion_funnel(spark.read.parquet(wh.dw("fact_subscriptions"))),
        "top_tracks": track_completion(fact, dims.artists, dims.tracks),
    }
    for name in but:
        del marts[name]
    for name, mart in marts.items():
        files.write_table(mart, wh.mart(name))
    return {name: spark.read.parquet(wh.mart(name)).count() for name in marts}


# ----------------------------------------------------------------------------------------------
# scheduled daily run


def daily_increment(
    spark: SparkSession,
    plays: DataFrame,
    snapshots: DataFrame,
    track_meta: DataFrame,
    subscription_events: DataFrame,
    root: str,
    run_day: dt.date,
    start: dt.date = PERIOD_START,
) -> DataFrame:
    """The scheduled run on ``run_day`` over a warehouse built by ``refresh_warehouse``.

    The tables hold all that has arrived so far. The run applies the artist snapshot of the day,
    if any, and refreshes the track and user dimensions, keeping their keys. It then loads again
    the listening days that yesterday's arrivals belong to, however late they came, and the days
    with plays of tracks or artists that were unknown until now. Subscription events that aren't
    in their fact yet are added. Last, the marts are rebuilt from the facts, as new names and
    late plays may change any of their rows. Everything ends as a full build over the same tables
    would leave it. Returns one row per table with the rows it wrote.
    """
    wh, load_day = Warehouse(root), run_day - dt.timedelta(days=1)
    artist_table, track_table, user_table = (VersionedTable(spark, wh.dw(f"dim_{n}")) for n in ("artist", "track", "user"))
    old_artists, old_tracks = artist_table.read(), track_table.read()
    todays = snapshots.where(F.col("snapshot_date") == F.lit(run_day))
    if not todays.isEmpty():
        artist_table.replace(
            scd2.apply_snapshot(old_artists, todays, run_day),
            [require_clean_dimension(["artist_key"], ["artist_key", "artist_id", "valid_from"]), current_only_one],
        )
    track_table.replace(
        track_dimension(track_meta, artist_table.read(), old_tracks),
        [require_clean_dimension(["track_key"], ["track_key", "track_id"])],
    )
    user_table.replace(
        user_dimension(plays, subscription_events, user_table.read()),
        [require_clean_dimension(["user_key"], ["user_key", "user_id"])],
    )
    dims = Dimensions(artist_table.read(), track_table.read(), user_table.read())

    valid = plays.where(timestamp_range_filter("listened_at", start, load_day))
    new_tracks = dims.tracks.select("track_id").join(old_tracks, "track_id", "left_anti")
    new_artists = dims.artists.select("artist_id").join(old_artists, "artist_id", "left_anti").distinct()
    late = (
        valid.where(timestamp_range_filter("loaded_at", load_day, load_day)).select("listened_at")
        .unionByName(valid.join(new_tracks, "track_id", "left_semi").select("listened_at"))
        .unionByName(valid.join(new_artists, "artist_id", "left_semi").select("listened_at"))
        .select(utc_day("listened_at").alias("day")).distinct()
    )
    fact_table = VersionedTable(spark, wh.dw("fact_streams"))
    fact_path = fact_table.folder(fact_table.current_version())
    # At most one row per day of the period, so the days may be named in the plan.
    days = sorted(r.day for r in late.collect())
    again = fact_rows(resolve_plays(plays, dims, start, load_day)).where(F.col("date_id").isin([int(d.strftime("%Y%m%d")) for d in days]))
    if days:
        again = again.where(timestamp_range_filter("listened_at", days[0], days[-1]))
        write_fact_days(again, fact_path)

    sub_path = wh.dw("fact_subscriptions")
    loaded = spark.read.parquet(sub_path).select(*subs.EVENT_KEY)
    new_events = subs.subscription_facts(subscription_events).join(loaded, subs.EVENT_KEY, "left_anti")
    staged = f"{root}/_incoming/subscriptions-{run_day:%Y%m%d}"
    new_events.join(dims.users.select("user_id", "user_key"), "user_id").write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("append").partitionBy("date_id").parquet(sub_path)

    log = {"dim_artist": dims.artists.count(), "dim_track": dims.tracks.count(), "dim_user": dims.users.count(),
           "fact_streams": again.count(), "fact_subscriptions": spark.read.parquet(staged).count(), **store_marts(spark, wh, dims)}
    return spark.createDataFrame(list(log.items()), "step string, rows long")


def dau_mau_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other figures, beside the old figures."""
    figures = {"dau": "dau", "mau": "mau", "hours": "listening_hours"}
    before = old.select("date_id", "artist_id", *(F.col(c).alias(f"old_{name}") for name, c in figures.items()))
    after = new.select("date_id", "artist_id", *(F.col(c).alias(f"new_{name}") for name, c in figures.items()))
    same = F.lit(True)
    for name in figures:
        same &= F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return after.join(before, ["date_id", "artist_id"], "left").where(~same).select(
        "date_id", "artist_id", *(f"{age}_{name}" for name in figures for age in ("old", "new")))


def latest_dau_mau_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the last catch-up of late plays changed in the DAU/MAU mart."""
    return VersionedTable(spark, Warehouse(root).mart("artist_dau_mau_changes")).read()


def restate_dau_mau(spark: SparkSession, root: str, late: DataFrame, version: int) -> DataFrame:
    """Correct the stored DAU/MAU mart for ``late`` plays that its fact has now; returns what changed.

    A play changes the figures of its artist in its month and no others, so only these are counted
    again, from the days of those months. Changes and corrected rows are stored under ``version``
    before the mart is replaced: after a stop, the same call puts them in place and returns them.
    Without late plays the mart stays as it is, and both lists are empty.
    """
    wh = Warehouse(root)
    changes, corrected = (VersionedTable(spark, wh.mart(f"artist_dau_mau_{name}")) for name in ("changes", "corrected"))
    if late.isEmpty():
        if changes.current_version() != version:
            none = spark.read.parquet(wh.mart("artist_dau_mau")).where("false")
            none.write.mode("overwrite").parquet(corrected.folder(version))
            dau_mau_changes(none, none).write.mode("overwrite").parquet(changes.folder(version))
            changes.finish(version)
        return spark.read.parquet(changes.folder(version))
    if changes.current_version() != version:
        month = (F.col("date_id") / 100).cast("int")
        touched = late.select(month.alias("month_id"), "artist_id").distinct()
        # At most one row per month of the period, so the months may be named in the plan.
        months = [r[0] for r in touched.select("month_id").distinct().collect()]
        of_touched = lambda rows, how: rows.withColumn("month_id", month).join(touched, ["month_id", "artist_id"], how).drop("month_id")
        plays = VersionedTable(spark, wh.dw("fact_streams")).read().where(month.isin(months))
        old = spark.read.parquet(wh.mart("artist_dau_mau"))
        new = artist_dau_mau(of_touched(plays, "left_semi"), VersionedTable(spark, wh.dw("dim_artist")).read())
        of_touched(old, "left_anti").select(*old.columns).unionByName(new).write.mode("overwrite").parquet(corrected.folder(version))
        dau_mau_changes(old, spark.read.parquet(corrected.folder(version))).write.mode("overwrite").parquet(changes.folder(version))
        changes.finish(version)
    files.write_table(spark.read.parquet(corrected.folder(version)), wh.mart("artist_dau_mau"))
    return spark.read.parquet(changes.folder(version))


def catch_up_late_plays(
    spark: SparkSession, plays: DataFrame, subscription_events: DataFrame, root: str,
    start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
) -> DataFrame:
    """Add the plays that a warehouse's fact lacks, each to its own listening day; returns them.

    A play is skipped when the fact has one of the same listener and time. The DAU/MAU mart is
    corrected, and its changes are kept beside it; the other marts are rebuilt from the larger
    fact. Where no play is late, fact and marts stay as they are. The late plays are stored before any is added, and added by their
    ``stream_id``, so that a run started again after a stop ends as one uninterrupted run.
    """
    wh = Warehouse(root)
    late, added = (VersionedTable(spark, wh.dw(name)) for name in ("late_plays", "late_plays_added"))
    artists, tracks, users, facts = (VersionedTable(spark, wh.dw(n)) for n in ("dim_artist", "dim_track", "dim_user", "fact_streams"))
    fact_path = facts.folder(facts.current_version())
    unfinished = late.current_version() != added.current_version()
    if not unfinished:
        users.replace(user_dimension(plays, subscription_events, users.read()), [require_clean_dimension(["user_key"], ["user_key", "user_id"])])
        # Loaded plays are left out first, so that only late ones are looked up in the dimensions.
        loaded = spark.read.parquet(fact_path).select("listened_at", "user_id")
        new = plays.join(loaded, ["listened_at", "user_id"], "left_anti")
        late.replace(fact_rows(resolve_plays(new, Dimensions(artists.read(), tracks.read(), users.read()), start, end)))
    missing = late.read()
    if unfinished:  # the stopped run may have added them already
        there = spark.read.parquet(fact_path).select("date_id", "stream_id")
        missing = missing.join(there, ["date_id", "stream_id"], "left_anti")
    if not late.read().isEmpty():
        missing.hint("rebalance", F.col("date_id")).write.mode("append").partitionBy("date_id").parquet(fact_path)
    restate_dau_mau(spark, root, late.read(), late.current_version())
    if not late.read().isEmpty():
        store_marts(spark, wh, Dimensions(artists.read(), tracks.read(), users.read()), but=("artist_dau_mau",))
    added.finish(late.current_version())
    return with_natural_ids(late.read())
