"""Structured Streaming jobs over the play and subscription logs.

The play log is consumed as a file stream (new Parquet files under a folder, read with the
declared schema). Each micro-batch goes through ``foreachBatch``:

1. drop redelivered copies: inside the batch keep the smallest stream_id per play identity,
   then anti-join against the deduplicated play table. That table is partitioned by UTC play
   day, and the batch's days are named in the filter, so no other day is read - however late a
   copy arrives, it meets its original;
2. append the kept rows to the deduplicated play table; should a copy with a smaller stream_id
   come later, it is appended too and wins when the table is read. The days where that happened
   are listed, so that all others are read as they are;
3. refresh each live report for exactly what the batch touched, whether or not its rows were new: the affected day partitions
   (daily listeners, hourly track plays) are recomputed from the deduplicated table, and for
   sessions only the kept plays near the new ones are split again; the results replace their
   partitions with dynamic partition overwrite.

Progress is in the stream checkpoint. A batch that is replayed after a failure re-runs the same
steps: the join finds its rows already kept, and the report partitions of all days and listeners
in the batch are recomputed from the table, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza import session
from cadenza.functions.dates import utc_day
from cadenza.operators.dedup import PLAY_IDENTITY, keep_first
from cadenza.plans.listening import SESSION_GAP, lag_bucket, sessions_of
from cadenza.sources import files
from cadenza.sources.raw import PLAYS, SUBSCRIPTION_EVENTS

#: Inactivity that ends a session, in microseconds.
SESSION_GAP_US = int(SESSION_GAP.total_seconds() * 1_000_000)

#: Listener buckets partitioning the live session table; a batch rewrites the buckets it touches.
SESSION_BUCKETS = 128

#: Plays of one day that a task takes at a time.
DAY_SLICE = 500_000

REPORTS = ("daily_artist_listeners", "hourly_track_plays", "listening_sessions")


def file_stream(
    spark: SparkSession, schema, folder: str, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files in ``folder`` whose names match ``pattern``, read with ``schema``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def play_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The play log as a stream of new Parquet files in ``folder``."""
    return file_stream(spark, PLAYS, folder, pattern, max_files_per_trigger)


class PlayStreamTables:
    """Tables maintained by the play stream below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def kept(self) -> str:
        return f"{self.root}/plays_deduplicated"

    def report(self, name: str) -> str:
        return f"{self.root}/{name}"


def _first_copies(batch: DataFrame, slices: int) -> DataFrame:
    """One row per play, dealt by day and ``slices`` of it: all copies meet there, and it is the order in which plays are stored."""
    at = F.pmod(F.xxhash64("user_id", "track_id"), F.lit(slices))
    dealt = batch.withColumns({"play_date": utc_day("listened_at"), "_slice": at}).repartition("play_date", "_slice")
    return keep_first(dealt, [*PLAY_IDENTITY, "play_date", "_slice"], [F.col("stream_id").asc()]).drop("_slice")


def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a day column: at most one per day that a batch holds, so they may be named in a plan."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _not_kept(spark: SparkSession, first: DataFrame, kept_path: str, days: list[dt.date]) -> DataFrame:
    """Plays that aren't stored yet, or only as a copy with a larger stream_id; ``_again`` tells whether a copy may be stored."""
    identity = [*PLAY_IDENTITY, "play_date"]
    stored = spark.read.parquet(kept_path).where(F.col("play_date").isin(days)).groupBy(*identity).agg(F.min("stream_id").alias("_stored"), F.lit(True).alias("_there"))
    unknown = F.lit(False)
    for column in PLAY_IDENTITY:
        unknown |= F.col(column).isNull()
    found = first.join(stored, identity, "left").where("_stored IS NULL OR stream_id < _stored")
    return found.withColumn("_again", F.col("_there").isNotNull() | unknown).drop("_stored", "_there")


def _repeated_days(kept_path: str) -> str:
    return f"{kept_path}_repeated_days"


def _store_fresh(spark: SparkSession, arrived: DataFrame, kept_path: str, days: list[dt.date]) -> None:
    """Add what isn't stored yet. Days that get a second copy of a play are listed before it is there."""
    listed = _repeated_days(kept_path)
    if not files.table_exists(spark, kept_path):
        spark.createDataFrame([], "play_date date").write.mode("overwrite").parquet(listed)
        arrived.write.mode("append").partitionBy("play_date").parquet(kept_path)  # arrived is stored by day
        return
    fresh = _not_kept(spark, arrived, kept_path, days)
    if files.table_exists(spark, listed):
        fresh.where("_again").select("play_date").distinct().write.mode("append").parquet(listed)
    fresh.drop("_again").hint("rebalance", "play_date").write.mode("append").partitionBy("play_date").parquet(kept_path)


def kept_plays(spark: SparkSession, kept_path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The deduplicated plays, of all days or those in ``days``."""
    rows = spark.read.parquet(kept_path)
    if days is not None:
        rows = rows.where(F.col("play_date").isin(days))
    first = lambda some: keep_first(some, [*PLAY_IDENTITY, "play_date"], [F.col("stream_id").asc()])
    if not files.table_exists(spark, _repeated_days(kept_path)):  # stored before days were listed
        return first(rows)
    repeated = _values(spark.read.schema("play_date date").parquet(_repeated_days(kept_path)), "play_date")
    if not repeated:
        return rows
    listed = F.col("play_date").isNull() | F.col("play_date").isin([d for d in repeated if d])
    return rows.where(~listed).unionByName(first(rows.where(listed)))


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _refresh_daily_listeners(touched: DataFrame, path: str) -> None:
    out = touched.groupBy("play_date", "artist_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )
    _overwrite_partitions(out, path, "play_date")


def _refresh_hourly_tracks(touched: DataFrame, path: str) -> None:
    out = touched.groupBy(
        "play_date", F.date_trunc("hour", "listened_at").alias("window_start"), "track_id"
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    _overwrite_partitions(out, path, "play_date")


def _bucket(user: str = "user_id"):
    return F.pmod(F.xxhash64(F.col(user)), F.lit(SESSION_BUCKETS)).cast("int")


def _by_day(df: DataFrame, lo: str, hi: str, pad_us: int = 0) -> DataFrame:
    """``df`` with one row per UTC day touched by [lo - pad, hi + pad] (microsecond columns)."""
    first = F.to_date(F.timestamp_micros(F.col(lo) - F.lit(pad_us)))
    last = F.to_date(F.timestamp_micros(F.col(hi) + F.lit(pad_us)))
    return df.withColumn("play_date", F.explode(F.sequence(first, last)))


def _refresh_sessions(spark, kept: DataFrame, fresh: DataFrame, path: str, gap_us: int) -> None:
    """Update the session table for a batch's plays without recomputing untouched sessions.

    A new play can only change the sessions within ``gap`` of it. For each new play, those
    sessions and the play span an interval; overlapping intervals of a listener are merged, the
    kept plays inside the merged intervals are split into sessions again, and they replace the
    old sessions inside the intervals. Sessions further than ``gap`` from every new play stay as
    they are, so the result equals a full recomputation. Plays and sessions are paired on
    (listener, day), and a listener has at most a few dozen sessions a day, so no join emits
    all pairs of a heavy listener. The table is partitioned by listener bucket; a batch
    rewrites only the buckets of its listeners.
    """
    if not files.table_exists(spark, path):
        # First batch: every kept play is new, so split them all.
        _overwrite_partitions(sessions_of(kept.select(*PLAYS.fieldNames())).withColumn(
            "user_bucket", _bucket()), path, "user_bucket")
        return
    new = fresh.select("user_id", F.unix_micros("listened_at").alias("_t")).distinct()
    current = spark.read.parquet(path)
    old = current.select(
        "user_id",
        F.unix_micros("session_start").alias("_s"),
        F.unix_micros("session_end").alias("_e"),
    )
    near = (
        _by_day(old, "_s", "_e", gap_us)
        .join(new.withColumn("play_date", F.to_date(F.timestamp_micros("_t"))), ["user_id", "play_date"])
        .where((F.col("_s") - F.lit(gap_us) <= F.col("_t")) & (F.col("_t") <= F.col("_e") + F.lit(gap_us)))
        .groupBy("user_id", "_t")
        .agg(F.min("_s").alias("_smin"), F.max("_e").alias("_emax"))
    )
    spans = new.join(near, ["user_id", "_t"], "left").select(
        "user_id",
        F.least("_t", F.coalesce("_smin", "_t")).alias("_lo"),
        F.greatest("_t", F.coalesce("_emax", "_t")).alias("_hi"),
    )
    # Merge intervals of a listener that overlap or lie within ``gap`` of each other: plays that
    # close together end in one session anyway, and the merged regions are then more than
    # ``gap`` apart, so a listener has at most a few dozen of them a day.
    order = Window.partitionBy("user_id").orderBy("_lo", "_hi")
    reach = F.max("_hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn(
        "_opens", (reach.isNull() | (F.col("_lo") - reach > F.lit(gap_us))).cast("int")
    )
    spans = spans.withColumn("_group", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    regions = spans.groupBy("user_id", "_group").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    region_days = _by_day(regions, "_lo", "_hi")
    region_plays = (
        kept.where(F.col("play_date").isin(_values(region_days, "play_date")))
        .join(region_days, ["user_id", "play_date"])
        .where(F.unix_micros("listened_at").between(F.col("_lo"), F.col("_hi")))
        .select(*PLAYS.fieldNames())
    )
    rebuilt = sessions_of(region_plays).withColumn("user_bucket", _bucket())
    buckets = fresh.select(_bucket().alias("user_bucket")).distinct()
    touched = current.join(F.broadcast(buckets), "user_bucket", "left_semi").select(*current.columns)
    inside = (
        touched.withColumn("_ss", F.unix_micros("session_start"))
        .withColumn("play_date", F.to_date("session_start"))
        .join(region_days, ["user_id", "play_date"])
        .where((F.col("_ss") >= F.col("_lo")) & (F.col("_ss") <= F.col("_hi")))
        .select(*current.columns)
    )
    out = touched.exceptAll(inside).unionByName(rebuilt.select(*current.columns))
    staged = f"{path}_next"
    out.write.mode("overwrite").parquet(staged)
    _overwrite_partitions(spark.read.parquet(staged), path, "user_bucket")


def process_play_batch(spark: SparkSession, tables: PlayStreamTables, reports: tuple[str, ...]):
    """The ``foreachBatch`` function of the play stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        session.prepare(spark)
        stage = f"{tables.root}/_incoming/batch={batch_id}"
        # At most one row per day that the batch holds.
        sizes = dict(batch.groupBy(utc_day("listened_at")).count().collect())
        days = list(sizes)
        first = _first_copies(batch, max(sizes.values(), default=0) // DAY_SLICE + 1)
        first.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("play_date").parquet(stage)
        arrived = spark.read.schema(first.schema).parquet(stage)
        _store_fresh(spark, arrived, tables.kept, days)
        # What a batch touches is taken from the batch itself: after a stop at this point its
        # plays are stored already, but no report counts them yet.
        touched = kept_plays(spark, tables.kept, days)
        if "daily_artist_listeners" in reports:
            _refresh_daily_listeners(touched, tables.report("daily_artist_listeners"))
        if "hourly_track_plays" in reports:
            _refresh_hourly_tracks(touched, tables.report("hourly_track_plays"))
        if "listening_sessions" in reports:
            _refresh_sessions(spark, kept_plays(spark, tables.kept), arrived, tables.report("listening_sessions"), SESSION_GAP_US)

    return process


def start_play_stream(
    spark: SparkSession,
    source: str,
    pattern: str,
    root: str,
    checkpoint: str,
    reports: tuple[str, ...] = (),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the deduplicating play ingest (and the chosen live reports); returns the query."""
    tables = PlayStreamTables(spark, root)
    writer = (
        play_stream(spark, source, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(process_play_batch(spark, tables, reports))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query) -> None:
    """Wait until a stream has consumed everything available, then stop it."""
    query.processAllAvailable()
    query.stop()


# ----------------------------------------------------------------------------------------------
# late-arrival report: a plain streaming aggregation with checkpointed state


def late_play_stream(plays: DataFrame) -> DataFrame:
    bucket, seconds = lag_bucket(F.col("loaded_at"), F.col("listened_at"))
    return plays.groupBy(utc_day("loaded_at").alias("load_date"), bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("plays"), F.max(seconds).alias("max_lag_seconds")
    )


def start_late_play_report(spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str):
    """Keep ``out`` equal to the late-arrival report of everything consumed so far."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        late_play_stream(play_stream(spark, source, pattern))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ----------------------------------------------------------------------------------------------
# subscription events


def start_subscription_stream(
    spark: SparkSession, source: str, pattern: str, fact: str, checkpoint: str
):
    """Append each distinct (user, event type, instant) once to the subscription fact."""
    from cadenza.plans.subscriptions import EVENT_KEY, subscription_facts

    def process(batch: DataFrame, batch_id: int) -> None:
        session.prepare(spark)
        stage = f"{fact}_incoming/batch={batch_id}"
        subscription_facts(batch).write.mode("overwrite").parquet(stage)
        rows = spark.read.parquet(stage)
        if files.table_exists(spark, fact):
            loaded = spark.read.parquet(fact).where(F.col("date_id").isin(_values(rows, "date_id"))).select(*EVENT_KEY, "date_id")
            rows = rows.join(loaded, [*EVENT_KEY, "date_id"], "left_anti")
        rows.hint("rebalance", "date_id").write.mode("append").partitionBy("date_id").parquet(fact)

    return (
        file_stream(spark, SUBSCRIPTION_EVENTS, source, pattern)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ----------------------------------------------------------------------------------------------
# runnable jobs over the raw tables folder


def _run_play_stream(spark: SparkSession, folder: str, name: str, reports: tuple[str, ...]) -> PlayStreamTables:
    session.prepare(spark)
    root = session.run_folder(session.storage_root(spark), name)
    checkpoint = session.run_folder(session.checkpoint_root(spark), name)
    run_to_end(start_play_stream(spark, *files.stream_source(spark, folder, "plays"), root, checkpoint, reports))
    return PlayStreamTables(spark, root)


def plays_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_play_stream(spark, folder, "plays_stream", ())
    return kept_plays(spark, tables.kept).select(*PLAYS.fieldNames())


def live_artist_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_play_stream(spark, folder, "live_daily", ("daily_artist_listeners",))
    return spark.read.parquet(tables.report("daily_artist_listeners")).select(
        "play_date", "artist_id", "listeners", "plays"
    )


def hourly_track_plays(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_play_stream(spark, folder, "live_hourly", ("hourly_track_plays",))
    return spark.read.parquet(tables.report("hourly_track_plays")).select(
        "window_start", "track_id", "plays", "listeners"
    )


def live_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_play_stream(spark, folder, "live_sessions", ("listening_sessions",))
    return spark.read.parquet(tables.report("listening_sessions")).select(
        "user_id", "session_start", "session_end", "plays", "distinct_tracks", "listened_ms"
    )


def late_play_report(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    out = f"{session.run_folder(session.storage_root(spark), 'late_plays')}/report"
    checkpoint = session.run_folder(session.checkpoint_root(spark), "late_plays")
    run_to_end(start_late_play_report(spark, *files.stream_source(spark, folder, "plays"), out, checkpoint))
    return spark.read.parquet(out)


def subscription_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    fact = f"{session.run_folder(session.storage_root(spark), 'subscription_stream')}/fact_subscriptions"
    checkpoint = session.run_folder(session.checkpoint_root(spark), "subscription_stream")
    run_to_end(start_subscription_stream(spark, *files.stream_source(spark, folder, "subscription_events"), fact, checkpoint))
    return spark.read.parquet(fact).select("date_id", "user_id", "event_type", "plan_type", "event_at")
