"""Alerts for trials that pass 30 days without a premium start, kept up from the subscription stream.

Each user's first trial and premium starts are keyed state with a timer. Time moves with the arrival of
events from anyone, so a trial lapses even if its user sends nothing more. A late event may withdraw an
alert or replace it; the table of changes holds all of that, and its latest row of a user counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadenza import session
from cadenza.functions.dates import PERIOD_END
from cadenza.sources import files
from cadenza.sources.raw import SUBSCRIPTION_EVENTS
from cadenza.streaming.plays import file_stream, run_to_end

#: How long after its start a trial lapses, in microseconds.
TRIAL_US = 30 * 24 * 3600 * 1_000_000
#: How much later than others an event's delivery may reach the stream. Older deliveries are left out.
DISORDER = "1 day"

CHANGES = "user_id string, change bigint, trial_us bigint"
#: First trial, premium starts, the trial an alert is out for, and the number of changes written.
STATE = "trial_us bigint, premium_us array<bigint>, alerted_us bigint, changes bigint"


def _watch(known_until_us: int):
    """The state function: one row for each alert raised, replaced or (null trial) withdrawn."""

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        trial, premiums, alerted, changes = state.get if state.exists else (None, [], None, 0)
        premiums = set(premiums)
        for rows in batches:  # none when the timer has run out
            # A user has few events. Plain lists take far less time than selecting rows of such small tables.
            events = list(zip(rows["event_type"].tolist(), rows["event_us"].tolist()))
            trials = [at for kind, at in events if kind == "trial_start"]
            trial = min(trials + [trial] if trial is not None else trials, default=None)
            premiums.update(at for kind, at in events if kind == "premium_start")
        if trial is None and not premiums:
            return
        now = max(state.getCurrentWatermarkMs() * 1000, known_until_us)
        open_trial = trial is not None and not any(trial < p <= trial + TRIAL_US for p in premiums)
        lapsed = trial if open_trial and trial + TRIAL_US < now else None
        changed = lapsed != alerted
        state.update((trial, sorted(premiums), lapsed, changes + changed))
        if open_trial and lapsed is None:
            state.setTimeoutTimestamp((trial + TRIAL_US) // 1000 + 1)
        if changed:
            yield pd.DataFrame({"user_id": [key[0]], "change": [changes + 1], "trial_us": pd.array([lapsed], "Int64")})

    return watch


def start_trial_watch(
    spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str,
    known_until: dt.datetime | None = None, max_files_per_trigger: int | None = None,
):
    """Write the changes of alerts below ``out``; returns the query.

    ``known_until`` is for a log that is complete up to then: trials that lapsed before it needn't wait
    for later arrivals.
    """
    events = file_stream(spark, SUBSCRIPTION_EVENTS, source, pattern, max_files_per_trigger)
    # Events of other types go along, because their arrival moves time too.
    marks = events.withWatermark("loaded_at", DISORDER).select("user_id", "event_type", F.unix_micros("event_at").alias("event_us"), "loaded_at")
    until = int(known_until.timestamp()) * 1_000_000 if known_until else 0
    changes = marks.groupBy("user_id").applyInPandasWithState(
        _watch(until), CHANGES, STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def lapsed_trials(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand: one row per user."""
    latest = spark.read.schema(CHANGES).parquet(f"{out}/batch=*").groupBy("user_id").agg(F.max_by("trial_us", "change").alias("trial_us"))
    return latest.where("trial_us IS NOT NULL").select(
        "user_id", F.timestamp_micros("trial_us").alias("trial_started_at"), F.timestamp_micros(F.col("trial_us") + TRIAL_US).alias("lapsed_at"))


def trial_lapse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Which trials lapsed by the end of the period covered by the log?"""
    session.prepare(spark)
    out = session.run_folder(session.storage_root(spark), "trial_alerts")
    checkpoint = session.run_folder(session.checkpoint_root(spark), "trial_alerts")
    end = dt.datetime.combine(PERIOD_END + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    run_to_end(start_trial_watch(spark, *files.stream_source(spark, folder, "subscription_events"), out, checkpoint, end))
    return lapsed_trials(spark, out).where(F.col("lapsed_at") < F.lit(end))
