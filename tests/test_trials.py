"""Trial alerts as events arrive: timers, late events and restarts. All events here are made up for the tests."""

import datetime as dt
import shutil

import pytest

from cadenza import session
from cadenza.sources.raw import SUBSCRIPTION_EVENTS
from cadenza.streaming import trials
from cadenza.streaming.plays import run_to_end

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def deliver(spark, tmp_path):
    """Delivers (user, event type, day of the event, day of its arrival) and returns the alerts that stand."""
    session.prepare(spark)
    (tmp_path / "incoming").mkdir()

    def deliver(*events):
        name = f"part-{len(list((tmp_path / 'incoming').iterdir())):02d}"
        rows = [(user, kind, START + at * DAY, "premium", START + arrived * DAY) for user, kind, at, arrived in events]
        spark.createDataFrame(rows, SUBSCRIPTION_EVENTS).coalesce(1).write.parquet(str(tmp_path / name))
        shutil.copy(next((tmp_path / name).glob("*.parquet")), tmp_path / "incoming" / f"{name}.parquet")
        run_to_end(trials.start_trial_watch(spark, str(tmp_path / "incoming"), "*.parquet", str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        found = trials.lapsed_trials(spark, str(tmp_path / "out")).selectExpr("user_id", "unix_seconds(trial_started_at) s", "unix_seconds(lapsed_at) e").collect()
        assert all(r.e - r.s == 30 * 86400 for r in found)
        return {r.user_id: (r.s - START.timestamp()) / 86400 for r in found}

    return deliver


def test_alerts_follow_time_and_late_events(deliver):
    assert deliver(("ann", "trial_start", 5, 5), ("bob", "trial_start", 6, 6), ("bob", "premium_start", 36, 36)) == {}
    # Nothing more comes from ann, but time moves on with an event of someone else.
    assert deliver(("cat", "premium_cancel", 40, 40)) == {"ann": 5}
    # An earlier trial of ann arrives late, and so does the trial that bob's premium came too late for.
    assert deliver(("ann", "trial_start", 3, 41), ("bob", "trial_start", 5, 41), ("cat", "Trial_Start", 1, 41)) == {"ann": 3, "bob": 5}
    # Repeated events change nothing; a late premium start withdraws an alert.
    assert deliver(("ann", "trial_start", 3, 42), ("ann", "trial_start", 5, 42), ("bob", "premium_start", 20, 42)) == {"ann": 3}
