"""Approximate reports stay inside their stated error bounds; sampling is fair and repeatable."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.functions.dates import utc_day
from cadenza.plans import sketches
from cadenza.sources.raw import read_table

from .conftest import data_dir


@pytest.fixture(scope="module")
def plays(spark):
    return read_table(spark, data_dir("sf0.01"), "plays")


def test_artist_mau_within_five_percent(plays):
    approx = sketches.approx_artist_mau(plays)
    day = utc_day("listened_at")
    exact = plays.groupBy(
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"), "artist_id"
    ).agg(F.count_distinct("user_id").alias("exact"))
    joined = exact.join(approx, ["year", "month", "artist_id"], "full").toPandas()
    assert joined["approx_listeners"].notna().all() and joined["exact"].notna().all()
    assert ((joined["approx_listeners"] - joined["exact"]).abs() <= 0.05 * joined["exact"]).all()


def test_track_listeners_within_five_percent(plays):
    approx = sketches.approx_track_listeners(plays)
    exact = plays.groupBy("track_id").agg(F.count_distinct("user_id").alias("exact"))
    joined = exact.join(approx, "track_id", "full").toPandas()
    assert len(joined) == exact.count()
    assert ((joined["approx_listeners"] - joined["exact"]).abs() <= 0.05 * joined["exact"]).all()


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, start=1):
        if i >= need - 1e-9:
            return v
    return values[-1]


def test_duration_quantiles_within_rank_error(plays):
    got = sketches.duration_quantiles(plays).toPandas().set_index("track_id")
    durations = (
        plays.where("duration_ms IS NOT NULL").select("track_id", "duration_ms").toPandas()
        .groupby("track_id")["duration_ms"].apply(list)
    )
    assert set(got.index) == set(durations.index)
    for track, values in durations.items():
        row = got.loc[track]
        assert row["n"] == len(values)
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms")]:
            lo = _exact_quantile(values, max(q - 0.01, 0))
            hi = _exact_quantile(values, min(q + 0.01, 1))
            assert lo <= row[col] <= hi, (track, q, row[col], lo, hi)


def test_heavy_hitters_respect_thresholds(plays):
    got = sketches.heavy_hitter_tracks(plays).toPandas()
    day = utc_day("listened_at")
    counts = plays.groupBy(
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"), "track_id"
    ).count().toPandas()
    totals = counts.groupby(["year", "month"])["count"].sum().rename("N").reset_index()
    counts = counts.merge(totals, on=["year", "month"])
    must = counts[counts["count"] >= 0.01 * counts["N"]]
    never = counts[counts["count"] < 0.005 * counts["N"]]
    keys = set(map(tuple, got[["year", "month", "track_id"]].values))
    assert set(map(tuple, must[["year", "month", "track_id"]].values)) <= keys
    assert not keys & set(map(tuple, never[["year", "month", "track_id"]].values))
    merged = got.merge(counts, on=["year", "month", "track_id"])
    assert ((merged["est_plays"] - merged["count"]).abs() <= 0.001 * merged["N"]).all()


def test_sample_size_per_artist_within_bound(plays):
    sample = sketches.play_sample_by_artist(plays, 0.01, seed=3)
    n = plays.groupBy("artist_id").count().toPandas().set_index("artist_id")["count"]
    k = sample.groupBy("artist_id").count().toPandas().set_index("artist_id")["count"]
    k = k.reindex(n.index, fill_value=0)
    bound = 3 * (0.0099 * n).apply(math.sqrt) + 1
    assert ((k - 0.01 * n).abs() <= bound).all()


def test_sample_is_repeatable_unchanged_and_seed_dependent(plays):
    a = sketches.play_sample_by_artist(plays, 0.01, seed=3)
    b = sketches.play_sample_by_artist(plays, 0.01, seed=3)
    c = sketches.play_sample_by_artist(plays, 0.01, seed=4)

    def ids(df):
        return {r[0] for r in df.select("stream_id").collect()}

    assert ids(a) == ids(b)
    assert ids(a) != ids(c)
    assert a.subtract(plays).isEmpty()
    assert a.count() == len(ids(a))


def test_sample_spreads_a_heavy_artist_over_slices(spark):
    # Made-up plays: one artist with 200,000 plays and a small one with 50.
    rows = pd.DataFrame(
        {
            "stream_id": range(200_050),
            "artist_id": ["big"] * 200_000 + ["small"] * 50,
        }
    )
    df = spark.createDataFrame(rows)
    sample = sketches.play_sample_by_artist(df, 0.01, seed=1)
    counts = dict(sample.groupBy("artist_id").count().collect())
    assert abs(counts["big"] - 2000) <= 3 * math.sqrt(0.0099 * 200_000) + 1
    assert abs(counts.get("small", 0) - 0.5) <= 3 * math.sqrt(0.0099 * 50) + 1


def test_sample_spreads_the_plays_of_a_popular_artist(spark, monkeypatch):
    plays = spark.range(20_000).selectExpr("id AS stream_id", "IF(id % 4 = 0, concat('a', id % 100), 'popular') AS artist_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more artists than Spark broadcasts by itself
    try:
        sample = sketches.play_sample_by_artist(plays)
        plan = sample._jdf.queryExecution().executedPlan().toString()
        picked = sample.where("artist_id = 'popular'").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(artist_id#\d+, _slice#", plan)
    assert abs(picked - 150) <= 3 * (0.0099 * 15_000) ** 0.5 + 1
