"""Approximate reports for very large play logs, and reproducible per-artist sampling.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): small groups are kept as
an exact list of hashed ids, large ones as 2^14 registers (about 0.8% standard error), and
sketches merge, so they can also be stored and combined across days. Quantiles use the
Greenwald-Khanna summary behind ``percentile_approx``. Both aggregate partially on every
executor, so a heavy artist or track is summarised before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import utc_day

#: log2 of the HLL sketch's register count; 14 gives about 0.8% standard error.
HLL_LG_K = 14

#: percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_artist_mau(plays: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct listeners per UTC calendar month and artist."""
    day = utc_day("listened_at")
    return plays.groupBy(
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"), "artist_id"
    ).agg(approx_distinct("user_id", lg_k).alias("approx_listeners"))


def approx_track_listeners(plays: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct lifetime listeners per track."""
    return plays.groupBy("track_id").agg(approx_distinct("user_id", lg_k).alias("approx_listeners"))


def duration_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per track: exact count and approximate median and 90th percentile of listened duration."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    return (
        plays.where(F.col("duration_ms").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "track_id", "n", F.col("_q")[0].cast("int").alias("p50_ms"),
            F.col("_q")[1].cast("int").alias("p90_ms"),
        )
    )


def heavy_hitter_tracks(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks with at least ``share`` of their month's plays.

    Counting per (month, track) with map-side partial aggregation is exact and costs one shuffle
    of already-combined counts, so it is used instead of a count sketch; the month totals are one
    row per month.
    """
    day = utc_day("listened_at")
    counts = plays.groupBy(
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"), "track_id"
    ).agg(F.count(F.lit(1)).alias("est_plays"))
    totals = counts.groupBy("year", "month").agg(F.sum("est_plays").alias("_month_plays"))
    return (
        counts.join(F.broadcast(totals), ["year", "month"])
        .where(F.col("est_plays") >= F.col("_month_plays") * F.lit(share))
        .select("year", "month", "track_id", "est_plays")
    )


def play_sample_by_artist(plays: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each artist's plays.

    Every play gets a pseudo-random rank from a hash of (seed, stream_id). An artist's plays are
    split by that hash into ``ceil(sqrt(n) / 64)`` slices, so a very heavy artist is spread over
    many tasks; each slice keeps the ``fraction * slice size`` plays with the lowest ranks.
    That number is rounded up or down by a hash of the seed, the artist and the slice, so that on
    average it is exact and the plays of small artists are as likely to be drawn as any.
    """
    u = F.xxhash64(F.lit(seed), F.col("stream_id"))
    sizes = plays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n"))
    # Only artists with over 64 * 64 plays have more than one slice. They are few enough to be broadcast,
    # whereas a shuffle by artist would bring all plays of a heavy one together.
    heavy = sizes.where(F.col("_n") > 64 * 64)
    slices = F.coalesce(F.ceil(F.sqrt(F.col("_n")) / 64), F.lit(1)).cast("long")
    ranked = (
        plays.where("artist_id IS NOT NULL").join(F.broadcast(heavy), "artist_id", "left")
        .withColumn("_u", u)
        .withColumn("_slice", F.pmod(F.xxhash64(F.col("_u")), slices))
    )
    w = Window.partitionBy("artist_id", "_slice")
    ordered = w.orderBy("_u", "stream_id")
    chance = F.pmod(F.xxhash64(F.lit(seed), "artist_id", "_slice"), F.lit(1_000_003)) / 1_000_003
    picked = (
        ranked.withColumn("_k", F.floor(F.count(F.lit(1)).over(w) * F.lit(fraction) + chance))
        .withColumn("_r", F.row_number().over(ordered))
        .where(F.col("_r") <= F.col("_k"))
    )
    return picked.select(*plays.columns)


# ----------------------------------------------------------------------------------------------
# runnable reports


def _plays(spark, folder):
    from cadenza import session
    from cadenza.sources.raw import read_table

    session.prepare(spark)
    return read_table(spark, folder, "plays")


def run_approx_artist_mau(spark, folder):
    return approx_artist_mau(_plays(spark, folder))


def run_approx_track_listeners(spark, folder):
    return approx_track_listeners(_plays(spark, folder))


def run_duration_quantiles(spark, folder):
    return duration_quantiles(_plays(spark, folder))


def run_heavy_hitter_tracks(spark, folder):
    return heavy_hitter_tracks(_plays(spark, folder))


def run_play_sample_by_artist(spark, folder):
    return play_sample_by_artist(_plays(spark, folder))
