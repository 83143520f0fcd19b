"""The artist dashboard: what the catalogue says about an artist beside what listeners do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import catalogue as cat
from cadenza.plans import warehouse_job
from cadenza.plans.warehouse_job import store_mart
from cadenza.sources.raw import RawTables


def listening_of_artists(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(primary_artist, plays, completion_rate, dau_mau_ratio) over the plays of catalogue tracks.

    A track belongs to its primary artist in the catalogue, whoever the play credits. The ratio is
    the mean over the artist's active days.
    """
    days = (
        fact.join(catalogue.select("track_id", "primary_artist"), "track_id")
        .groupBy("primary_artist", F.expr("date_id DIV 100").alias("month"), "date_id", "user_id")
        .agg(F.count("*").alias("plays"), F.count_if("completed").alias("completed"))
    )
    daily = days.groupBy("primary_artist", "month", "date_id").agg(
        F.count("*").alias("dau"), F.sum("plays").alias("plays"), F.sum("completed").alias("completed"))
    monthly = days.groupBy("primary_artist", "month").agg(F.count_distinct("user_id").alias("mau"))
    return daily.join(monthly, ["primary_artist", "month"]).groupBy("primary_artist").agg(
        F.sum("plays").alias("plays"),
        (F.sum("completed") * 100 / F.sum("plays")).alias("completion_rate"),
        F.avg(F.col("dau") * 100 / F.col("mau")).alias("dau_mau_ratio"),
    )


def artist_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue artist's sound profile, chart streams, completion and DAU/MAU, as a stored mart.

    Artists that nobody played stay, with 0 plays and no rates.
    """
    t = RawTables(spark, folder)
    fact = warehouse_job.fact_plays(t)
    catalogue = cat.prepare_catalogue(t.catalog_tracks, t.watch_terms)
    profile = cat.artist_profile(cat.chart_enrichment(catalogue, cat.prepare_chart(t.chart_songs, t.watch_terms)))
    rows = profile.join(listening_of_artists(fact, catalogue), "primary_artist", "left").select(
        "primary_artist", "avg_popularity", "total_streams", "avg_danceability", "avg_energy", "avg_valence", "avg_tempo",
        F.coalesce("plays", F.lit(0)).alias("plays"), "completion_rate", "dau_mau_ratio")
    return store_mart(spark, "artist_dashboard", rows)
