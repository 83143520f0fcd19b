"""Raw input tables with their declared schemas.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder. Reading with the
declared schema (never inference) means a file with other types fails the read instead of
silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYS = T.StructType(
    [
        T.StructField("stream_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("listened_at", T.TimestampType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CATALOG_TRACKS = T.StructType(
    [T.StructField("row_index", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "track_id artists album_name track_name popularity duration_ms explicit danceability "
            "energy loudness speechiness acousticness instrumentalness liveness valence tempo "
            "track_genre"
        ).split()
    ]
)

CHART_SONGS = T.StructType(
    [T.StructField("row_index", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "track album_name artist release_date isrc all_time_rank streams playlist_count "
            "youtube_views tiktok_likes released_year explicit_track"
        ).split()
    ]
)

TRACK_META = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("danceability", T.DecimalType(4, 3)),
        T.StructField("energy", T.DecimalType(4, 3)),
        T.StructField("valence", T.DecimalType(4, 3)),
        T.StructField("tempo", T.DecimalType(6, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ARTIST_SNAPSHOTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("popularity", T.ShortType()),
        T.StructField("monthly_listeners", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SUBSCRIPTION_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

WATCH_TERMS = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("kind", T.StringType())]
)

SCHEMAS = {
    "plays": PLAYS,
    "catalog_tracks": CATALOG_TRACKS,
    "chart_songs": CHART_SONGS,
    "track_meta": TRACK_META,
    "artist_snapshots": ARTIST_SNAPSHOTS,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "watch_terms": WATCH_TERMS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``; other types, or a missing column, fail the job."""
    path = table_path(folder, name)
    found = dict(spark.read.parquet(path).dtypes)
    wrong = [f"{f.name}: {found.get(f.name)}" for f in SCHEMAS[name] if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise TypeError(f"{name} doesn't have its declared columns; found {', '.join(wrong)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class RawTables:
    """Lazily opened raw tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
