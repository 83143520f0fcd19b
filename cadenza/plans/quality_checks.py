"""Data-quality reports over the raw tables, and the validated landing of the play log.

The raw tables declare keys, required columns and text lengths that Parquet cannot enforce;
these reports find the rows that break them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators import quality

#: Required (NOT NULL) columns of the raw tables.
REQUIRED = {
    "plays": ["stream_id", "user_id", "track_id", "artist_id", "listened_at"],
    "track_meta": ["track_id", "artist_id", "track_name"],
    "artist_snapshots": ["artist_id", "artist_name"],
    "subscription_events": ["user_id", "event_type", "event_at"],
}

#: Longest text allowed per column, in characters.
TEXT_LIMITS = {
    "plays": {"user_id": 64, "track_id": 64, "artist_id": 64, "source": 32, "country_code": 2, "device_type": 16},
    "track_meta": {"track_id": 64, "artist_id": 64, "track_name": 512, "album_name": 512},
    "artist_snapshots": {"artist_id": 64, "artist_name": 256},
    "subscription_events": {"user_id": 64, "event_type": 32, "plan_type": 16},
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_keys(plays: DataFrame, track_meta: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Key values found on two or more rows of the play, track and artist tables."""
    parts = [
        quality.check_unique(plays, ["stream_id"]).select(
            F.lit("plays").alias("table_name"), F.col("stream_id").cast("string").alias("key_text"), "occurrences"
        ),
        quality.check_unique(track_meta, ["track_id"]).select(
            F.lit("track_meta").alias("table_name"), F.col("track_id").alias("key_text"), "occurrences"
        ),
        quality.check_unique(snapshots, ["artist_id", "snapshot_date"]).select(
            F.lit("artist_snapshots").alias("table_name"),
            F.concat(F.col("artist_id"), F.lit("|"), F.date_format("snapshot_date", "yyyy-MM-dd")).alias("key_text"),
            "occurrences",
        ),
    ]
    return _union(parts)


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column, zeros included."""
    parts = [
        quality.check_not_null(tables[name], cols).select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
        )
        for name, cols in REQUIRED.items()
    ]
    return _union(parts)


def orphan_references(plays: DataFrame, track_meta: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Child values of plays and tracks with no parent track or artist."""
    refs = [
        ("plays.track_id", plays, "track_id", track_meta, "track_id"),
        ("plays.artist_id", plays, "artist_id", snapshots, "artist_id"),
        ("track_meta.artist_id", track_meta, "artist_id", snapshots, "artist_id"),
    ]
    parts = [
        quality.check_references(child, parent, c, p).select(
            F.lit(name).alias("reference"), "value", "child_rows"
        )
        for name, child, c, parent, p in refs
    ]
    return _union(parts)


def out_of_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns holding text longer than the raw schema allows."""
    parts = [
        quality.check_lengths(tables[name], limits).select(
            F.lit(name).alias("table_name"), "column_name", "bad_rows", "max_length"
        )
        for name, limits in TEXT_LIMITS.items()
    ]
    return _union(parts)


def repeated_play_ids(plays: DataFrame) -> DataFrame:
    """The ``stream_id`` values found on more than one row."""
    return quality.check_unique(plays, ["stream_id"]).select("stream_id")


def play_rejections(plays: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every play with the list of rules it breaks (empty list = accepted)."""
    p = plays.join(repeated.withColumn("_repeated", F.lit(True)), "stream_id", "left")
    rules = [
        (F.col(c).isNull(), f"{c}_missing") for c in REQUIRED["plays"]
    ] + [
        (F.char_length(F.col(c)) > n, f"{c}_too_long") for c, n in TEXT_LIMITS["plays"].items()
    ] + [(F.col("_repeated"), "stream_id_repeated")]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(label)) for test, label in rules])
    )
    return p.withColumn("reasons", reasons).drop("_repeated")


def validated_plays(plays: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with their reasons)."""
    checked = play_rejections(plays, repeated)
    accepted = checked.where(F.size("reasons") == 0).select(*plays.columns)
    rejected = checked.where(F.size("reasons") > 0)
    return accepted, rejected


# ----------------------------------------------------------------------------------------------
# runnable reports


def _tables(spark, folder):
    from cadenza import session
    from cadenza.sources.raw import RawTables

    session.prepare(spark)
    return RawTables(spark, folder)


def run_duplicate_keys(spark, folder):
    t = _tables(spark, folder)
    return duplicate_keys(t.plays, t.track_meta, t.artist_snapshots)


def run_missing_required(spark, folder):
    t = _tables(spark, folder)
    return missing_required({n: getattr(t, n) for n in REQUIRED})


def run_orphan_references(spark, folder):
    t = _tables(spark, folder)
    return orphan_references(t.plays, t.track_meta, t.artist_snapshots)


def run_out_of_bounds(spark, folder):
    t = _tables(spark, folder)
    return out_of_bounds({n: getattr(t, n) for n in TEXT_LIMITS})


def run_plays_validated_ingest(spark, folder):
    """Land the play log: append accepted rows to the raw table, quarantine the rest with their
    reasons, record both counts; returns the accepted rows as landed."""
    from cadenza import session
    from cadenza.sources.raw import read_table

    session.prepare(spark)
    plays = read_table(spark, folder, "plays")
    root = session.run_folder(session.storage_root(spark), "plays_landing")
    # Stored, the few repeated ids have a known size, and both outputs join them without a shuffle of plays.
    repeated_play_ids(plays).write.parquet(f"{root}/repeated_ids")
    accepted, rejected = validated_plays(plays, spark.read.parquet(f"{root}/repeated_ids"))
    accepted.write.mode("append").parquet(f"{root}/raw/plays")
    rejected.write.mode("append").parquet(f"{root}/quarantine/plays")
    landed = spark.read.parquet(f"{root}/raw/plays")
    quarantined = spark.read.parquet(f"{root}/quarantine/plays")
    counts = landed.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("accepted").alias("outcome"), "row_count"
    ).unionByName(
        quarantined.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("rejected").alias("outcome"), "row_count"
        )
    )
    counts.write.mode("append").parquet(f"{root}/landing_counts")
    return landed
