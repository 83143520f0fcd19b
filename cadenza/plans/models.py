"""Learned models on Spark MLlib: genre from audio features, play completion, premium churn,
and sound-alike track clusters.

Features are built with DataFrame aggregations and joins (so they scale with the logs); MLlib
trains on the resulting example tables in parallel. Held-out rows are chosen by a rule on their
id, never seen in training, and only their predictions are returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, IndexToString, Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import session
from cadenza.functions.text import missing_to_null, parse_flag, parse_number, strip_space
from cadenza.operators.dedup import dedupe_plays, keep_first
from cadenza.plans.listening import latest_tracks

SEED = 7


def _imputed_features(numeric: list[str], output: str = "features"):
    """Stages turning numeric columns (NULLs allowed) into one vector: median imputation plus a
    0/1 missing indicator per column."""
    filled = [f"{c}__f" for c in numeric]
    imputer = Imputer(inputCols=numeric, outputCols=filled, strategy="median")
    assembler = VectorAssembler(inputCols=filled + [f"{c}__missing" for c in numeric], outputCol=output)
    return imputer, assembler


def _with_missing_flags(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.withColumns(
        {
            **{c: F.col(c).cast("double") for c in numeric},
            **{f"{c}__missing": F.col(c).isNull().cast("double") for c in numeric},
        }
    )


# ----------------------------------------------------------------------------------------------
# genre from audio features

GENRE_FEATURES = [
    "danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "popularity", "duration_ms", "explicit",
]


def genre_examples(catalog_tracks: DataFrame) -> DataFrame:
    """Each track's first-listed row that has a genre: lower-cased label and numeric features."""
    genre = missing_to_null("track_genre")
    first = keep_first(catalog_tracks.where(genre.isNotNull()), ["track_id"], [F.col("row_index").asc()])
    ex = first.select(
        "track_id",
        "row_index",
        F.lower(genre).alias("label_text"),
        *[parse_number(missing_to_null(c)).alias(c) for c in GENRE_FEATURES if c not in ("explicit",)],
        parse_flag(missing_to_null("explicit")).cast("double").alias("explicit"),
    )
    return _with_missing_flags(ex, GENRE_FEATURES)


def genre_classifier(catalog_tracks: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Predicted genre of every held-out track (row_index divisible by ``holdout_mod``)."""
    ex = genre_examples(catalog_tracks)
    held = F.col("row_index") % holdout_mod == 0
    train, test = ex.where(~held), ex.where(held)
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
    imputer, assembler = _imputed_features(GENRE_FEATURES)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=120, maxDepth=10, seed=SEED
    )
    model = Pipeline(stages=[imputer, assembler, forest]).fit(indexer.transform(train))
    names = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels)
    return names.transform(model.transform(test)).select("track_id", "predicted_genre")


# ----------------------------------------------------------------------------------------------
# play completion

#: What the completion model knows of a play. The values are hashed into ``HASHED`` features.
PLAY_FEATURES = ["track_id", "artist_id", "source", "hour"]
HASHED = 1 << 18


def completion_examples(plays: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Deduplicated plays with a known outcome: ``label``, ``held_out`` and ``PLAY_FEATURES``."""
    return dedupe_plays(plays).where("completed IS NOT NULL").select(
        "stream_id",
        (F.col("stream_id") % holdout_mod == 0).alias("held_out"),
        F.col("completed").cast("double").alias("label"),
        "track_id",
        "artist_id",
        F.coalesce(strip_space(F.lower("source")), F.lit("unknown")).alias("source"),
        F.hour("listened_at").cast("string").alias("hour"),
    )


def completion_model(plays: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Probability that each held-out play (stream_id divisible by ``holdout_mod``) completes.

    A logistic regression on the play's track, artist, source and hour. Hashing them needs no
    pass over the log to list its tracks, and bounds the model's size whatever the catalogue.
    """
    examples = completion_examples(plays, holdout_mod)
    hasher = FeatureHasher(inputCols=PLAY_FEATURES, outputCol="features", numFeatures=HASHED)
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    model = Pipeline(stages=[hasher, regression]).fit(examples.where("NOT held_out"))
    scored = model.transform(examples.where("held_out"))
    return scored.select("stream_id", vector_to_array("probability")[1].alias("p_completed"))


# ----------------------------------------------------------------------------------------------
# premium churn

CHURN_AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
CHURN_FEATURES = [
    "plays_before", "plays_first_month", "active_days", "distinct_tracks", "distinct_artists",
    "completion_rate", "minutes", "trial_events", "days_since_trial", "events_before",
    "downgrades", "plan_premium", "plan_family", "plan_student", "first_play_days_before",
]


def churn_population(subscription_events: DataFrame) -> DataFrame:
    """Users with a first premium start S at least 120 days before the as-of date, no cancel in
    (S, S+30d], and the label: a cancel in (S+30d, S+120d]."""
    ev = subscription_events.select("user_id", "event_type", "event_at", "plan_type")
    starts = ev.where(F.col("event_type") == "premium_start").groupBy("user_id").agg(
        F.min("event_at").alias("S"),
        F.min_by("plan_type", "event_at").alias("start_plan"),
    )
    starts = starts.where(F.col("S") <= F.lit(CHURN_AS_OF) - F.expr("INTERVAL 120 DAYS"))
    cancels = ev.where(F.col("event_type") == "premium_cancel").select(
        "user_id", F.col("event_at").alias("c")
    )
    marks = starts.join(cancels, "user_id", "left").groupBy("user_id", "S", "start_plan").agg(
        F.count_if(
            (F.col("c") > F.col("S")) & (F.col("c") <= F.col("S") + F.expr("INTERVAL 30 DAYS"))
        ).alias("_early"),
        F.count_if(
            (F.col("c") > F.col("S") + F.expr("INTERVAL 30 DAYS"))
            & (F.col("c") <= F.col("S") + F.expr("INTERVAL 120 DAYS"))
        ).alias("_late"),
    )
    return marks.where(F.col("_early") == 0).select(
        "user_id", "S", "start_plan", (F.col("_late") > 0).cast("double").alias("label")
    )


def churn_examples(plays: DataFrame, subscription_events: DataFrame) -> DataFrame:
    """Population with features from plays and events before S + 30 days only."""
    pop = churn_population(subscription_events)
    cutoff = F.col("S") + F.expr("INTERVAL 30 DAYS")
    # Copies of a play share listener and time, so only plays that count need be compared.
    p = dedupe_plays(plays.join(pop.select("user_id", "S"), "user_id").where(F.col("listened_at") < cutoff))
    play_feats = p.groupBy("user_id").agg(
        F.count_if(F.col("listened_at") < F.col("S")).alias("plays_before"),
        F.count_if(F.col("listened_at") >= F.col("S")).alias("plays_first_month"),
        F.count_distinct(F.to_date("listened_at")).alias("active_days"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("artist_id").alias("distinct_artists"),
        F.avg(F.col("completed").cast("double")).alias("completion_rate"),
        (F.sum("duration_ms") / 60000.0).alias("minutes"),
        (F.unix_seconds(F.first("S")) - F.unix_seconds(F.min("listened_at"))).alias("_first_gap"),
    ).withColumn("first_play_days_before", F.col("_first_gap") / 86400.0).drop("_first_gap")
    ev = subscription_events.join(pop.select("user_id", "S"), "user_id").where(
        F.col("event_at") < cutoff
    )
    ev_feats = ev.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "trial_start").alias("trial_events"),
        F.count(F.lit(1)).alias("events_before"),
        F.count_if(F.lower("event_type") == "downgrade").alias("downgrades"),
        ((F.unix_seconds(F.first("S")) - F.unix_seconds(F.min(F.when(F.col("event_type") == "trial_start", F.col("event_at")))))
         / 86400.0).alias("days_since_trial"),
    )
    ex = pop.join(play_feats, "user_id", "left").join(ev_feats, "user_id", "left")
    ex = ex.withColumns(
        {
            "plan_premium": (F.col("start_plan") == "premium").cast("double"),
            "plan_family": (F.col("start_plan") == "family").cast("double"),
            "plan_student": (F.col("start_plan") == "student").cast("double"),
        }
    ).fillna(0, subset=["plays_before", "plays_first_month", "active_days", "distinct_tracks",
                        "distinct_artists", "minutes", "trial_events", "events_before", "downgrades"])
    return _with_missing_flags(ex, CHURN_FEATURES)


def churn_model(plays: DataFrame, subscription_events: DataFrame) -> DataFrame:
    """Cancel probability of held-out population users (user_id ending in 0-3)."""
    # Training reads the examples several times, so they are stored: the play log is read once.
    spark = plays.sparkSession
    path = session.run_folder(session.checkpoint_root(spark), "churn_examples")
    churn_examples(plays, subscription_events).write.parquet(path)
    ex = spark.read.parquet(path)
    held = F.substring("user_id", -1, 1).isin("0", "1", "2", "3")
    imputer, assembler = _imputed_features(CHURN_FEATURES)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=200, maxDepth=6, seed=SEED
    )
    model = Pipeline(stages=[imputer, assembler, forest]).fit(ex.where(~held))
    scored = model.transform(ex.where(held))
    return scored.select("user_id", vector_to_array("probability")[1].alias("p_cancel"))


# ----------------------------------------------------------------------------------------------
# sound-alike clusters

CLUSTER_FEATURES = ["danceability", "energy", "valence", "tempo"]


def track_audio_clusters(track_meta: DataFrame, k: int = 8) -> DataFrame:
    """k-means clusters of tracks (latest delivery) over standardised danceability, energy,
    valence and tempo; tracks missing any of them are left out. Returns each track's cluster and
    its distance to the cluster centre."""
    tracks = latest_tracks(track_meta).select(
        "track_id", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]
    ).dropna(subset=CLUSTER_FEATURES)
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(tracks)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(tracks)
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feats = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feats, F.element_at(centre, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select("track_id", F.col("cluster").cast("int"), *CLUSTER_FEATURES, dist.alias("distance"))


# ----------------------------------------------------------------------------------------------
# runnable jobs


def _tables(spark, folder):
    from cadenza.sources.raw import RawTables

    session.prepare(spark)
    return RawTables(spark, folder)


def run_genre_classifier(spark, folder):
    return genre_classifier(_tables(spark, folder).catalog_tracks)


def run_completion_model(spark, folder):
    return completion_model(_tables(spark, folder).plays)


def run_churn_model(spark, folder):
    t = _tables(spark, folder)
    return churn_model(t.plays, t.subscription_events)


def run_track_audio_clusters(spark, folder):
    return track_audio_clusters(_tables(spark, folder).track_meta)

