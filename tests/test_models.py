"""Learned models meet their quality bars on held-out rows they never trained on."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cadenza.plans import models
from cadenza.sources.raw import read_table

from .conftest import data_dir


def test_completion_model_auc(spark):
    folder = data_dir("sf0.01")
    plays = read_table(spark, folder, "plays")
    pred = models.completion_model(plays)
    labels = plays.where("completed IS NOT NULL").select("stream_id", F.col("completed").cast("double").alias("label"))
    scored = pred.join(labels.dropDuplicates(["stream_id"]), "stream_id")
    assert scored.where("stream_id % 5 != 0").isEmpty()
    assert pred.where("p_completed < 0 OR p_completed > 1").isEmpty()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label").evaluate(scored)
    assert auc >= 0.60, auc


def test_churn_model_auc(spark):
    folder = data_dir("sf0.1")
    events = read_table(spark, folder, "subscription_events")
    pred = models.churn_model(read_table(spark, folder, "plays"), events)
    scored = pred.join(models.churn_population(events), "user_id")
    assert scored.count() == pred.count()
    assert pred.where(~F.substring("user_id", -1, 1).isin("0", "1", "2", "3")).isEmpty()
    assert scored.agg(F.sum("label")).first()[0] >= 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(scored)
    assert auc >= 0.60, auc


def test_genre_classifier_accuracy(spark):
    tracks = read_table(spark, data_dir("sf0.1"), "catalog_tracks")
    pred = models.genre_classifier(tracks)
    examples = models.genre_examples(tracks)
    train_labels = {r[0] for r in examples.where("row_index % 5 != 0").select("label_text").distinct().collect()}
    held = examples.where("row_index % 5 = 0").select("track_id", "label_text")
    joined = pred.join(held, "track_id")
    assert joined.count() == held.count() >= 1000
    assert {r[0] for r in pred.select("predicted_genre").distinct().collect()} <= train_labels
    accuracy = joined.agg(F.avg((F.col("predicted_genre") == F.col("label_text")).cast("double"))).first()[0]
    assert accuracy >= 0.40, accuracy


def test_audio_clusters_cover_complete_tracks(spark):
    meta = read_table(spark, data_dir("sf0.01"), "track_meta")
    out = models.track_audio_clusters(meta, k=6)
    complete = models.latest_tracks(meta).dropna(subset=models.CLUSTER_FEATURES)
    assert out.count() == complete.count()
    assert out.select("cluster").distinct().count() <= 6
    assert out.where("distance < 0").isEmpty()


def test_churn_examples_are_made_once(spark):
    # Made-up listeners: each starts premium in January 2024, and every third one cancels in April.
    users = spark.range(60).select(F.format_string("u%03d", "id").alias("user_id"), F.col("id").alias("n"))
    event = lambda rows, kind, at: rows.select("user_id", F.lit(kind).alias("event_type"), F.lit(at).cast("timestamp").alias("event_at"), F.lit("premium").alias("plan_type"))
    events = event(users, "premium_start", "2024-01-10").unionByName(event(users, "trial_start", "2024-01-05")).unionByName(event(users.where("n % 3 = 0"), "premium_cancel", "2024-04-01"))
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    plays = users.select(
        F.col("n").alias("stream_id"), "user_id", F.lit("t").alias("track_id"), F.lit("a").alias("artist_id"),
        F.lit("2024-01-12").cast("timestamp").alias("listened_at"), F.lit(1000).alias("duration_ms"), F.lit(True).alias("completed"))
    predicted = models.churn_model(plays.mapInPandas(count, plays.schema), events)
    assert predicted.count() == 24
    assert read.value == 60
