"""Plans that apply a classifier in batch and streaming mode."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions import ratios, times
from plaudit.jobs.recovery import recover_rejects
from plaudit.jobs.results import ResultArchive
from plaudit.jobs.scoring import ResultStore, replay_since
from plaudit.jobs.training import run_training, train_and_publish
from plaudit.model import explain
from plaudit.model.registry import ModelRegistry, ModelRelease
from plaudit.operators import collect, estimates, shares
from plaudit.operators.scaling import get_time_bounds
from plaudit.plans import inputs
from plaudit.session import new_scratch_path
from plaudit.sources.archive import read_table, read_text_table
from plaudit.sources.topics import COMMENT_TOPIC
from plaudit.streaming import backfill
from plaudit.streaming.scoring import start_scoring
from plaudit.streaming.totals import RunningShares

LIVE_INTERVAL = "100 milliseconds"
REPLAY_HOURS = 168
SAMPLE_SIZE = 400


def score_with_saved_model(spark: SparkSession, archive: str) -> DataFrame:
    """Return the saved model's margin, probability and prediction for every archived comment."""
    comments = collect.flatten_comments(
        read_text_table(spark, archive, "thread_responses"), limit=None
    )
    scored = inputs.load_saved_model(spark, archive).score(
        comments.where(F.col("comment").isNotNull())
    )
    return scored.select(
        "response_id", "thread_pos", "video_id", "margin", "probability", "prediction"
    )


def explain_predictions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the tokens with the largest positive and negative contributions to each stored comment's score."""
    return explain.top_tokens_per_comment(
        inputs.read_comment_texts(spark, archive),
        inputs.load_saved_model(spark, archive),
    )


def influential_tokens(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 50 positive and top 50 negative tokens by total contribution to the stored comments' scores."""
    return explain.most_influential_tokens(
        inputs.read_comment_texts(spark, archive),
        inputs.load_saved_model(spark, archive),
    )


def model_coverage_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the saved model's vocabulary coverage of each day's comments."""
    return explain.daily_coverage(
        inputs.read_comment_texts(spark, archive),
        inputs.load_saved_model(spark, archive),
    )


def sampled_video_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each video's positive share by scoring a sample of up to 400 comments with the saved model."""
    comments = shares.filter_has_video(
        read_table(spark, archive, "scored_comments")
    ).where(F.col("comment").isNotNull())
    sample = estimates.sample_per_video(comments, SAMPLE_SIZE)
    return (
        inputs.load_saved_model(spark, archive)
        .score(sample)
        .groupBy("video_id", "comments")
        .agg(
            F.count("*").alias("sampled_comments"),
            F.count_if(F.col("prediction") == 1).alias("sampled_positive"),
        )
        .withColumn(
            "estimated_percentuale_positivi",
            ratios.percentage("sampled_positive", "sampled_comments"),
        )
    )


def rescore_stored_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Store the archived batches, rescore them with the saved model, and flag changed predictions."""
    store = ResultArchive(spark, new_scratch_path(spark, "rescored"))
    store.store(read_table(spark, archive, "scored_comments"))
    store.rescore(inputs.load_saved_model(spark, archive))
    return store.results.read().select(
        "result_id",
        "batch_no",
        "video_id",
        F.col("original_prediction").alias("old_prediction"),
        "prediction",
        (F.col("prediction") != F.col("original_prediction")).alias("changed"),
        ratios.POSITIVE,
        ratios.NEGATIVE,
        "percentuale_positivi",
        "percentuale_negativi",
    )


def replay_topic_since(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the last 168 hours of the comment topic to rebuild their results."""
    records = read_table(spark, archive, "topic_records").where(
        F.col("topic") == COMMENT_TOPIC
    )
    _, end = get_time_bounds(records, "appended_at")
    start = times.add_seconds(end, -REPLAY_HOURS * times.HOUR)
    store = ResultStore(spark, new_scratch_path(spark, "replay"))
    replayed = replay_since(
        records, start, ModelRelease(inputs.load_saved_model(spark, archive)), store
    )
    return replayed.select(
        "partition_no",
        "record_offset",
        "appended_at",
        "video_id",
        "created_at",
        "prediction",
    )


def recover_rejected_records(spark: SparkSession, archive: str) -> DataFrame:
    """Repair records rejected by the scoring stream, store the recovered comments, and return each record's outcome."""
    outcomes = recover_rejects(
        inputs.build_streamed_store(spark, archive),
        ModelRelease(inputs.load_saved_model(spark, archive)),
    )
    record_columns = ("video_id", "created_at", "video_title", "comment")
    return outcomes.select(
        "partition_no",
        "record_offset",
        "old_status",
        "status",
        *record_columns,
        "prediction",
    )


def score_stream_to_store(spark: SparkSession, archive: str) -> DataFrame:
    """Train on the CSV files, then stream the comment topic into the result store with per-batch shares."""
    base_dir = new_scratch_path(spark, "scoring")
    store = ResultStore(spark, base_dir)
    registry = ModelRegistry(spark, f"{base_dir}/models")
    run_training(
        inputs.read_csv_records(spark, archive),
        inputs.stop_words(spark, archive),
        f"{base_dir}/records",
        registry,
    )
    backfill.backfill_from_topic(
        read_table(spark, archive, "topic_records"),
        COMMENT_TOPIC,
        lambda topic, checkpoint: start_scoring(
            topic, registry.latest, store, checkpoint
        ),
        at_least=3,
    )
    return store.comments()


def stream_model_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Score the first half of the topic with the saved model and the rest with a newly trained one."""
    base_dir = new_scratch_path(spark, "model-refresh")
    records = read_table(spark, archive, "topic_records")
    store = ResultStore(spark, base_dir)
    registry = ModelRegistry(spark, f"{base_dir}/models")
    saved_model = registry.publish(inputs.load_saved_model(spark, archive)).model
    with backfill.replayed_topic(records, COMMENT_TOPIC) as (topic, batches):
        for batch in batches:
            if batch.number == batches.total // 2 + 1:
                train_and_publish(
                    inputs.training_rows(spark, archive),
                    saved_model.stop_words,
                    registry,
                )
            start_scoring(
                topic, registry.latest, store, f"{base_dir}/checkpoint"
            ).awaitTermination()
    return store.results.read().select(
        "partition_no",
        "record_offset",
        "batch_id",
        "model_version",
        "video_id",
        "comment",
        "prediction",
    )


def live_subscription_from_latest(
    spark: SparkSession, archive: str, history: Fraction = Fraction(1, 3)
) -> DataFrame:
    """Subscribe after the first ``history`` fraction of each partition's offsets, and score the rest as it is appended."""
    base_dir = new_scratch_path(spark, "live")
    records = read_table(spark, archive, "topic_records")
    store = ResultStore(spark, base_dir)
    release = ModelRelease(inputs.load_saved_model(spark, archive))
    with backfill.replayed_topic(records, COMMENT_TOPIC, history=history) as (
        topic,
        batches,
    ):
        next(batches, None)
        query = start_scoring(
            topic,
            lambda: release,
            store,
            f"{base_dir}/checkpoint",
            LIVE_INTERVAL,
            start="latest",
        )
        try:
            for _ in batches:
                query.processAllAvailable()
        finally:
            query.stop()
    return store.comments()


def stream_running_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill each video's running shares over the whole comment topic."""
    running_shares = RunningShares(spark, new_scratch_path(spark, "running-shares"))
    model = inputs.load_saved_model(spark, archive)
    backfill.backfill_from_topic(
        read_table(spark, archive, "topic_records"),
        COMMENT_TOPIC,
        lambda topic, checkpoint: running_shares.start(topic, model, checkpoint),
    )
    return running_shares.table.read()
