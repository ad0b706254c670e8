"""Shared helpers for loading plan inputs from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.jobs.scoring import ResultStore
from plaudit.model.classifier import SentimentModel
from plaudit.model.features import collect_stop_words
from plaudit.model.registry import ModelRelease
from plaudit.model.training import usable
from plaudit.operators.geo import IpLocator
from plaudit.operators.lexicon import SentimentLexicon
from plaudit.session import new_scratch_path
from plaudit.sources.archive import read_table, read_text_table
from plaudit.sources.topics import COMMENT_TOPIC
from plaudit.sources.training_csv import parse_training_files
from plaudit.streaming import backfill
from plaudit.streaming.scoring import start_scoring


def stop_words(spark: SparkSession, archive: str) -> tuple[str, ...]:
    """Return the stop words from the archive's lexicon."""
    return collect_stop_words(read_table(spark, archive, "lexicon"))


def load_saved_model(spark: SparkSession, archive: str) -> SentimentModel:
    """Load the classifier from the archive's model weights table."""
    return SentimentModel.from_table(
        read_table(spark, archive, "model_weights"), stop_words(spark, archive)
    )


def build_streamed_store(spark: SparkSession, archive: str) -> ResultStore:
    """Create a result store and backfill it by streaming the comment topic through the saved model."""
    store = ResultStore(spark, new_scratch_path(spark, "scoring"))
    release = ModelRelease(load_saved_model(spark, archive))
    backfill.backfill_from_topic(
        read_table(spark, archive, "topic_records"),
        COMMENT_TOPIC,
        lambda topic, checkpoint: start_scoring(
            topic, lambda: release, store, checkpoint
        ),
    )
    return store


def load_sentiment_lexicon(spark: SparkSession, archive: str) -> SentimentLexicon:
    """Load the sentiment lexicon from the archive."""
    return SentimentLexicon(read_table(spark, archive, "lexicon"))


def load_ip_locator(spark: SparkSession, archive: str) -> IpLocator:
    """Build a geolocation lookup from the archive's IP ranges."""
    return IpLocator(read_table(spark, archive, "ip_ranges"))


def responses(spark: SparkSession, archive: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived chart responses and thread responses."""
    return read_table(spark, archive, "chart_responses"), read_table(
        spark, archive, "thread_responses"
    )


def read_responses_repartitioned(
    spark: SparkSession, archive: str
) -> tuple[DataFrame, DataFrame]:
    """Read the same tables as :func:`responses`, repartitioning thread responses across all cores for text processing."""
    return read_table(spark, archive, "chart_responses"), read_text_table(
        spark, archive, "thread_responses"
    )


def read_comment_records(spark: SparkSession, archive: str) -> DataFrame:
    """Read the comment topic's raw records for parsing."""
    return read_text_table(spark, archive, "topic_records").where(
        F.col("topic") == COMMENT_TOPIC
    )


def read_comment_texts(spark: SparkSession, archive: str) -> DataFrame:
    """Read the scored comments with non-null text for tokenization."""
    return read_text_table(spark, archive, "scored_comments").where(
        F.col("comment").isNotNull()
    )


def training_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Read the labelled comments with non-null text and a valid ``positive`` label for tokenization."""
    return usable(read_text_table(spark, archive, "labelled_comments"))


def read_csv_records(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the archived training CSV files into typed records."""
    return parse_training_files(read_table(spark, archive, "label_files"))
