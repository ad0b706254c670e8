"""Query plans for lexicon-based sentiment and IP geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit import schemas
from plaudit.jobs.access_log import RequestLog
from plaudit.operators import enrich, geo, lexicon, shares
from plaudit.plans import inputs
from plaudit.session import new_scratch_path
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.archive import read_table, read_text_table
from plaudit.streaming import backfill
from plaudit.streaming.enrichment import start_enrichment


def enrich_messages_to_files(spark: SparkSession, archive: str) -> DataFrame:
    """Stream archived messages to JSON Lines files with sentiment and geolocation added, then read them back."""
    sink = SegmentStore(spark, new_scratch_path(spark, "enriched"), "json")
    sentiment_lexicon = inputs.load_sentiment_lexicon(spark, archive)
    locator = inputs.load_ip_locator(spark, archive)
    message_stream = backfill.stream_archive_table(spark, archive, "inbound_messages")
    start_enrichment(
        message_stream,
        sentiment_lexicon,
        locator,
        sink,
        new_scratch_path(spark, "checkpoint"),
    ).awaitTermination()
    return sink.read(schemas.ENRICHED_MESSAGES)


def message_sentiment_by_country(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the lexicon-based sentiment of deduplicated messages by day and sender country."""
    messages_df = read_text_table(spark, archive, "inbound_messages")
    enriched_df = enrich.enrich(
        messages_df,
        inputs.load_sentiment_lexicon(spark, archive),
        inputs.load_ip_locator(spark, archive),
    )
    return enrich.aggregate_daily_sentiment_by_country(enriched_df)


def pretrained_message_sentiment(spark: SparkSession, archive: str) -> DataFrame:
    """Return each message with class scores and polarity from the archive's pretrained general sentiment model."""
    weights_df = read_table(spark, archive, "general_sentiment_weights")
    return enrich.with_model_sentiment(
        read_text_table(spark, archive, "inbound_messages"), weights_df
    )


def lexicon_model_agreement(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the per-video agreement rate between lexicon-based sentiment and the stored predictions."""
    scored_df = shares.filter_has_video(
        read_text_table(spark, archive, "scored_comments")
    )
    return lexicon.compute_prediction_agreement(
        scored_df, inputs.load_sentiment_lexicon(spark, archive)
    )


def validate_ip_ranges(spark: SparkSession, archive: str) -> DataFrame:
    """Flag invalid and overlapping IP ranges in the geolocation table."""
    return geo.validate_ranges(read_table(spark, archive, "ip_ranges"))


def access_log_by_country(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate access log traffic by client country."""
    return geo.aggregate_traffic_by_country(
        read_table(spark, archive, "access_log_lines"),
        inputs.load_ip_locator(spark, archive),
    )


def load_access_log_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Load the access logs into a typed request table and report each line as parsed or rejected."""
    request_log = RequestLog(spark, new_scratch_path(spark, "request-log"))
    request_log.load(read_text_table(spark, archive, "access_log_lines"))
    return request_log.outcomes()
