"""Query plans over the HTTP requests received by the ingest listener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.payloads import field_names
from plaudit.operators import ingest, shares
from plaudit.operators.records import accepted, parse_topic_records
from plaudit.plans import inputs
from plaudit.session import new_scratch_path
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.archive import read_table, read_text_table
from plaudit.sources.topics import COMMENT_TOPIC, FolderTopic
from plaudit.streaming import backfill
from plaudit.streaming.ingest import (
    FORWARDED_REQUESTS_SCHEMA,
    start_ingest,
    start_ingest_once,
)


def ingest_requests_to_topic(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the comment topic from the archived requests and return the published events."""
    scratch_dir = new_scratch_path(spark, "ingest")
    topic = FolderTopic(spark, f"{scratch_dir}/{COMMENT_TOPIC}")
    quarantine = SegmentStore(spark, f"{scratch_dir}/quarantine")
    request_stream = backfill.stream_archive_table(spark, archive, "http_requests")
    start_ingest(
        request_stream, topic, quarantine, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    event_json = F.col("record_value").cast("string")
    return parse_topic_records(topic.read()).select(
        "created_at",
        "video_id",
        "video_title",
        "comment",
        field_names(event_json).alias("field_names"),
        event_json,
    )


def stream_ingest_once(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the deduplicated table of forwarded requests."""
    sink = SegmentStore(spark, new_scratch_path(spark, "forwarded"))
    backfill.from_table(
        read_table(spark, archive, "http_requests"),
        "received_at",
        lambda request_stream, checkpoint: start_ingest_once(
            request_stream, sink, checkpoint
        ),
        text_work=True,
    )
    return sink.read(FORWARDED_REQUESTS_SCHEMA)


def ingest_outcomes_hourly(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests per hour by ingest outcome: dropped, quarantined, or forwarded (incomplete or complete)."""
    return ingest.count_hourly_outcomes(
        read_text_table(spark, archive, "http_requests")
    )


def comment_arrival_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Compute per-video statistics on the lag between comment creation and arrival."""
    return ingest.compute_arrival_lags(read_text_table(spark, archive, "http_requests"))


def sentiment_by_publish_day(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate each video's sentiment by comment publish date (event time) rather than arrival date."""
    accepted_df = accepted(
        ingest.parse_post_requests(read_text_table(spark, archive, "http_requests"))
    )
    timestamped_df = accepted_df.where(F.col("created_at").isNotNull())
    return shares.compute_shares_by_publish_day(
        inputs.load_saved_model(spark, archive).score(timestamped_df)
    )
