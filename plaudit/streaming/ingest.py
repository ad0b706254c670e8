"""Streaming ingestion of HTTP requests into the comment topic or a deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.operators.ingest import (
    EventTime,
    filter_by_method,
    parse_post_requests,
    with_event_payload,
)
from plaudit.operators.scaling import TimeRange, broadcast_if_small
from plaudit.session import cached
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.topics import Topic
from plaudit.streaming import runner

QUARANTINED_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, body string"
FORWARDED_REQUESTS_SCHEMA = "request_id bigint, created_at timestamp, video_id string, video_title string, comment string"


def start_ingest(
    requests: DataFrame,
    topic: Topic,
    quarantine: SegmentStore,
    checkpoint: str,
    every: str | None = None,
    event_time: EventTime = "arrival",
) -> StreamingQuery:
    """Publish each POST body as an event on ``topic``, or quarantine it if it is not a JSON object."""
    is_malformed = F.col("record_value").isNull()
    events_df = with_event_payload(filter_by_method(requests), event_time).select(
        "request_id",
        "received_at",
        F.when(is_malformed, F.col("body")).alias("body"),
        "record_value",
    )

    def write_batch(batch_df: DataFrame, batch: runner.MicroBatch) -> None:
        with cached(batch_df):
            topic.append(batch_df.where(~is_malformed), batch.label)
            quarantine.append(
                batch_df.where(is_malformed).drop("record_value"), batch.label
            )

    return runner.start(events_df, write_batch, checkpoint, every)


def start_ingest_once(
    requests: DataFrame, output: SegmentStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate POST requests with a JSON object body and append them to ``output``.

    Duplicates may arrive at any time, so streaming state could never be evicted. Each batch is
    anti-joined against the output instead, which still works if the checkpoint is lost. Duplicates
    share an id and arrival time, so only segments that overlap the batch's time range are read.
    """

    def write_batch(batch_df: DataFrame, batch: runner.MicroBatch) -> None:
        valid_df = parse_post_requests(batch_df).where(F.col("status") != "malformed")
        time_range = TimeRange.of(batch_df, "received_at")
        existing_df = output.read(FORWARDED_REQUESTS_SCHEMA, time_range).where(
            time_range.holds("created_at")
        )
        incoming_df = valid_df.withColumn("created_at", F.col("received_at")).select(
            *existing_df.columns
        )
        existing_keys_df = broadcast_if_small(
            existing_df.select("request_id", "created_at")
        )
        output.append(
            incoming_df.distinct().join(
                existing_keys_df, existing_keys_df.columns, "left_anti"
            ),
            batch.label,
            time_range,
        )

    return runner.start(
        requests.select("request_id", "received_at", "http", "body"),
        write_batch,
        checkpoint,
        every,
    )
