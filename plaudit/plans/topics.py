"""Plans that inspect, replay and export the archived topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.times import iso_seconds
from plaudit.jobs.consumer import ConsumerGroup
from plaudit.operators import estimates, records
from plaudit.plans import inputs
from plaudit.session import new_scratch_path
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.archive import read_table
from plaudit.sources.topics import LINE_TOPIC
from plaudit.streaming import backfill
from plaudit.streaming.connectors import LINE_RECEIPTS_SCHEMA, start_topic_to_lines


def parse_comment_records(spark: SparkSession, archive: str) -> DataFrame:
    """Parse every record in the comment topic, with the rejection reason for invalid records."""
    return records.parse_topic_records(
        inputs.read_comment_records(spark, archive)
    ).select(
        "partition_no",
        "record_offset",
        "status",
        "video_id",
        iso_seconds("created_at").alias("created_at"),
        "video_title",
        "comment",
    )


def payload_field_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the payload fields and JSON types in the comment topic to detect schema drift."""
    return records.profile_fields(inputs.read_comment_records(spark, archive))


def approx_topic_delay_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily percentiles of the delay between receiving a comment and appending it to the topic."""
    return estimates.estimate_delay_percentiles(
        records.accepted(
            records.parse_topic_records(inputs.read_comment_records(spark, archive))
        )
    )


def replay_topic_as_group(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all topics in a new consumer group, stopping halfway and resuming, and return per-partition stats."""
    consumer_group = ConsumerGroup(spark, new_scratch_path(spark, "groups"), "replay")
    records_df = read_table(spark, archive, "topic_records")
    consumer_group.consume(records_df, portion=0.5)
    consumer_group.catch_up(records_df)
    return consumer_group.report()


def topic_to_file_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Write the line topic's payloads to text files and return the write status of each record."""
    scratch_dir = new_scratch_path(spark, "topic-lines")
    line_store = SegmentStore(spark, f"{scratch_dir}/lines", "text")
    receipt_store = SegmentStore(spark, f"{scratch_dir}/receipts")
    backfill.backfill_from_topic(
        read_table(spark, archive, "topic_records"),
        LINE_TOPIC,
        lambda topic, checkpoint: start_topic_to_lines(
            topic, line_store, receipt_store, checkpoint
        ),
    )
    return receipt_store.read(LINE_RECEIPTS_SCHEMA).drop("record_value")
