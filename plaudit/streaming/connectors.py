"""Streaming connectors between text files and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.operators.lines import LOG_TYPE, to_log_events, unwrap_lines, wrap_lines
from plaudit.sinks.segments import SegmentStore, read_paths
from plaudit.sources.topics import Topic
from plaudit.streaming import runner

LINE_RECEIPTS_SCHEMA = "partition_no bigint, record_offset bigint, status string, line_text string, record_value binary"


def start_log_shipper(
    lines: DataFrame,
    topic: Topic,
    checkpoint: str,
    every: str | None = None,
    log_type: str = LOG_TYPE,
) -> StreamingQuery:
    """Publish a stream of log lines from ``read_lines``, unparsed and tagged with ``log_type``."""
    return runner.start_append_stream(
        to_log_events(lines, log_type), topic, checkpoint, every
    )


def start_lines_to_topic(
    lines: DataFrame, topic: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish a stream of text lines, each in a schema-and-payload envelope."""
    return runner.start_append_stream(wrap_lines(lines), topic, checkpoint, every)


def start_topic_to_lines(
    topic: Topic,
    output: SegmentStore,
    receipts: SegmentStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the payload of each envelope to the text files of ``output``.

    Text lines carry no source metadata, so ``receipts`` is an audit log of every offset's status.
    It also serves as the quarantine, storing the original bytes of rejected records.
    """
    is_written = F.col("status") == "written"
    rejected_value = F.when(~is_written, F.col("record_value")).alias("record_value")
    unwrapped_df = unwrap_lines(topic.subscribe(checkpoint))
    receipts_df = unwrapped_df.select(
        "partition_no", "record_offset", "status", "line_text", rejected_value
    )

    def write_batch(batch_df: DataFrame, batch: runner.MicroBatch) -> None:
        committed_df = read_paths(
            batch_df.sparkSession,
            [receipts.append(batch_df, batch.label).path],
            LINE_RECEIPTS_SCHEMA,
        )
        output.append(committed_df.where(is_written).select("line_text"), batch.label)

    return runner.start(receipts_df, write_batch, checkpoint, every)
