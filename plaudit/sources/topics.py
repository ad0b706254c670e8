"""Kafka-backed and file-backed topics: ordered logs of unkeyed records with a common schema."""

from __future__ import annotations

from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import filesystem, schemas
from plaudit.sinks.segments import SegmentStore, generate_label
from plaudit.sources.landing import read_folder

COMMENT_TOPIC = "comments"
LINE_TOPIC = "connect-test"
ACCESS_LOG_TOPIC = "access-log"

StartingOffsets = Literal["earliest", "latest"]

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_OFFSETS_PER_SEGMENT = 2**33


class Topic(Protocol):
    """Interface that jobs use to read from and write to a topic."""

    name: str

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append the ``record_value`` column as unkeyed records. ``label`` identifies the write."""

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all records as a batch. Seekable topics start each partition at the timestamp ``since``."""

    def subscribe(
        self, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the records as a stream. ``start`` applies only when ``checkpoint`` is new."""


class FolderTopic:
    """A topic stored as Parquet files, for backfills and for clusters without a broker.

    Each task writes its own partition, so appending needs no shuffle. Offsets increase across
    segments but are not contiguous. Appends are exactly-once per label.
    """

    def __init__(self, spark: SparkSession, path: str, **options: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._folder = SegmentStore(spark, self.path)
        self._options = options

    def append(self, df: DataFrame, label: str | None = None) -> None:
        def write_segment(segment_path: str, segment_number: int) -> None:
            row_index = F.monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
            records_df = df.select(
                F.lit(self.name).alias("topic"),
                F.spark_partition_id().cast("long").alias("partition_no"),
                (row_index + (segment_number - 1) * _OFFSETS_PER_SEGMENT).alias(
                    "record_offset"
                ),
                F.current_timestamp().alias("appended_at"),
                F.lit(0).alias("timestamp_type"),
                F.lit(None).cast("binary").alias("record_key"),
                F.col("record_value").cast("binary"),
            )
            records_df.write.parquet(segment_path)

        self._folder.publish(label or generate_label(), write_segment)

    def read(self, since: datetime | None = None) -> DataFrame:
        return self._folder.read(schemas.TOPIC_RECORDS)

    def subscribe(
        self, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        filesystem.make_folder(self.spark, self.path)
        existing_segments = self._folder.segments() if start == "latest" else []
        last_segment = existing_segments[-1].number if existing_segments else 0
        start_after = int(
            filesystem.get_or_create_text_file(
                self.spark, f"{checkpoint}/subscribed-after", str(last_segment)
            )
        )
        records_df = read_folder(
            self.spark, self.path, schemas.TOPIC_RECORDS, stream=True, **self._options
        )
        if not start_after:
            return records_df
        segment_number = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*\z", 1
        )
        return records_df.where(segment_number.cast("long") > start_after)


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector; appends are at-least-once."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ) -> None:
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def append(self, df: DataFrame, label: str | None = None) -> None:
        records_df = df.select(F.col("record_value").alias("value"))
        records_df.write.save(format="kafka", topic=self.name, **self._options)

    def read(self, since: datetime | None = None) -> DataFrame:
        reader = self.spark.read.options(subscribe=self.name, **self._options)
        if since:
            reader.options(
                startingTimestamp=int(since.timestamp() * 1000),
                startingOffsetsByTimestampStrategy="latest",
            )
        return to_topic_records(reader.format("kafka").load())

    def subscribe(
        self, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        reader = self.spark.readStream.options(
            subscribe=self.name, startingOffsets=start, **self._options
        )
        return to_topic_records(reader.format("kafka").load())


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the topic record schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("timestampType").alias("timestamp_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def open_topic(spark: SparkSession, address: str, **options: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port/name``, or a file-backed topic for any other address.

    ``options`` are passed to the Spark source, e.g. ``maxOffsetsPerTrigger`` for Kafka.
    """
    if address.startswith("kafka://"):
        bootstrap_servers, _, name = address.removeprefix("kafka://").partition("/")
        if not (bootstrap_servers and name):
            raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
        return KafkaTopic(spark, bootstrap_servers, name, **options)
    return FolderTopic(spark, address, **options)
