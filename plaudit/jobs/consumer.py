"""Consume topics as a named consumer group that tracks its committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.operators.offsets import PARTITION, summarize_consumption, seek_to_offsets
from plaudit.operators.scaling import broadcast_if_small
from plaudit.session import materialize
from plaudit.sinks.tables import KeyedTable


class ConsumerGroup:
    """Consumer group that commits its offsets and output atomically, so each record is copied exactly once."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str) -> None:
        schema = "topic string, partition_no bigint, next_offset bigint"
        self._positions = KeyedTable(spark, f"{base_dir}/{name}", schema, PARTITION)

    def positions(self) -> DataFrame:
        """Return the committed ``next_offset`` of every partition the group has read from."""
        return self._positions.read()

    def output(self) -> DataFrame:
        """Return every record the group has consumed, unmodified."""
        return self._positions.read_side("records", schemas.TOPIC_RECORDS)

    def report(self) -> DataFrame:
        """Return per-partition statistics: records, null values, bytes, first and next offset, and offset gaps."""
        return summarize_consumption(self.output(), self.positions())

    def catch_up(self, records: DataFrame) -> None:
        """Call :meth:`consume` until no unread records remain."""
        while self.consume(records):
            pass

    def consume(self, records: DataFrame, portion: float = 1.0) -> bool:
        """Copy the unread records, or only the first ``portion`` of each partition's unread offsets.

        A partition without a committed offset is read from the earliest offset. Returns whether
        any records were consumed.
        """
        if not 0 < portion <= 1:
            raise ValueError("portion must be above 0 and at most 1")
        offset = F.col("record_offset")
        unread = seek_to_offsets(records, self.positions(), keep_others=True)
        num_deferred = F.floor((F.max(offset) - F.min(offset)) * (1 - portion))
        end_offsets = materialize(
            unread.groupBy(PARTITION).agg(
                (F.max(offset) + 1 - num_deferred).alias("next_offset")
            )
        )
        if end_offsets.isEmpty():
            return False
        consumed = unread.join(broadcast_if_small(end_offsets), PARTITION).where(
            offset < F.col("next_offset")
        )
        self._positions.upsert(
            end_offsets, sides={"records": consumed.select(*records.columns)}
        )
        return True
