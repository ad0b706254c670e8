"""Incremental left outer join of chart entries with their comment responses.

A stream-stream outer join requires watermarks, which would drop late rows and delay unmatched
entries. Here each input is stored in a narrow side table instead: an unmatched entry is written
immediately as a placeholder row, which is replaced by its matches whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions import times
from plaudit.operators.collect import (
    THREADS_PER_VIDEO,
    flatten_videos,
    filter_successful_responses,
)
from plaudit.operators.scaling import TimeRange
from plaudit.session import cached
from plaudit.sinks.tables import REMOVED, KeyedTable
from plaudit.streaming import runner

_ENTRY_FIELDS = "chart_id bigint, chart_pos int, video_id string, video_title string"
_RESPONSE_FIELDS = "response_id bigint, thread_count int"
_ENTRIES_SCHEMA = f"{_ENTRY_FIELDS}, fetched_at timestamp"
_RESPONSES_SCHEMA = (
    f"chart_id bigint, video_id string, fetched_at timestamp, {_RESPONSE_FIELDS}"
)


def union_entries_and_responses(
    charts_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Union the chart entries and responses eligible for matching into one batch or streaming DataFrame."""
    entries_df = flatten_videos(filter_successful_responses(charts_df)).select(
        "chart_id",
        "chart_pos",
        "video_id",
        "video_title",
        F.col("charted_at").alias("fetched_at"),
    )
    thread_count = F.least(
        F.zeroifnull(F.array_size("threads")), F.lit(THREADS_PER_VIDEO)
    ).alias("thread_count")
    successful_responses_df = filter_successful_responses(responses_df).select(
        "chart_id", "video_id", "fetched_at", "response_id", thread_count
    )
    return entries_df.unionByName(
        successful_responses_df, allowMissingColumns=True
    ).dropna(subset=["video_id", "fetched_at"])


class ChartMatches:
    """Maintains one row per entry and response fetched within ``timeout_seconds``, plus one per unmatched entry."""

    def __init__(
        self, spark: SparkSession, path: str, timeout_seconds: int = 15 * times.MINUTE
    ) -> None:
        self.table = KeyedTable(
            spark,
            path,
            f"{_ENTRY_FIELDS}, {_RESPONSE_FIELDS}",
            ["chart_id", "chart_pos", "response_id"],
        )
        self.timeout_seconds = timeout_seconds

    def start(
        self,
        charts_df: DataFrame,
        responses_df: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of chart responses and a stream of thread responses."""
        return runner.start(
            union_entries_and_responses(charts_df, responses_df),
            lambda batch_df, batch: self.add(batch_df, batch.label),
            checkpoint,
            every,
        )

    def add(self, incoming_df: DataFrame, label: str | None = None) -> None:
        """Join new :func:`union_entries_and_responses` rows with each other and with stored rows within the timeout."""
        with cached(incoming_df):
            time_range = TimeRange.of(incoming_df, "fetched_at")
            lookup_range = time_range.widened(self.timeout_seconds)
            stored_entries_df = self.table.read_side(
                "entries", _ENTRIES_SCHEMA, lookup_range
            ).where(lookup_range.holds("fetched_at"))
            stored_responses_df = self.table.read_side(
                "responses", _RESPONSES_SCHEMA, lookup_range
            ).where(lookup_range.holds("fetched_at"))
            entries_df = incoming_df.where(F.col("response_id").isNull()).select(
                *stored_entries_df.columns
            )
            responses_df = incoming_df.where(F.col("response_id").isNotNull()).select(
                *stored_responses_df.columns
            )

            matches_df = self._timely(
                entries_df, responses_df.union(stored_responses_df)
            ).union(self._timely(stored_entries_df, responses_df))
            placeholders_df = (
                matches_df.unionByName(
                    entries_df.drop("fetched_at"), allowMissingColumns=True
                )
                .groupBy("chart_id", "chart_pos", "video_id", "video_title")
                .agg((F.count("response_id") > 0).alias(REMOVED))
            )
            changes_df = matches_df.withColumn(REMOVED, F.lit(False)).unionByName(
                placeholders_df, allowMissingColumns=True
            )
            self.table.upsert(
                changes_df,
                label,
                sides={"entries": entries_df, "responses": responses_df},
                period=time_range,
            )

    def _timely(self, entries_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        joined_df = entries_df.withColumnRenamed("fetched_at", "charted_at").join(
            responses_df, ["chart_id", "video_id"]
        )
        deadline = times.add_seconds("charted_at", self.timeout_seconds)
        return joined_df.where(
            F.col("fetched_at").between(F.col("charted_at"), deadline)
        ).drop("charted_at", "fetched_at")
