"""Sentiment shares over sliding windows.

Arbitrarily late comments must be counted, so a windowed streaming aggregation could never evict
state, and it would replicate every row into each of its windows. Instead, comments are
pre-aggregated per minute, only those counts are replicated, and the output table holds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.functions import ratios, times
from plaudit.operators.merging import add, merge_rows
from plaudit.operators.scaling import get_time_bounds
from plaudit.operators.shares import (
    DASHBOARD_WINDOW_MINUTES,
    count_by_sentiment,
    filter_has_video_and_time,
)
from plaudit.sinks.tables import KeyedTable
from plaudit.streaming import runner

_WINDOWS_SCHEMA = f"""
    video_id string, window_start timestamp, window_end timestamp, {schemas.SENTIMENT_COUNT_FIELDS}, percentuale_positivi double"""


class SlidingWindowShares:
    """Maintains per-video sentiment shares over windows of length ``minutes`` that slide by one minute."""

    def __init__(
        self, spark: SparkSession, path: str, minutes: int = DASHBOARD_WINDOW_MINUTES
    ) -> None:
        self.table = KeyedTable(
            spark, path, _WINDOWS_SCHEMA, ["video_id", "window_start"]
        )
        self.minutes = minutes

    def start(
        self, scored_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of scored comments, which may arrive out of order."""
        projected_df = scored_df.select("video_id", "created_at", "prediction")
        return runner.start(
            projected_df,
            lambda batch_df, batch: self.add(batch_df, batch.label),
            checkpoint,
            every,
        )

    def add(self, scored_df: DataFrame, label: str | None = None) -> None:
        """Merge new comments into the window counts, reading only the stored windows that overlap their time range."""
        comments_df = filter_has_video_and_time(scored_df)
        window_seconds = self.minutes * times.MINUTE
        minute = times.period_number("created_at", times.MINUTE).alias("minute")
        minute_counts_df = count_by_sentiment(comments_df, ["video_id", minute])
        window_counts_df = (
            minute_counts_df.withColumn(
                "first",
                F.explode(F.sequence(F.col("minute") - (self.minutes - 1), "minute")),
            )
            .groupBy(
                "video_id",
                F.timestamp_seconds(F.col("first") * times.MINUTE).alias(
                    "window_start"
                ),
            )
            .agg(*ratios.sum_prediction_counts())
        )
        earliest, latest = get_time_bounds(comments_df, "created_at")
        existing_df = self.table.read().where(
            F.col("window_start").between(
                times.add_seconds(earliest, -window_seconds), latest
            )
        )
        merged_df = merge_rows(
            existing_df,
            window_counts_df,
            self.table.keys,
            {ratios.POSITIVE: add, ratios.NEGATIVE: add},
        )
        window_end = times.add_seconds("window_start", window_seconds).alias(
            "window_end"
        )
        self.table.upsert(
            merged_df.select("*", window_end, ratios.positive_share()), label
        )
