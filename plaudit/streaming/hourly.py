"""Hourly sentiment shares with a grace period and a side output for late comments.

Spark's built-in watermark is unsuitable: it advances with Spark's own micro-batches instead of
the recorded ``batch_no``, and it silently drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.functions import ratios, times
from plaudit.operators.merging import add, merge_rows
from plaudit.operators.scaling import (
    join_group_aggregates,
    get_time_bounds,
    with_cumulative_aggregates,
)
from plaudit.operators.shares import filter_has_video_and_time
from plaudit.session import cached
from plaudit.sinks.tables import KeyedTable
from plaudit.streaming import runner

_HOURLY_SHARES_SCHEMA = f"video_id string, hour_start timestamp, {schemas.SENTIMENT_COUNT_FIELDS}, percentuale_positivi double, late_comments bigint"
_BATCH_STATS_SCHEMA = (
    "batch_no bigint, comments bigint, earliest timestamp, latest timestamp"
)
_BATCHES_PER_BLOCK = 2**16


class HourlyShares:
    """Maintains sentiment shares per video and UTC hour.

    A batch's high-water mark (``progress``) is the latest comment time across all lower-numbered
    batches. A comment is late if its hour ended at least ``grace_seconds`` before that mark.
    """

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: int = 2 * times.HOUR
    ) -> None:
        self.table = KeyedTable(
            spark, path, _HOURLY_SHARES_SCHEMA, ["video_id", "hour_start"]
        )
        self.grace_seconds = grace_seconds

    def late_comments(self) -> DataFrame:
        """Return the comments that arrived after their hourly window closed."""
        return self.table.read_side("late", schemas.SCORED_COMMENTS)

    def start(
        self, scored_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of scored comments that arrive in ``batch_no`` order."""
        return runner.start(
            scored_df,
            lambda batch_df, batch: self.add(batch_df, batch.label),
            checkpoint,
            every,
        )

    def add(self, scored_df: DataFrame, label: str | None = None) -> None:
        """Merge comments into the hourly counts. Counts, late rows and batch statistics are committed atomically."""
        if label and self.table.holds(label):
            return
        comments_df = filter_has_video_and_time(scored_df)
        batch_stats_df = comments_df.groupBy("batch_no").agg(
            F.count("*").alias("comments"),
            F.min("created_at").alias("earliest"),
            F.max("created_at").alias("latest"),
        )
        with cached(batch_stats_df), cached(
            self._progress(batch_stats_df)
        ) as progress_df:
            hour_start = times.period_start("created_at", times.HOUR)
            window_close = times.add_seconds(
                hour_start, times.HOUR + self.grace_seconds
            )
            is_late = F.coalesce(window_close <= F.col("progress"), F.lit(False))
            with_progress_df = join_group_aggregates(
                comments_df, progress_df, ["batch_no"], F.col("comments")
            )
            counts_df = with_progress_df.groupBy(
                "video_id", hour_start.alias("hour_start")
            ).agg(
                *ratios.count_predictions(where=~is_late),
                F.count_if(is_late).alias("late_comments"),
            )
            min_event_time, _ = get_time_bounds(batch_stats_df, "earliest")
            existing_df = self.table.read().where(
                F.col("hour_start") >= times.period_start(min_event_time, times.HOUR)
            )
            merge_rules = dict.fromkeys(
                [ratios.POSITIVE, ratios.NEGATIVE, "late_comments"], add
            )
            self.table.upsert(
                merge_rows(existing_df, counts_df, self.table.keys, merge_rules).select(
                    "*", ratios.positive_share()
                ),
                label,
                sides={
                    "late": with_progress_df.where(is_late).select(*scored_df.columns),
                    "batches": batch_stats_df,
                },
            )

    def _progress(self, batch_stats_df: DataFrame) -> DataFrame:
        """Return each new batch's high-water mark (``progress``) and its count of new ``comments``."""
        previous_stats_df = self.table.read_side(
            "batches", _BATCH_STATS_SCHEMA
        ).withColumn("comments", F.lit(0))
        batches_df = (
            batch_stats_df.unionByName(previous_stats_df)
            .groupBy("batch_no")
            .agg(F.sum("comments").alias("comments"), F.max("latest").alias("latest"))
        )
        block_id = F.floor(F.col("batch_no") / _BATCHES_PER_BLOCK)
        cumulative_df = with_cumulative_aggregates(
            batches_df, [], ["batch_no"], block_id, maxima={"progress": F.col("latest")}
        )
        return cumulative_df.where(F.col("comments") > 0).drop("latest")
