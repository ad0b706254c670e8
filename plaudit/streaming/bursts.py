"""Sessionize each video's comments into bursts.

Spark's session windows either drop late rows or rewrite every session in each batch, and they
send all rows of a video to one task. Here rows are pre-aggregated into short time buckets, so the
window that merges them into bursts processes at most a few rows per video and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.functions import ratios, times
from plaudit.operators.scaling import get_time_bounds
from plaudit.operators.shares import filter_has_video_and_time
from plaudit.session import cached
from plaudit.sinks.tables import REMOVED, KeyedTable
from plaudit.streaming import runner

_BURSTS_SCHEMA = f"video_id string, burst_start timestamp, burst_end timestamp, {schemas.SENTIMENT_COUNT_FIELDS}, percentuale_positivi double"


class CommentBursts:
    """Maintains bursts: per-video sessions in which consecutive comments are at most ``gap_seconds`` apart.

    The table is keyed by burst end time, so reads can skip bursts that ended long before a batch's
    earliest comment.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = 15 * times.MINUTE
    ) -> None:
        self.table = KeyedTable(spark, path, _BURSTS_SCHEMA, ["video_id", "burst_end"])
        self.gap_seconds = gap_seconds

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
        """Merge comments into the table. A late comment may extend a stored burst or merge two bursts."""
        # Buckets are ``gap_seconds`` wide, so all comments in a bucket belong to the same burst.
        time_bucket = times.period_number("created_at", self.gap_seconds).alias("slot")
        grouped = filter_has_video_and_time(scored_df).groupBy("video_id", time_bucket)
        partial_bursts_df = grouped.agg(
            F.min("created_at").alias("burst_start"),
            F.max("created_at").alias("burst_end"),
            *ratios.count_predictions(),
        ).drop("slot")
        with cached(partial_bursts_df):
            min_start, _ = get_time_bounds(partial_bursts_df, "burst_start")
            merge_candidates_df = (
                self.table.read()
                .where(
                    F.col("burst_end")
                    >= times.add_seconds(min_start, -self.gap_seconds)
                )
                .join(partial_bursts_df, "video_id", "left_semi")
                .select(*partial_bursts_df.columns, F.lit(True).alias("stored"))
            )
            self.table.upsert(
                self._changes(
                    partial_bursts_df.withColumn("stored", F.lit(False)).unionByName(
                        merge_candidates_df
                    )
                ),
                label,
            )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return upserts for bursts with new comments, and tombstones for the stored bursts they supersede."""
        video_window = Window.partitionBy("video_id").orderBy("burst_start", "stored")
        prev_max_end = F.max("burst_end").over(
            video_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = F.col("burst_start") > times.add_seconds(
            prev_max_end, self.gap_seconds
        )
        burst_window = Window.partitionBy("video_id", "burst_no")
        affected_df = (
            intervals_df.withColumn("opens", is_new_burst)
            .withColumn("burst_no", F.count_if("opens").over(video_window))
            .withColumns(
                {
                    "end": F.max("burst_end").over(burst_window),
                    "untouched": F.every("stored").over(burst_window),
                }
            )
            .where(~F.col("untouched"))
        )
        is_superseded = F.col("stored") & (F.col("burst_end") != F.col("end"))
        tombstone_flags = F.when(is_superseded, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        return (
            affected_df.withColumn(REMOVED, F.explode(tombstone_flags))
            .withColumn(
                "burst_end",
                F.when(F.col(REMOVED), F.col("burst_end")).otherwise(F.col("end")),
            )
            .groupBy("video_id", "burst_end", REMOVED)
            .agg(
                F.min("burst_start").alias("burst_start"),
                *ratios.sum_prediction_counts(),
            )
            .select("*", ratios.positive_share())
        )
