"""Positive and negative shares of scored comments.

Every function pre-aggregates before it shuffles. Windows run only over the resulting counts, at a
grain such as the day, so a video with a third of all comments costs no more than scanning its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions import ratios, times
from plaudit.functions.ratios import NEGATIVE, POSITIVE
from plaudit.operators.scaling import join_group_aggregates, top_n_per_group
from plaudit.session import materialize

DASHBOARD_WINDOW_MINUTES = 15


def filter_has_video(scored: DataFrame) -> DataFrame:
    """Return the comments with a non-null ``video_id``. An empty string counts as a valid id."""
    return scored.where(F.col("video_id").isNotNull())


def filter_has_video_and_time(scored: DataFrame) -> DataFrame:
    """Return the comments with a non-null ``video_id`` and ``created_at``."""
    return filter_has_video(scored).where(F.col("created_at").isNotNull())


def count_by_sentiment(scored: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count the positive and negative comments in each group."""
    return scored.groupBy(*keys).agg(*ratios.count_predictions())


def join_sentiment_counts(
    scored: DataFrame,
    keys: Sequence[str] = ("video_id",),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join each group's positive and negative counts onto its comments. Comments with a null key are dropped.

    If the result of :func:`count_by_sentiment` is already materialized, pass it as ``counts``.
    """
    group_counts = count_by_sentiment(scored, keys) if counts is None else counts
    return join_group_aggregates(
        scored,
        group_counts,
        keys,
        ratios.total_comment_count(),
        stored=counts is not None,
    )


def with_shares(
    scored: DataFrame,
    keys: Sequence[str] = ("video_id",),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add each group's positive and negative counts and percentages to its comments.

    The aggregates repeat on every row of a group, so recount predictions instead of summing them.
    ``scored`` is read more than once: cache or materialize it first if it is expensive to compute.
    """
    return join_sentiment_counts(scored, keys, counts).select(
        "*", ratios.positive_share(), ratios.negative_share()
    )


def is_recent(now: Column, minutes: int = DASHBOARD_WINDOW_MINUTES) -> Column:
    """Check whether ``created_at`` is within the last ``minutes`` up to ``now``, inclusive at both ends."""
    return F.col("created_at").between(
        times.add_seconds(now, -minutes * times.MINUTE), now
    )


def _latest_title(*order_by: str) -> Column:
    """Return an aggregate for the last non-null title when sorted by ``order_by``."""
    sort_key = F.when(F.col("video_title").isNotNull(), F.struct(*order_by))
    return F.max_by("video_title", sort_key).alias("video_title")


def compute_current_shares(scored: DataFrame) -> DataFrame:
    """Compute each video's shares, with its latest title and latest comment timestamp."""
    by_video = filter_has_video(scored).groupBy("video_id")
    counts = by_video.agg(
        _latest_title("created_at", "result_id"),
        F.max("created_at").alias("last_comment_at"),
        *ratios.count_predictions(),
    )
    return counts.select(
        "video_id", "video_title", "last_comment_at", *ratios.share_columns()
    )


def recompute_shares(results: DataFrame) -> DataFrame:
    """Recompute each video's shares over all stored results, ignoring batch boundaries."""
    counts = results.groupBy("video_id").agg(
        F.max("video_title").alias("video_title"), *ratios.count_predictions()
    )
    return counts.select("video_id", "video_title", *ratios.share_columns())


def compute_overall_shares(scored: DataFrame) -> DataFrame:
    """Compute each video's shares over all batches, with its lowest and highest per-batch positive share."""
    by_batch = filter_has_video(scored).groupBy("video_id", "batch_no")
    batch_counts = by_batch.agg(_latest_title("result_id"), *ratios.count_predictions())
    video_stats = batch_counts.groupBy("video_id").agg(
        _latest_title("batch_no"),
        *ratios.sum_prediction_counts(),
        F.count("*").alias("batches"),
        F.min(ratios.positive_share()).alias("lowest_batch_percentuale"),
        F.max(ratios.positive_share()).alias("highest_batch_percentuale"),
    )
    return video_stats.select(
        "video_id",
        "video_title",
        *ratios.share_columns(),
        "batches",
        "lowest_batch_percentuale",
        "highest_batch_percentuale",
    )


def compare_deduplicated_shares(scored: DataFrame) -> DataFrame:
    """Compute each video's positive share before and after deduplicating by text, keeping the first occurrence."""
    text_counts = (
        filter_has_video(scored)
        .where(F.col("comment").isNotNull())
        .groupBy("video_id", "comment")
        .agg(
            *ratios.count_predictions(),
            F.min_by("prediction", F.struct("batch_no", "result_id")).alias("first"),
        )
    )
    video_counts = text_counts.groupBy("video_id").agg(
        *ratios.sum_prediction_counts(),
        F.count("*").alias("distinct_comments"),
        F.count_if(F.col("first") == 1).alias("distinct_positive"),
    )
    return video_counts.select(
        "video_id",
        ratios.total_comment_count().alias("comments"),
        ratios.positive_share(),
        "distinct_comments",
        ratios.percentage("distinct_positive", "distinct_comments").alias(
            "distinct_percentuale_positivi"
        ),
    )


def build_hourly_timeline(scored: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Return one row per hour from the first comment to the last, with hourly and trailing positive shares.

    Each hour's counts are exploded to every hour whose trailing window includes it, which avoids
    an unpartitioned window over the whole timeline.
    """
    timestamped = scored.where(F.col("created_at").isNotNull())
    hourly_counts = materialize(
        count_by_sentiment(
            timestamped, [times.period_number("created_at", times.HOUR).alias("source")]
        )
    )
    first_hour, last_hour = hourly_counts.agg(F.min("source"), F.max("source")).first()
    if first_hour is None:
        first_hour, last_hour = 0, -1
    target_hours = F.sequence(
        "source", F.least(F.col("source") + (trailing_hours - 1), F.lit(last_hour))
    )
    all_hours = scored.sparkSession.range(first_hour, last_hour + 1).toDF("hour")
    exploded = hourly_counts.withColumn("hour", F.explode(target_hours)).unionByName(
        all_hours, allowMissingColumns=True
    )
    is_source_hour = F.col("source") == F.col("hour")
    totals = exploded.groupBy("hour").agg(
        *(
            F.zeroifnull(F.sum(F.when(is_source_hour, F.col(name)))).alias(name)
            for name in (POSITIVE, NEGATIVE)
        ),
        F.zeroifnull(F.sum(ratios.total_comment_count())).alias("trailing_comments"),
        F.sum(POSITIVE).alias("trailing_positive"),
    )
    return totals.select(
        F.timestamp_seconds(F.col("hour") * times.HOUR).alias("hour_start"),
        POSITIVE,
        NEGATIVE,
        ratios.positive_share(),
        "trailing_comments",
        ratios.percentage("trailing_positive", "trailing_comments").alias(
            "trailing_percentuale_positivi"
        ),
    )


def compute_daily_counts(scored: DataFrame) -> DataFrame:
    """Count positive and negative comments per video and UTC day."""
    day = times.utc_date("created_at").alias("comment_day")
    return count_by_sentiment(filter_has_video_and_time(scored), ["video_id", day])


def build_daily_rollup(scored: DataFrame) -> DataFrame:
    """Compute shares by day and video, with subtotals per day and per video and a grand total."""
    grain = F.array(*map(F.lit, ("day_video", "day", "video", "all")))[
        F.grouping_id().cast("int")
    ]
    cube = (
        compute_daily_counts(scored)
        .withColumn("video", F.col("video_id"))
        .cube("comment_day", "video_id")
        .agg(
            grain.alias("grain"),
            F.count_distinct("video").alias("videos"),
            *ratios.sum_prediction_counts(),
        )
    )
    return cube.select(
        "grain",
        "comment_day",
        "video_id",
        "videos",
        POSITIVE,
        NEGATIVE,
        ratios.positive_share(),
    )


def rank_videos_by_day(
    scored: DataFrame, top_n: int = 10, min_comments: int = 5
) -> DataFrame:
    """Rank each day's best videos by positive share and its worst videos by negative share."""
    daily_counts = compute_daily_counts(scored).withColumn(
        "comments", ratios.total_comment_count()
    )
    counts_by_direction = F.create_map(
        F.lit("best"), POSITIVE, F.lit("worst"), NEGATIVE
    )
    candidates = daily_counts.where(F.col("comments") >= min_comments).select(
        "*", F.explode(counts_by_direction).alias("direction", "votes")
    )
    order_by = [
        ratios.fraction_sort_key(F.col("votes"), F.col("comments")).desc(),
        F.desc("comments"),
        "video_id",
    ]
    return top_n_per_group(
        candidates, ["comment_day", "direction"], order_by, top_n, "video_rank"
    ).select(
        "comment_day",
        "direction",
        "video_rank",
        "video_id",
        "comments",
        ratios.positive_share(),
    )


def compute_share_history(scored: DataFrame) -> DataFrame:
    """Compute each video's daily share, the change since its previous day with comments, and its running share."""
    video_window = Window.partitionBy("video_id").orderBy("comment_day")
    running_window = video_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    share = F.col("percentuale_positivi")
    running_comments = F.sum(ratios.total_comment_count()).over(running_window)
    return (
        compute_daily_counts(scored)
        .select("*", ratios.positive_share())
        .select(
            "*",
            F.lag("comment_day").over(video_window).alias("previous_day"),
            (share - F.lag(share).over(video_window)).alias("change_points"),
            running_comments.alias("running_comments"),
            ratios.percentage(
                F.sum(POSITIVE).over(running_window), running_comments
            ).alias("running_percentuale_positivi"),
        )
    )


def compute_shares_by_publish_day(scored: DataFrame) -> DataFrame:
    """Compute each video's share by comment publish day, and count the comments received on a different day."""
    publish_day = times.utc_date("created_at")
    with_publish_day = scored.select(
        "video_id", "prediction", "received_at", publish_day.alias("publish_day")
    )
    counts = with_publish_day.groupBy("video_id", "publish_day").agg(
        *ratios.count_predictions(),
        F.count_if(times.utc_date("received_at") != F.col("publish_day")).alias(
            "arrived_other_day"
        ),
    )
    return counts.select(
        "video_id",
        "publish_day",
        POSITIVE,
        NEGATIVE,
        ratios.positive_share(),
        "arrived_other_day",
    )
