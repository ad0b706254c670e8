"""Chart rank changes, and sentiment aggregates by region and chart position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import ratios
from plaudit.functions.ratios import NEGATIVE, POSITIVE
from plaudit.operators.collect import VIDEOS_PER_CHART, filter_successful_responses
from plaudit.operators.scaling import join_group_aggregates, with_cumulative_aggregates
from plaudit.session import materialize


def compute_rank_changes(
    charts_df: DataFrame, videos_per_chart: int = VIDEOS_PER_CHART
) -> DataFrame:
    """Return the rank movement of each video in a chart or in its region's previous chart.

    The previous chart has the greatest ``(fetched_at, chart_id)`` before the current one. Its video
    ids are included in the struct being maximised, so both charts can be compared within one row.
    """
    empty_ids = F.array().cast("array<string>")
    rankings_df = (
        filter_successful_responses(charts_df)
        .dropna(subset=["region_code", "fetched_at"])
        .select(
            "chart_id",
            "region_code",
            "fetched_at",
            F.slice("entries.id", 1, videos_per_chart).alias("ids"),
        )
    )
    order_by = ["fetched_at", "chart_id"]
    paired_df = with_cumulative_aggregates(
        rankings_df,
        ["region_code"],
        order_by,
        maxima={"previous": F.struct(*order_by, "ids")},
    )
    all_ids = F.array_union(
        F.coalesce("ids", empty_ids), F.coalesce("previous.ids", empty_ids)
    )
    current_rank, previous_rank = (
        F.nullifzero(F.array_position(ids, F.col("video_id"))).cast("int")
        for ids in ("ids", "previous.ids")
    )
    movement = (
        F.when(previous_rank.isNull(), "new")
        .when(current_rank.isNull(), "dropped")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return paired_df.withColumn("video_id", F.explode(F.array_compact(all_ids))).select(
        "chart_id",
        "video_id",
        "region_code",
        current_rank.alias("chart_rank"),
        previous_rank.alias("previous_rank"),
        movement.alias("movement"),
    )


def shares_by_region(scored_df: DataFrame) -> DataFrame:
    """Return the positive share per region and video, alongside the region's overall share."""
    video_counts_df = materialize(
        scored_df.groupBy("region_code", "video_id").agg(*ratios.count_predictions())
    )
    region_totals_df = (
        video_counts_df.groupBy("region_code")
        .agg(F.count("*").alias("videos"), *ratios.sum_prediction_counts())
        .select(
            "region_code",
            "videos",
            ratios.total_comment_count().alias("region_comments"),
            ratios.positive_share().alias("region_percentuale_positivi"),
        )
    )
    return join_group_aggregates(
        video_counts_df, region_totals_df, ["region_code"], F.col("videos")
    ).select(
        "region_code",
        "video_id",
        POSITIVE,
        NEGATIVE,
        ratios.positive_share(),
        "region_comments",
        "region_percentuale_positivi",
    )


def compute_shares_by_position(scored_df: DataFrame) -> DataFrame:
    """Return the positive share per chart position, both pooled over comments and averaged over charts."""
    # Each chart position has exactly one video. Adding video_id to the grouping keys would reuse the
    # partitioning of the collector's join, which stops Spark from splitting that join's skewed partitions.
    video_id = F.first("video_id").alias("video_id")
    entry_counts_df = scored_df.groupBy("chart_pos", "chart_id").agg(
        video_id, *ratios.count_predictions()
    )
    position_totals_df = entry_counts_df.groupBy("chart_pos").agg(
        F.count("*").alias("charts"),
        F.count_distinct("video_id").alias("videos"),
        *ratios.sum_prediction_counts(),
        F.avg(ratios.positive_share()).alias("mean_chart_percentuale"),
    )
    return position_totals_df.select(
        "chart_pos",
        "charts",
        "videos",
        POSITIVE,
        NEGATIVE,
        ratios.positive_share(),
        "mean_chart_percentuale",
    )
