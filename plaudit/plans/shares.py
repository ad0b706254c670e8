"""Plans that compute positive and negative shares from the archived, already scored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs import export
from plaudit.jobs.catalogs import LatestShares
from plaudit.operators import shares
from plaudit.operators.scaling import get_time_bounds
from plaudit.session import new_scratch_path
from plaudit.sinks.search_index import BulkFileIndex
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.archive import read_table, read_text_table
from plaudit.streaming import backfill
from plaudit.streaming.bursts import CommentBursts
from plaudit.streaming.dashboard import Dashboard
from plaudit.streaming.hourly import HourlyShares
from plaudit.streaming.sliding import SlidingWindowShares


def _read_scored_comments(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "scored_comments")


def video_overall_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each video's sentiment shares across all batches."""
    return shares.compute_overall_shares(_read_scored_comments(spark, archive))


def dashboard_recent_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each video's shares in the 15 minutes up to the latest comment."""
    scored = _read_scored_comments(spark, archive)
    _, latest_time = get_time_bounds(scored, "created_at")
    return shares.compute_current_shares(scored.where(shares.is_recent(latest_time)))


def dashboard_panel_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Trigger one dashboard refresh and return the total, video, minute and term panels for the last 15 minutes."""
    base_dir = new_scratch_path(spark, "dashboard")
    dashboard = Dashboard(spark, f"{base_dir}/panels")
    dashboard.start(
        lambda: _read_scored_comments(spark, archive),
        f"{base_dir}/checkpoint",
        every=None,
    ).awaitTermination()
    return dashboard.table.read()


def shares_without_recollection(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each video's positive share before and after deduplicating comments collected more than once."""
    return shares.compare_deduplicated_shares(_read_scored_comments(spark, archive))


def sentiment_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Compute comment volume and positive share for every hour, with a trailing 24-hour share."""
    return shares.build_hourly_timeline(_read_scored_comments(spark, archive))


def daily_sentiment_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Write the summary table of shares by day and video, with totals, and read it back."""
    return export.write_daily_summary(
        _read_scored_comments(spark, archive), new_scratch_path(spark, "daily-summary")
    )


def daily_video_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Return each day's top 10 and bottom 10 videos by positive share."""
    return shares.rank_videos_by_day(_read_scored_comments(spark, archive))


def video_share_history(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each video's daily positive share, with the change since its previous active day and a running share."""
    return shares.compute_share_history(_read_scored_comments(spark, archive))


def latest_video_shares_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Incrementally upsert each video's shares from its latest batch into the serving table."""
    latest_shares = LatestShares(spark, new_scratch_path(spark, "latest-shares"))
    for increment in backfill.split_in_half(
        _read_scored_comments(spark, archive), "batch_no"
    ):
        latest_shares.merge(increment)
    return latest_shares.read()


def export_result_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Export the result rows as JSON documents, and return each document with its fields."""
    return export.export_documents(
        _read_scored_comments(spark, archive), new_scratch_path(spark, "documents")
    )


def search_index_delivery(spark: SparkSession, archive: str) -> DataFrame:
    """Write the index mapping and bulk requests for all results, and count rejected documents per batch."""
    base_dir = new_scratch_path(spark, "search-index")
    index = BulkFileIndex(spark, f"{base_dir}/index")
    reject_store = SegmentStore(spark, f"{base_dir}/refused")
    return export.index_batches(
        _read_scored_comments(spark, archive), index, reject_store
    )


def deliver_queued_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Deliver the documents that another writer queued, and list those that break the mapping with the reason."""
    base_dir = new_scratch_path(spark, "search-index")
    index = BulkFileIndex(spark, f"{base_dir}/index")
    reject_store = SegmentStore(spark, f"{base_dir}/refused")
    return export.deliver_queued(
        read_text_table(spark, archive, "queued_documents"), index, reject_store
    )


def stream_sliding_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill each video's shares in 15-minute windows with a 1-minute slide."""
    sliding_shares = SlidingWindowShares(
        spark, new_scratch_path(spark, "sliding-shares")
    )
    backfill.from_table(
        _read_scored_comments(spark, archive).drop("video_title", "comment"),
        "batch_no",
        sliding_shares.start,
    )
    return sliding_shares.table.read()


def stream_hourly_shares_with_cutoff(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill each video's hourly shares, accepting late data for two hours after each window ends."""
    hourly_shares = HourlyShares(spark, new_scratch_path(spark, "hourly-shares"))
    backfill.from_table(
        _read_scored_comments(spark, archive), "batch_no", hourly_shares.start
    )
    return hourly_shares.table.read()


def stream_comment_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill each video's comment bursts: session windows separated by gaps of more than 15 minutes."""
    bursts = CommentBursts(spark, new_scratch_path(spark, "bursts"))
    backfill.from_table(
        _read_scored_comments(spark, archive).drop("video_title", "comment"),
        "batch_no",
        bursts.start,
    )
    return bursts.table.read()
