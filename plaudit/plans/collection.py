"""Query plans over the archived chart and comment thread API responses."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.jobs.catalogs import CommentCatalog, VideoCatalog
from plaudit.jobs.chain import run_pipeline
from plaudit.jobs.collector import run_collector, run_raw_collector
from plaudit.model.registry import ModelRelease
from plaudit.operators import charts, collect
from plaudit.plans import inputs
from plaudit.session import new_scratch_path
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.archive import read_table, read_text_table
from plaudit.streaming import backfill
from plaudit.streaming.matching import ChartMatches


def collect_trending_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Collect and publish the comments on the top ten videos of each Italian chart."""
    scratch_dir = new_scratch_path(spark, "collector")
    request_store = SegmentStore(spark, f"{scratch_dir}/requests")
    failure_store = SegmentStore(spark, f"{scratch_dir}/failed-calls")
    return run_collector(
        *inputs.responses(spark, archive), request_store, failure_store
    ).select(
        "chart_id",
        "chart_pos",
        "response_id",
        "thread_pos",
        "video_id",
        "video_title",
        F.col("published_at").alias("created_at"),
        "comment",
    )


def collect_from_raw_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the comments parsed from raw API responses and return them along with the failed calls."""
    scratch_dir = new_scratch_path(spark, "raw-collector")
    request_store = SegmentStore(spark, f"{scratch_dir}/requests")
    failure_store = SegmentStore(spark, f"{scratch_dir}/failed-calls")
    return run_raw_collector(
        read_text_table(spark, archive, "raw_responses"), request_store, failure_store
    ).select(
        *(
            "chart_id",
            "chart_pos",
            "response_id",
            "thread_pos",
            "outcome",
            "video_id",
            "video_title",
        ),
        F.col("published_at").alias("created_at"),
        *("comment", "message"),
    )


def collect_all_regions(spark: SparkSession, archive: str) -> DataFrame:
    """Store the comments from every region's charts and report duplication per run and video."""
    comments_df = collect.collect_comments(
        *inputs.read_responses_repartitioned(spark, archive), regions=None
    )
    comment_store = SegmentStore(spark, new_scratch_path(spark, "collected-comments"))
    comment_store.append(comments_df)
    return collect.count_duplicates_per_run(
        comment_store.read(comments_df.schema.toDDL())
    )


def fetch_error_report(spark: SparkSession, archive: str) -> DataFrame:
    """Every failed API call with its message, telling disabled comments from other errors."""
    return collect.get_failed_calls(*inputs.responses(spark, archive))


def collector_run_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Count the chart entries in each collector run by comment fetch outcome."""
    return collect.compute_run_coverage(*inputs.responses(spark, archive))


def chart_movements(spark: SparkSession, archive: str) -> DataFrame:
    """Return the entries, exits and rank changes in each region's top ten since its previous chart."""
    return charts.compute_rank_changes(read_table(spark, archive, "chart_responses"))


def video_catalog_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Build the trending video catalog by upserting chart responses in batches."""
    catalog = VideoCatalog(spark, new_scratch_path(spark, "videos"))
    for batch_df in backfill.split_in_half(
        read_table(spark, archive, "chart_responses"), "chart_id"
    ):
        catalog.merge(batch_df)
    return catalog.read()


def merge_new_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Build the deduplicated comment catalog by merging thread responses in batches."""
    catalog = CommentCatalog(spark, new_scratch_path(spark, "comments"))
    for batch_df in backfill.split_in_half(
        read_table(spark, archive, "thread_responses"), "response_id"
    ):
        catalog.merge(batch_df)
    return catalog.read()


def _score_collected_comments(
    spark: SparkSession, archive: str, regions: Collection[str] | None
) -> DataFrame:
    comments_df = collect.collect_comments(
        *inputs.read_responses_repartitioned(spark, archive), regions
    )
    return inputs.load_saved_model(spark, archive).score(
        comments_df.where(F.col("comment").isNotNull())
    )


def region_sentiment_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Return each trending video's positive share alongside the overall share for its region."""
    return charts.shares_by_region(
        _score_collected_comments(spark, archive, regions=None)
    )


def chart_position_sentiment(spark: SparkSession, archive: str) -> DataFrame:
    """Return the positive share for each position in the Italian charts."""
    return charts.compute_shares_by_position(
        _score_collected_comments(spark, archive, collect.DEFAULT_REGIONS)
    )


def trending_sentiment_end_to_end(spark: SparkSession, archive: str) -> DataFrame:
    """Collect, ingest, score and store comments, then return each trending video's positive and negative share."""
    release = ModelRelease(inputs.load_saved_model(spark, archive))
    return run_pipeline(
        *inputs.read_responses_repartitioned(spark, archive),
        release,
        new_scratch_path(spark, "chain"),
    )


def stream_match_charts_to_threads(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the time-bounded stream-stream join of chart entries and comment thread responses."""
    matches = ChartMatches(spark, new_scratch_path(spark, "chart-matches"))
    charts_df, threads_df = inputs.responses(spark, archive)
    with (
        backfill.replayed_table(charts_df, "chart_id") as (chart_stream, chart_chunks),
        backfill.replayed_table(threads_df, "response_id") as (
            thread_stream,
            thread_chunks,
        ),
    ):
        start_query = partial(
            matches.start,
            chart_stream,
            thread_stream,
            new_scratch_path(spark, "checkpoint"),
        )
        backfill.run_after_each_chunk(
            zip_longest(chart_chunks, thread_chunks), start_query
        )
    return matches.table.read()
