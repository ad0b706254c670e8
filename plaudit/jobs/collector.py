"""Collector job: convert saved API responses into requests for the ingest stream."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators import collect
from plaudit.session import run_in_parallel, materialize
from plaudit.sinks.segments import SegmentStore
from plaudit.sources import api_responses

FAILED_CALLS_SCHEMA = "call_kind string, call_id bigint, region_code string, video_id string, message string, reason string"


def _publish(
    comments: DataFrame,
    failed_calls: DataFrame,
    request_store: SegmentStore,
    failure_store: SegmentStore,
    label: str | None,
) -> DataFrame:
    comments = materialize(comments)
    outputs = [
        (request_store, collect.build_post_requests(comments)),
        (failure_store, failed_calls),
    ]
    run_in_parallel(
        comments.sparkSession,
        [partial(store.append, df, label) for store, df in outputs],
    )
    return comments


def run_collector(
    charts: DataFrame,
    responses: DataFrame,
    request_store: SegmentStore,
    failure_store: SegmentStore,
    regions: Collection[str] | None = collect.DEFAULT_REGIONS,
    videos_per_chart: int = collect.VIDEOS_PER_CHART,
    threads_per_video: int = collect.THREADS_PER_VIDEO,
    label: str | None = None,
) -> DataFrame:
    """Publish every collected comment to ``request_store`` and return the comments.

    Failed API calls are recorded in ``failure_store`` and never fail the job. Rerunning with the
    same ``label`` publishes nothing.
    """
    comments = collect.collect_comments(
        charts, responses, regions, videos_per_chart, threads_per_video
    )
    return _publish(
        comments,
        collect.get_failed_calls(charts, responses),
        request_store,
        failure_store,
        label,
    )


def run_raw_collector(
    raw_responses: DataFrame,
    request_store: SegmentStore,
    failure_store: SegmentStore,
    regions: Collection[str] | None = None,
    videos_per_chart: int | None = None,
    threads_per_video: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Like :func:`run_collector`, but for raw API responses, and by default for all charts with no limits.

    Returns the comments and the failed calls, distinguished by ``outcome``: comment, comments_disabled or other.
    """
    calls = materialize(api_responses.parse_api_responses(raw_responses))
    charts = collect.filter_successful_responses(
        api_responses.to_chart_responses(calls)
    )
    videos = collect.flatten_videos(
        collect.filter_by_regions(charts, regions) if regions else charts,
        videos_per_chart,
    )
    pages = collect.join_responses_to_videos(
        api_responses.to_thread_responses(calls), videos
    )
    comments = collect.flatten_comments(pages, threads_per_video)
    failed_calls = collect.classify_errors(calls)
    call_id = F.col("response_id").alias("call_id")
    failure_report = failed_calls.select(
        "call_kind", call_id, "region_code", "video_id", "message", "reason"
    )
    published = _publish(
        comments, failure_report, request_store, failure_store, label
    ).withColumn("outcome", F.lit("comment"))
    failure_outcomes = failed_calls.select(
        "chart_id",
        "response_id",
        "video_id",
        "message",
        F.col("reason").alias("outcome"),
    )
    return published.unionByName(failure_outcomes, allowMissingColumns=True)
