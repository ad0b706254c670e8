"""Extract comment records from saved API responses and report on failed calls."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.payloads import error_message

DEFAULT_REGIONS = ("IT",)
VIDEOS_PER_CHART = 10
THREADS_PER_VIDEO = 100

# Substring of the API error message returned when a video has comments disabled.
_COMMENTS_DISABLED_MESSAGE = "disabled comments"

_CALL_JOIN_KEYS = ["chart_id", "video_id"]


def filter_successful_responses(responses_df: DataFrame) -> DataFrame:
    """Keep responses with a null ``error_body``. An empty error body still counts as a failure."""
    return responses_df.where(F.col("error_body").isNull())


def filter_by_regions(
    charts_df: DataFrame, regions: Collection[str] | None = DEFAULT_REGIONS
) -> DataFrame:
    """Keep the charts for ``regions`` (case-sensitive). ``None`` keeps every chart with a non-null region."""
    region = F.col("region_code")
    return charts_df.where(
        region.isNotNull() if regions is None else region.isin(*regions)
    )


def _limit_array(array_col: str, limit: int | None) -> Column:
    return F.col(array_col) if limit is None else F.slice(array_col, 1, limit)


def flatten_videos(
    charts_df: DataFrame, limit: int | None = VIDEOS_PER_CHART
) -> DataFrame:
    """Explode each chart's first ``limit`` entries into rows with a zero-based ``chart_pos``."""
    entries_df = charts_df.select(
        "*", F.posexplode(_limit_array("entries", limit)).alias("chart_pos", "entry")
    )
    return entries_df.select(
        "chart_id",
        "run_id",
        "region_code",
        F.col("fetched_at").alias("charted_at"),
        "chart_pos",
        F.col("entry.id").alias("video_id"),
        F.col("entry.snippet.title").alias("video_title"),
    )


def flatten_comments(
    responses_df: DataFrame, limit: int | None = THREADS_PER_VIDEO
) -> DataFrame:
    """Explode each response's first ``limit`` threads into one row per top-level comment, ignoring replies."""
    threads_df = responses_df.select(
        "*", F.posexplode(_limit_array("threads", limit)).alias("thread_pos", "thread")
    )
    top_level = F.col("thread.snippet.top_level_comment.snippet")
    fields = {
        "published_at": top_level["published_at"],
        "comment": top_level["text_display"],
    }
    return threads_df.withColumns(fields).drop("threads", "thread")


def join_responses_to_videos(
    responses_df: DataFrame, videos_df: DataFrame
) -> DataFrame:
    """Join each successful thread response to the chart entries that triggered the call.

    Both sides grow with the data, so there is no broadcast hint. A skewed key with many responses
    matches the entries of only one chart, so adaptive query execution can split it across tasks.
    Threads stay nested, so each title is shuffled once per page instead of once per comment.
    """
    return videos_df.join(
        filter_successful_responses(responses_df).drop("error_body"), _CALL_JOIN_KEYS
    )


def exclude_failed_videos(videos_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Drop chart entries that have at least one failed comment call."""
    failed_keys_df = (
        responses_df.where(F.col("error_body").isNotNull())
        .select(_CALL_JOIN_KEYS)
        .distinct()
    )
    return videos_df.join(failed_keys_df, _CALL_JOIN_KEYS, "left_anti")


def collect_comments(
    charts_df: DataFrame,
    responses_df: DataFrame,
    regions: Collection[str] | None = DEFAULT_REGIONS,
    videos_per_chart: int = VIDEOS_PER_CHART,
    threads_per_video: int = THREADS_PER_VIDEO,
) -> DataFrame:
    """Return the comments on the top videos in the charts for ``regions``.

    Comments are not deduplicated: they have no id, and two different comments can have the same text.
    """
    videos_df = flatten_videos(
        filter_by_regions(filter_successful_responses(charts_df), regions),
        videos_per_chart,
    )
    return flatten_comments(
        join_responses_to_videos(responses_df, videos_df), threads_per_video
    )


def build_post_requests(comments_df: DataFrame) -> DataFrame:
    """Build one POST request per collected comment, with the comment record as its body.

    The id and timestamp are deterministic, so republishing produces exact duplicates that ingest can
    detect. If neither the response nor the chart has a timestamp, it defaults to the Unix epoch.
    """
    record = F.struct(
        F.col("video_id").alias("videoId"),
        F.col("video_title").alias("videoTitle"),
        F.col("published_at").alias("created_at"),
        "comment",
    )
    return comments_df.select(
        F.xxhash64("chart_id", "chart_pos", "response_id", "thread_pos").alias(
            "request_id"
        ),
        F.coalesce("fetched_at", "charted_at", F.timestamp_seconds(F.lit(0))).alias(
            "received_at"
        ),
        F.struct(
            F.lit("POST").alias("method"), F.lit("HTTP/1.1").alias("version")
        ).alias("http"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("body"),
    )


def classify_errors(responses_df: DataFrame) -> DataFrame:
    """Return failed responses with their error ``message`` and a ``reason``: comments_disabled or other."""
    failed_df = responses_df.where(F.col("error_body").isNotNull())
    reason = F.when(
        F.col("message").contains(_COMMENTS_DISABLED_MESSAGE), "comments_disabled"
    ).otherwise("other")
    return failed_df.withColumn(
        "message", error_message(F.col("error_body"))
    ).withColumn("reason", reason)


def get_failed_calls(charts_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return all failed chart and thread calls, with the chart's region where known."""
    chart_calls_df = classify_errors(charts_df).withColumns(
        {
            "call_kind": F.lit("chart"),
            "call_id": F.col("chart_id"),
            "video_id": F.lit(None).cast("string"),
        }
    )
    thread_calls_df = (
        classify_errors(responses_df)
        .join(charts_df.select("chart_id", "region_code"), "chart_id", "left")
        .withColumns({"call_kind": F.lit("thread"), "call_id": F.col("response_id")})
    )
    columns = ["call_kind", "call_id", "region_code", "video_id", "message", "reason"]
    return chart_calls_df.select(columns).unionByName(thread_calls_df.select(columns))


def compute_run_coverage(
    charts_df: DataFrame,
    responses_df: DataFrame,
    videos_per_chart: int = VIDEOS_PER_CHART,
) -> DataFrame:
    """Count fetched, disabled, failed and missing (never requested) chart entries per collector run.

    An entry with several responses is counted once, under its best outcome.
    """
    fetched, disabled, failed = range(3)
    outcome = (
        F.when(F.col("error_body").isNull(), fetched)
        .when(
            error_message(F.col("error_body")).contains(_COMMENTS_DISABLED_MESSAGE),
            disabled,
        )
        .otherwise(failed)
    )
    best_outcomes_df = responses_df.groupBy(_CALL_JOIN_KEYS).agg(
        F.min(outcome).alias("outcome")
    )
    entries_df = flatten_videos(
        filter_successful_responses(charts_df), videos_per_chart
    ).join(best_outcomes_df, _CALL_JOIN_KEYS, "left")
    chart_calls_df = charts_df.select(
        "run_id", F.col("error_body").isNotNull().alias("chart_failed")
    )
    is_entry = F.col("chart_failed").isNull()
    return (
        chart_calls_df.unionByName(
            entries_df.select("run_id", "outcome"), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(
            F.count("chart_failed").alias("charts"),
            F.count_if("chart_failed").alias("failed_charts"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(F.col("outcome") == fetched).alias("fetched"),
            F.count_if(F.col("outcome") == disabled).alias("disabled"),
            F.count_if(F.col("outcome") == failed).alias("failed"),
            F.count_if(is_entry & F.col("outcome").isNull()).alias("missing"),
        )
    )


def count_duplicates_per_run(comments_df: DataFrame) -> DataFrame:
    """Count distinct regions, total records and distinct comments per run and video."""
    return comments_df.groupBy("run_id", "video_id").agg(
        F.count_distinct("region_code").alias("regions"),
        F.count("*").alias("records"),
        F.count_distinct(F.struct("published_at", "comment")).alias(
            "distinct_comments"
        ),
    )
