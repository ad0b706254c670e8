"""Parsers for raw chart and comment thread responses from the video API, stored with the body as JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.payloads import parse_typed_object
from plaudit.operators.scaling import with_column_computed_once

CHART, THREAD = "chart", "thread"

# The subset of response fields to parse, using the API's field names.
_API_VIDEOS_SCHEMA = "items array<struct<id string, snippet struct<title string>>>"
_API_THREADS_SCHEMA = """items array<struct<snippet struct<topLevelComment struct<
    snippet struct<publishedAt string, textDisplay string>>>>>"""

# The same thread structure with the snake_case field names that the collector's operators expect.
_NORMALIZED_THREADS_SCHEMA = """array<struct<snippet struct<top_level_comment struct<
    snippet struct<published_at string, text_display string>>>>>"""


def parse_api_responses(raw_df: DataFrame) -> DataFrame:
    """Parse chart and thread responses into ``entries`` or ``threads``, setting ``error_body`` for failed calls.

    A call succeeds only if its status is 200 and its body is a single JSON object. Other call kinds are filtered out.
    """
    call_kind = F.col("call_kind")

    def parse_body(expected_kind: str, schema: str) -> Column:
        return F.when(
            (call_kind == expected_kind) & (F.col("http_status") == 200),
            parse_typed_object(F.col("body"), schema),
        )

    parsed_df = with_column_computed_once(
        raw_df.where(call_kind.isin(CHART, THREAD)),
        "_chart",
        parse_body(CHART, _API_VIDEOS_SCHEMA),
    )
    parsed_df = with_column_computed_once(
        parsed_df, "_page", parse_body(THREAD, _API_THREADS_SCHEMA)
    )
    is_failed = F.col("_chart").isNull() & F.col("_page").isNull()
    return parsed_df.select(
        *(
            "call_kind",
            "response_id",
            "chart_id",
            "region_code",
            "video_id",
            "fetched_at",
        ),
        F.col("_chart.items").alias("entries"),
        F.col("_page.items").cast(_NORMALIZED_THREADS_SCHEMA).alias("threads"),
        F.when(is_failed, F.coalesce("body", F.lit(""))).alias("error_body"),
    )


def to_chart_responses(parsed_df: DataFrame) -> DataFrame:
    """Select the chart responses from the output of :func:`parse_api_responses`. The run is unknown, so ``run_id`` is null."""
    return parsed_df.where(F.col("call_kind") == CHART).select(
        F.col("response_id").alias("chart_id"),
        F.lit(None).cast("long").alias("run_id"),
        *("region_code", "fetched_at", "entries", "error_body"),
    )


def to_thread_responses(parsed_df: DataFrame) -> DataFrame:
    """Select the thread responses from the output of :func:`parse_api_responses`."""
    threads_df = parsed_df.where(F.col("call_kind") == THREAD)
    return threads_df.select(
        "response_id", "chart_id", "video_id", "fetched_at", "threads", "error_body"
    )
