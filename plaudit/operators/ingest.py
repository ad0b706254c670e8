"""Convert HTTP requests into topic events, and report ingest outcomes and arrival lag."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions import payloads, times
from plaudit.operators.records import STATUS_ACCEPTED, parse_records
from plaudit.operators.scaling import (
    join_group_aggregates,
    with_column_computed_once,
    with_cumulative_aggregates,
)
from plaudit.session import materialize

# Top-level fields that hold transport metadata rather than comment data.
TRANSPORT_FIELDS = (
    "@timestamp",
    "@version",
    "http",
    "url",
    "user_agent",
    "host",
    "event",
)

STALE_AFTER = 15 * times.MINUTE

EventTime = Literal["arrival", "published"]


def filter_by_method(requests_df: DataFrame, method: str = "POST") -> DataFrame:
    """Keep requests whose HTTP method exactly matches ``method``."""
    return requests_df.where(F.col("http.method") == method)


def with_event_payload(
    requests_df: DataFrame, event_time: EventTime = "arrival"
) -> DataFrame:
    """Add ``record_value``: the body without transport fields, or null if it is not a JSON object.

    All other fields pass through verbatim. With ``event_time="arrival"`` the event's
    ``created_at`` is set to the request's ``received_at``; with ``"published"`` it is left unchanged.
    """
    if event_time not in ("arrival", "published"):
        raise ValueError(f"event_time is 'arrival' or 'published', not {event_time!r}")
    if event_time == "published":
        return with_column_computed_once(
            requests_df,
            "record_value",
            payloads.drop_fields(F.col("body"), TRANSPORT_FIELDS),
        )
    payload = payloads.drop_fields(F.col("body"), (*TRANSPORT_FIELDS, "created_at"))
    timestamped = _prepend_json_field(
        F.col("record_value"), "created_at", times.iso_micros("received_at")
    )
    return with_column_computed_once(requests_df, "record_value", payload).withColumn(
        "record_value", timestamped
    )


def _prepend_json_field(json_object: Column, name: str, value: Column) -> Column:
    """Prepend a field by string concatenation, leaving the other fields untouched. ``value`` is not escaped."""
    separator = F.when(json_object == "{}", "").otherwise(",")
    return F.concat(
        F.lit(f'{{"{name}":"'),
        value,
        F.lit('"'),
        separator,
        F.substr(json_object, F.lit(2)),
    )


def parse_post_requests(requests_df: DataFrame) -> DataFrame:
    """Return POST requests with their bodies parsed. ``created_at`` is the publish time from the body."""
    return parse_records(filter_by_method(requests_df), F.col("body"))


def count_hourly_outcomes(requests_df: DataFrame) -> DataFrame:
    """Count deliveries and distinct requests per hour and ingest outcome."""
    method = F.col("http.method")
    outcome = (
        F.when(method.isNull(), "no_method")
        .when(method != "POST", "not_post")
        .when(F.col("status") == "malformed", "bad_body")
        .when(F.col("status") != STATUS_ACCEPTED, "incomplete")
        .otherwise("complete")
    )
    return (
        parse_records(requests_df, F.when(method == "POST", F.col("body")))
        .groupBy(
            times.period_start("received_at", times.HOUR).alias("hour_start"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("request_id").alias("requests"),
        )
    )


def compute_arrival_lags(requests_df: DataFrame) -> DataFrame:
    """Compute publish-to-arrival lag statistics per video, in seconds, with exact percentiles.

    The percentiles come from a cumulative sum over a histogram, computed in blocks so that no
    single task has to hold all the lags of a popular video.
    """
    lag = F.col("lag")
    request_count = F.col("requests")
    histogram_df = materialize(
        parse_post_requests(requests_df)
        .groupBy(
            "video_id",
            (F.unix_seconds("received_at") - F.unix_seconds("created_at")).alias("lag"),
        )
        .agg(F.count_distinct("request_id").alias("requests"))
    ).dropna()
    totals_df = histogram_df.groupBy("video_id").agg(
        F.sum(request_count).alias("comments"), F.count("*").alias("bars")
    )
    cumulative_df = with_cumulative_aggregates(
        histogram_df,
        ["video_id"],
        ["lag"],
        F.floor(lag / times.DAY),
        sums={"shorter": request_count},
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                (F.col("shorter") + request_count) * 100 >= F.col("comments") * percent,
                lag,
            )
        )

    return (
        join_group_aggregates(cumulative_df, totals_df, ["video_id"], F.col("bars"))
        .groupBy("video_id", "comments")
        .agg(
            F.sum(F.when(lag < 0, request_count).otherwise(0)).alias("future_comments"),
            F.sum(F.when(lag > STALE_AFTER, request_count).otherwise(0)).alias(
                "stale_comments"
            ),
            F.min(lag).alias("min_lag"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
