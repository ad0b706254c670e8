"""Parse and profile JSON comment records: ``{"videoId", "videoTitle", "created_at", "comment"}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions import payloads, times
from plaudit.operators.scaling import with_column_computed_once

RECORD_FIELDS = ("videoId", "videoTitle", "created_at", "comment")

STATUS_ACCEPTED = "accepted"


def parse_records(rows: DataFrame, json_text: Column) -> DataFrame:
    """Parse JSON text and add ``status``, ``video_id``, ``created_at``, ``video_title`` and ``comment``.

    The status is malformed, no_comment, no_video or accepted. The timestamp may be an ISO 8601 string
    or integer epoch seconds; any other value becomes null and does not cause the record to be rejected.
    """
    record = F.col("_record")
    raw_created_at = record["created_at"]
    # Re-parse only the rare timestamps that look like integers, to distinguish 17 from "17".
    epoch_seconds = F.when(
        raw_created_at.rlike(r"\A-?\d+\z"),
        payloads.extract_integer_field(json_text, "created_at"),
    )
    created_at = F.coalesce(
        times.from_epoch_seconds(epoch_seconds), times.parse_iso(raw_created_at)
    )
    status = (
        F.when(record.isNull(), "malformed")
        .when(record["comment"].isNull(), "no_comment")
        .when(record["videoId"].isNull(), "no_video")
        .otherwise(STATUS_ACCEPTED)
    )
    fields = {
        "status": status,
        "video_id": record["videoId"],
        "created_at": created_at,
        "video_title": record["videoTitle"],
        "comment": record["comment"],
    }
    parsed = with_column_computed_once(
        rows, "_record", payloads.extract_json_fields(json_text, *RECORD_FIELDS)
    )
    return parsed.withColumns(fields).drop("_record")


def parse_topic_records(records: DataFrame) -> DataFrame:
    """Apply :func:`parse_records` to topic records. Values that are not valid UTF-8 are marked malformed."""
    return parse_records(records, payloads.decode_utf8(F.col("record_value")))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the records that can be scored and attributed to a video."""
    return parsed.where(F.col("status") == STATUS_ACCEPTED)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the records that :func:`accepted` filters out."""
    return parsed.where(F.col("status") != STATUS_ACCEPTED)


def profile_fields(records: DataFrame) -> DataFrame:
    """Count a topic's records per top-level field and JSON type, with first and last seen timestamps."""
    field_types = F.transform(
        "_fields",
        lambda field: F.struct(
            field["name"].alias("field_name"),
            payloads.json_type(field["value"]).alias("json_type"),
        ),
    )
    decoded = records.withColumn("_text", payloads.decode_utf8(F.col("record_value")))
    return (
        with_column_computed_once(
            decoded, "_fields", payloads.object_members(F.col("_text"))
        )
        .select("appended_at", F.inline(F.array_distinct(field_types)))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*RECORD_FIELDS))
    )
