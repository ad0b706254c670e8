"""Serialize text lines to topic records and parse them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import payloads
from plaudit.operators.scaling import with_column_computed_once

LOG_TYPE = "nginx"


def to_log_events(lines: DataFrame, log_type: str = LOG_TYPE) -> DataFrame:
    """Serialize each raw ``line`` as a JSON event with its log type and source file ``path``."""
    event = F.struct(
        F.col("line").alias("message"), F.lit(log_type).alias("type"), "path"
    )
    return lines.select(F.to_json(event).alias("record_value"))


def wrap_lines(lines: DataFrame) -> DataFrame:
    """Wrap each ``line`` in the schema-and-payload envelope of Kafka Connect's JSON converter."""
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    envelope = F.struct(schema.alias("schema"), F.col("line").alias("payload"))
    return lines.select(F.to_json(envelope).alias("record_value"))


def unwrap_lines(records: DataFrame) -> DataFrame:
    """Extract each envelope's payload as ``line_text`` and add a ``status`` of written or rejected."""
    payload = payloads.extract_json_fields(
        payloads.decode_utf8(F.col("record_value")), "payload"
    )["payload"]
    status = F.when(F.col("line_text").isNull(), "rejected").otherwise("written")
    return with_column_computed_once(records, "line_text", payload).withColumn(
        "status", status
    )
