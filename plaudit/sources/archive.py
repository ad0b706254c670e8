"""Readers for the archive, a directory with one ``<name>.parquet`` file or directory per captured table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit import schemas
from plaudit.operators.scaling import repartition_if_small

TABLE_SCHEMAS = {
    "chart_responses": schemas.CHART_RESPONSES_SCHEMA,
    "thread_responses": schemas.THREAD_RESPONSES_SCHEMA,
    "http_requests": schemas.HTTP_REQUESTS_SCHEMA,
    "topic_records": schemas.TOPIC_RECORDS,
    "label_files": schemas.LABEL_FILES,
    "labelled_comments": schemas.LABELLED_COMMENTS,
    "scored_comments": schemas.SCORED_COMMENTS,
    "inbound_messages": schemas.INBOUND_MESSAGES,
    "access_log_lines": schemas.ACCESS_LOG_LINES,
    "model_weights": schemas.MODEL_WEIGHTS,
    "lexicon": schemas.LEXICON,
    "ip_ranges": schemas.IP_RANGES,
    "raw_responses": schemas.RAW_RESPONSES_SCHEMA,
    "queued_documents": schemas.QUEUED_DOCUMENTS,
    "general_sentiment_weights": schemas.GENERAL_SENTIMENT_WEIGHTS,
    "search_requests": schemas.SEARCH_REQUESTS,
}


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{archive}/{name}.parquet")


def read_text_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table, repartitioning it if small so that parsing or tokenisation uses all cores."""
    return repartition_if_small(read_table(spark, archive, name))
