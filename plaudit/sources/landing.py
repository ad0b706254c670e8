"""Readers for landing directories, where upstream systems deliver completed files.

Spark does not detect appends to a file, so a file must be complete before it gets its final name.
Subdirectories are read recursively; names that start with ``_`` or ``.`` are skipped. Extra keyword
arguments are passed as Spark reader options, e.g. ``maxBytesPerTrigger`` to limit the micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas

_DEFAULT_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    # A stream would otherwise skip a newly arrived file that was last modified over a week ago.
    "maxFileAge": "36500d",
}


def read_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    stream: bool = False,
    **options: str,
) -> DataFrame:
    """Read a directory with an explicit schema, as a batch or as a stream of new files."""
    reader = spark.readStream if stream else spark.read
    return reader.load(path, file_format, schema, **(_DEFAULT_READ_OPTIONS | options))


def read_charts(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    stream: bool = False,
    **options: str,
) -> DataFrame:
    """Read saved trending-chart API responses."""
    return read_folder(
        spark, path, schemas.CHART_RESPONSES_SCHEMA, file_format, stream, **options
    )


def read_threads(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    stream: bool = False,
    **options: str,
) -> DataFrame:
    """Read saved comment-thread API responses."""
    return read_folder(
        spark, path, schemas.THREAD_RESPONSES_SCHEMA, file_format, stream, **options
    )


def read_raw_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    stream: bool = False,
    **options: str,
) -> DataFrame:
    """Read saved chart and comment-thread responses whose ``body`` is the raw API JSON."""
    return read_folder(
        spark, path, schemas.RAW_RESPONSES_SCHEMA, file_format, stream, **options
    )


def read_requests(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Read HTTP requests (body, metadata and arrival time) saved by the listener or the collector."""
    return read_folder(
        spark, path, schemas.HTTP_REQUESTS_SCHEMA, file_format, stream, **options
    )


def read_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Read inbound messages awaiting enrichment."""
    return read_folder(
        spark, path, schemas.INBOUND_MESSAGES, file_format, stream, **options
    )


def read_lines(
    spark: SparkSession, path: str, stream: bool = True, **options: str
) -> DataFrame:
    """Read a directory's text files from the beginning, returning each ``line`` with its source file ``path``."""
    lines_df = read_folder(spark, path, "value string", "text", stream, **options)
    return lines_df.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path")
    )
