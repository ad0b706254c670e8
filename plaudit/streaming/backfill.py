"""Backfill streaming jobs from historical data.

An archive is far larger than a micro-batch should be, so it is replayed in chunks. The job runs
once per chunk and resumes from its checkpoint each time, which limits how much a batch has to
cache and how much work is lost on failure. The chunks are staged as a temporary copy in the
shared directory, and the copy is removed when the backfill ends. A job that accepts rows in any
order needs no staging: see :func:`stream_archive_table`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import filesystem
from plaudit.operators.offsets import quantile_cuts, get_slice_index, with_offset_slice
from plaudit.operators.scaling import repartition_if_small
from plaudit.session import new_scratch_path, get_shared_dir
from plaudit.sinks.segments import Segment, SegmentStore
from plaudit.sources.archive import TABLE_SCHEMAS, read_table
from plaudit.sources.landing import read_folder
from plaudit.sources.topics import FolderTopic, Topic

MIN_INSTALMENTS = 2

# At Spark's default split size, a chunk gives each core about a gigabyte to read.
SPLITS_PER_CORE = 8
_BYTES_PER_CORE = 2**30


def instalments_for(rows: DataFrame, at_least: int = MIN_INSTALMENTS) -> int:
    """Return the number of chunks needed to backfill ``rows`` on this cluster."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        at_least, math.ceil(rows.rdd.getNumPartitions() / (SPLITS_PER_CORE * num_cores))
    )


def with_chunk_number(rows: DataFrame, by: str) -> DataFrame:
    """Add the chunk number ``instalment``, bucketing by quantiles of a timestamp or numeric column. Nulls go first."""
    sort_key = F.col(by).cast("double")
    (boundaries,) = rows.agg(quantile_cuts(sort_key, instalments_for(rows))).first()
    return rows.withColumn(
        "instalment", get_slice_index(sort_key, F.lit(boundaries or [0.0]))
    )


def stream_archive_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Stream an archive table directly from its files, in micro-batches of about a gigabyte per core."""
    num_cores = spark.sparkContext.defaultParallelism
    # The streaming file source accepts a single file only as a glob pattern.
    glob_pattern = f"{archive}/{{{name}.parquet}}"
    stream_df = read_folder(
        spark,
        glob_pattern,
        TABLE_SCHEMAS[name],
        stream=True,
        maxBytesPerTrigger=str(num_cores * _BYTES_PER_CORE),
    )
    return (
        stream_df
        if read_table(spark, archive, name).rdd.getNumPartitions() > num_cores
        else stream_df.repartition(num_cores)
    )


def split_in_half(rows: DataFrame, by: str) -> list[DataFrame]:
    """Split ``rows`` into two loads for a batch merge job, at the midpoint of a non-null integer column's range."""
    min_value, max_value = rows.agg(F.min(by), F.max(by)).first()
    if min_value is None:
        return []
    in_first_half = F.col(by) <= (min_value + max_value) // 2
    return [rows.where(in_first_half), rows.where(~in_first_half)]


class ChunkFeeder(Iterator[Segment]):
    """Iterator that moves one ``instalment=<number>`` partition per step from ``waiting`` to a landing directory.

    ``total`` is the number of chunks.
    """

    def __init__(self, spark: SparkSession, waiting: str, folder: str) -> None:
        partition_dirs = sorted(
            filesystem.list_names(spark, waiting),
            key=lambda name: int(name.partition("=")[2]),
        )
        self.total = len(partition_dirs)
        self._waiting = (f"{waiting}/{name}" for name in partition_dirs)
        self._folder = SegmentStore(spark, folder)

    def __next__(self) -> Segment:
        return self._folder.adopt(next(self._waiting))


@contextmanager
def _stage_chunks(numbered: DataFrame, name: str) -> Iterator[tuple[str, ChunkFeeder]]:
    """Stage all chunks in a single write, then yield an empty landing directory and the feeder that fills it."""
    spark = numbered.sparkSession
    with filesystem.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        landing_dir = f"{temp_dir}/arrived/{name}"
        numbered.write.parquet(staging_dir, partitionBy="instalment")
        filesystem.make_folder(spark, landing_dir)
        yield landing_dir, ChunkFeeder(spark, staging_dir, landing_dir)


@contextmanager
def replayed_table(
    rows: DataFrame, by: str, text_work: bool = False
) -> Iterator[tuple[DataFrame, ChunkFeeder]]:
    """Yield a stream of ``rows`` and a feeder that adds the next range of ``by`` at each step.

    ``by`` is a timestamp or numeric column. With ``text_work``, a small table is repartitioned so
    that each chunk still has one file per core.
    """
    chunked_df = with_chunk_number(rows, by)
    with _stage_chunks(
        repartition_if_small(chunked_df, mix=True) if text_work else chunked_df, "table"
    ) as (landing_dir, feeder):
        yield read_folder(
            rows.sparkSession, landing_dir, rows.schema.toDDL(), stream=True
        ), feeder


@contextmanager
def replayed_topic(
    log: DataFrame,
    name: str,
    at_least: int = MIN_INSTALMENTS,
    history: Fraction | None = None,
) -> Iterator[tuple[Topic, ChunkFeeder]]:
    """Yield one topic of an archived log and a feeder that adds every partition's next offset range at each step.

    With ``history``, the first chunk covers exactly that fraction of each partition's offset range.
    """
    records_df = log.where(F.col("topic") == name)
    chunked_df = with_offset_slice(
        records_df, instalments_for(log, at_least), "instalment", history
    )
    with _stage_chunks(repartition_if_small(chunked_df, mix=True), name) as (
        landing_dir,
        feeder,
    ):
        yield FolderTopic(log.sparkSession, landing_dir), feeder


def run_after_each_chunk(
    chunks: Iterable[object], start: Callable[[], StreamingQuery]
) -> None:
    """Run a streaming query to completion after each chunk arrives."""
    for _ in chunks:
        start().awaitTermination()


def from_table(
    rows: DataFrame,
    by: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    text_work: bool = False,
) -> None:
    """Backfill the job ``start(stream, checkpoint)`` with ``rows``, in chunks ordered by the column ``by``."""
    with replayed_table(rows, by, text_work) as (stream_df, feeder):
        run_after_each_chunk(
            feeder,
            partial(
                start, stream_df, new_scratch_path(rows.sparkSession, "checkpoint")
            ),
        )


def backfill_from_topic(
    log: DataFrame,
    name: str,
    start: Callable[[Topic, str], StreamingQuery],
    at_least: int = MIN_INSTALMENTS,
) -> None:
    """Backfill the job ``start(topic, checkpoint)`` with the records of one topic of ``log``."""
    with replayed_topic(log, name, at_least) as (topic, feeder):
        run_after_each_chunk(
            feeder,
            partial(start, topic, new_scratch_path(log.sparkSession, "checkpoint")),
        )
