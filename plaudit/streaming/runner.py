"""Helpers for starting streaming queries and restarting them on failure.

Every ``start_*`` function in this package takes a ``checkpoint`` directory and a trigger interval
``every``, such as ``"60 seconds"``. Without an interval the query processes all available data
and stops, which suits scheduled runs and backfills.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaudit import filesystem
from plaudit.session import OPTIMIZER_CONF
from plaudit.sinks.segments import SegmentStore
from plaudit.sinks.tables import KeyedTable
from plaudit.sources.topics import Topic

logger = logging.getLogger(__name__)

# Allow adaptive query execution to coalesce small partitions of DataFrames cached within a batch.
_STREAMING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **OPTIMIZER_CONF,
}

# RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_conf_lock = threading.RLock()


class MicroBatch(NamedTuple):
    """Micro-batch identifier that stays the same when Spark replays the batch after a failure."""

    stream_id: str
    batch_id: int

    @property
    def label(self) -> str:
        """The idempotency key that sinks use to commit this batch only once."""
        return f"{self.stream_id}-{self.batch_id}"


BatchHandler = Callable[[DataFrame, MicroBatch], object]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch's DataFrame and identifier."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            filesystem.read_text(batch_df.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        handler(batch_df, MicroBatch(stream_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _override_conf(stream_df.sparkSession, _STREAMING_CONF):
        return writer.start(checkpointLocation=checkpoint)


def start_append_stream(
    stream_df: DataFrame,
    sink: SegmentStore | Topic,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a segment store or topic, using the batch's label."""
    return start(
        stream_df,
        lambda batch_df, batch: sink.append(batch_df, batch.label),
        checkpoint,
        every,
    )


def start_aggregation(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, upserting the groups that each micro-batch changed into ``table``.

    The number of state partitions is fixed when the checkpoint is created. It defaults to the
    cluster's core count at that time.
    """

    def upsert_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        if table.holds(batch.label):
            # State advances only when a batch is evaluated, so run a replayed batch through the noop sink.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch.label)

    spark = aggregated_df.sparkSession
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    with _override_conf(
        spark,
        {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return start(aggregated_df, upsert_batch, checkpoint, every, "update")


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration. A streaming query copies it on start."""
    with _conf_lock, ExitStack() as stack:
        for key, value in settings.items():
            old_value = spark.conf.get(key, None)
            stack.callback(
                partial(spark.conf.unset, key)
                if old_value is None
                else partial(spark.conf.set, key, old_value)
            )
            spark.conf.set(key, value)
        yield


def run_with_restarts(
    start_query: Callable[[], StreamingQuery], restarts: int = 3, pause: float = 10.0
) -> None:
    """Run a query to completion, restarting it from its checkpoint on failure up to ``restarts`` times."""
    for restarts_left in range(restarts, -1, -1):
        try:
            start_query().awaitTermination()
            return
        except StreamingQueryException as exc:
            if not restarts_left:
                raise
            logger.warning(
                "restarting a failed stream: %s", str(exc).partition("\n")[0]
            )
            time.sleep(pause)
