"""Main streaming job: score the comment topic and store each comment with its video's sentiment shares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plaudit.jobs.export import index_stored_batch
from plaudit.jobs.scoring import ResultStore
from plaudit.model.registry import ModelRelease
from plaudit.sinks.search_index import SearchIndex
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.topics import StartingOffsets, Topic
from plaudit.streaming import runner


def start_scoring(
    topic: Topic,
    current_model: Callable[[], ModelRelease],
    store: ResultStore,
    checkpoint: str,
    every: str | None = None,
    start: StartingOffsets = "earliest",
    after_batch: Callable[[runner.MicroBatch], object] | None = None,
) -> StreamingQuery:
    """Start a streaming query that scores ``topic`` and writes the results to ``store``.

    Shares are computed per micro-batch, and late records count towards the batch they arrive in.
    ``current_model`` is called before each batch, so passing ``ModelRegistry.latest`` picks up
    a newly published model without a restart. ``after_batch`` runs after a batch is stored and
    before its offsets are committed, so it runs at least once per batch.
    """
    # Fail fast if no model is available; the first batch may be hours away.
    current_model()

    def process_batch(batch_df: DataFrame, batch: runner.MicroBatch) -> None:
        store.score_batch(batch_df, current_model(), batch)
        if after_batch:
            after_batch(batch)

    return runner.start(
        topic.subscribe(checkpoint, start), process_batch, checkpoint, every
    )


def start_indexing(
    topic: Topic,
    current_model: Callable[[], ModelRelease],
    store: ResultStore,
    index: SearchIndex,
    refusals: SegmentStore,
    checkpoint: str,
    every: str | None = None,
    start: StartingOffsets = "earliest",
    after_batch: Callable[[runner.MicroBatch], object] | None = None,
) -> StreamingQuery:
    """Run :func:`start_scoring` and write each stored batch to a search index before committing its offsets.

    Retries are idempotent: after a failure, the stored batch is resent with the same label and ids.
    """

    def index_batch(batch: runner.MicroBatch) -> None:
        index_stored_batch(store, index, refusals, batch)
        if after_batch:
            after_batch(batch)

    return start_scoring(
        topic, current_model, store, checkpoint, every, start, index_batch
    )
