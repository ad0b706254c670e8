"""Score topic records and write them to the result store. Shared by the streaming job and replays."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import filesystem, schemas
from plaudit.functions import ratios
from plaudit.functions.times import iso_seconds
from plaudit.model.registry import ModelRelease
from plaudit.operators import offsets
from plaudit.operators.records import (
    STATUS_ACCEPTED,
    accepted,
    parse_topic_records,
    rejected,
)
from plaudit.operators.scaling import TimeRange, repartition_if_small
from plaudit.operators.shares import with_shares
from plaudit.operators.terms import run_searches
from plaudit.session import cached, run_in_parallel, materialize
from plaudit.sinks.segments import generate_label
from plaudit.sinks.tables import BatchTable
from plaudit.streaming.backfill import instalments_for

POSITION_COLUMNS = ["topic", "partition_no", "record_offset"]

_LINEAGE_SCHEMA = """
    stream_id string, batch_id bigint, topic string, partition_no bigint, record_offset bigint,
    appended_at timestamp"""
_RESULTS_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, {schemas.RESULT}, event_time timestamp, model_version int"
)
_REJECTS_SCHEMA = f"{_LINEAGE_SCHEMA}, status string, record_value binary"
_BATCH_KEYS = ["stream_id", "batch_id"]


def score_parsed(parsed: DataFrame, release: ModelRelease) -> DataFrame:
    """Score parsed records and format them for the result store, keeping raw bytes only for rejected records."""
    output_columns = {
        "record_value": F.when(
            F.col("status") != STATUS_ACCEPTED, F.col("record_value")
        ),
        "event_time": F.col("created_at"),
        "created_at": iso_seconds("created_at"),
        "model_version": F.lit(release.version),
    }
    return (
        release.model.score(parsed)
        .withColumns(output_columns)
        .drop("margin", "probability", "record_key", "timestamp_type")
    )


def _deduplicate_by_latest_model(results: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate records stored again by a replay or another stream, keeping the latest model version.

    ``created_at`` is a grouping key so that filters on it can still be pushed down to the scan.
    """
    latest_result = F.max_by(
        F.struct("batch_no", "video_id", "video_title", "comment", "prediction"),
        "model_version",
    )
    group_keys = [*extra_keys, *POSITION_COLUMNS, "created_at"]
    return (
        results.groupBy(group_keys)
        .agg(latest_result.alias("newest"))
        .select(*group_keys, "newest.*")
    )


class ResultStore:
    """Scored and rejected records, partitioned by stream and micro-batch.

    Batch ids restart with every new checkpoint, so the stream id distinguishes runs. Each batch's
    time range is encoded in the name of an empty marker file, so time-range reads can prune other batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.results = BatchTable(
            spark, f"{path}/results", _RESULTS_SCHEMA, _BATCH_KEYS
        )
        self.rejects = BatchTable(
            spark, f"{path}/rejects", _REJECTS_SCHEMA, _BATCH_KEYS
        )
        self._spark = spark
        self._periods_folder = f"{path}/periods"

    def comments(self) -> DataFrame:
        """Return the stored comments with their partition, offset, batch id and shares."""
        return self.results.read().select(
            "partition_no", "record_offset", "batch_id", *schemas.RESULT_COLUMNS
        )

    def _periods(self) -> list[tuple[TimeRange, tuple[str, str]]]:
        marker_parts = (
            name.split("~", 3)
            for name in filesystem.list_names(self._spark, self._periods_folder)
        )
        return [
            (TimeRange(int(min_time), int(max_time)), (stream_id, batch_id))
            for min_time, max_time, batch_id, stream_id in marker_parts
        ]

    def _stored(self, time_range: TimeRange | None) -> DataFrame:
        if time_range is None:
            results = self.results.read()
        else:
            batches = [
                batch
                for batch_range, batch in self._periods()
                if batch_range.overlaps(time_range)
            ]
            committed_batches = filter(self.results.holds_batch, batches)
            results = self.results.read_batch(*committed_batches).where(
                time_range.holds("event_time")
            )
        return results.drop("created_at").withColumnsRenamed(
            {"event_time": "created_at", "batch_id": "batch_no"}
        )

    def as_scored_comments(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return deduplicated comments, optionally within ``time_range``, in the share and term operators' input schema."""
        return _deduplicate_by_latest_model(self._stored(time_range)).withColumn(
            "result_id", F.xxhash64(*POSITION_COLUMNS)
        )

    def search(
        self, searches: DataFrame, time_range: TimeRange | None = None
    ) -> DataFrame:
        """Return one row per search and matching comment. Only the matches are shuffled."""
        return _deduplicate_by_latest_model(
            run_searches(self._stored(time_range), searches), "search_id", "occurrences"
        )

    def recent_comments(self, minutes: int) -> DataFrame:
        """Return :meth:`as_scored_comments` for a window of ``minutes`` ending at the latest stored comment."""
        batch_end_times = sorted(
            ((batch_range.last, batch) for batch_range, batch in self._periods()),
            reverse=True,
        )
        latest_time = next(
            (
                end_time
                for end_time, batch in batch_end_times
                if self.results.holds_batch(batch)
            ),
            None,
        )
        return self.as_scored_comments(
            TimeRange()
            if latest_time is None
            else TimeRange(latest_time - minutes * 60_000_000, latest_time)
        )

    def store_results(self, comments: DataFrame, batch: tuple[str, int]) -> None:
        """Write scored comments with their videos' shares in this batch. ``comments`` must be cheap to re-read."""
        time_bounds = F.array(F.min("event_time"), F.max("event_time")).alias(
            "extremes"
        )
        counts = materialize(
            comments.groupBy("video_id").agg(*ratios.count_predictions(), time_bounds)
        )
        compute_time_range = partial(
            TimeRange.of, counts.select(F.explode("extremes").alias("time")), "time"
        )
        build_results = partial(with_shares, comments, counts=counts.drop("extremes"))
        (min_time, max_time), results = run_in_parallel(
            comments.sparkSession, [compute_time_range, build_results]
        )
        if min_time <= max_time:
            filesystem.get_or_create_text_file(
                self._spark,
                f"{self._periods_folder}/{min_time}~{max_time}~{batch[1]}~{batch[0]}",
                "",
            )
        self.results.write_batch(results, batch)

    def score_batch(
        self, records: DataFrame, release: ModelRelease, batch: tuple[str, int]
    ) -> None:
        """Parse and score one batch, and store each comment with its video's shares in that batch.

        A table that already contains this batch is skipped, even if the model has changed.
        """
        pending_tables = [
            table
            for table in (self.results, self.rejects)
            if not table.holds_batch(batch)
        ]
        if not pending_tables:
            return
        with cached(score_parsed(parse_topic_records(records), release)) as scored:
            # The first write populates the cache. Concurrent writes could parse and score the same records on two executors.
            if self.rejects in pending_tables:
                self.rejects.write_batch(rejected(scored), batch)
            if self.results in pending_tables:
                self.store_results(accepted(scored), batch)


def replay_since(
    records: DataFrame, start: Column, release: ModelRelease, store: ResultStore
) -> DataFrame:
    """Rescore a topic from the ``start`` timestamp in batches of bounded size, and return the new result rows.

    The rows are stored under a new stream id, so no other run's results are overwritten.
    """
    stream_id = f"replay-{generate_label()}"
    batches = []
    for batch_records in offsets.iter_offset_slices(
        offsets.from_time(records, start), instalments_for(records, at_least=1)
    ):
        batches.append((stream_id, len(batches)))
        store.score_batch(repartition_if_small(batch_records), release, batches[-1])
    return store.results.read_batch(*batches)
