"""Reprocess the result store's quarantined records by applying two unambiguous repairs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.payloads import decode_utf8
from plaudit.jobs.scoring import POSITION_COLUMNS, ResultStore, score_parsed
from plaudit.model.registry import ModelRelease
from plaudit.operators.merging import prefilter_by_keys
from plaudit.operators.records import STATUS_ACCEPTED, accepted, parse_records
from plaudit.operators.scaling import join_group_aggregates
from plaudit.session import materialize

# Stream id under which recovered comments are stored, one batch per run.
RECOVERY = "recovery"


def repair_rejects(rejects: DataFrame, known_comments: DataFrame) -> DataFrame:
    """Repair and reparse rejected records, keeping their previous status as ``old_status``.

    A JSON array containing a single object is unwrapped. A missing video id is then looked up by
    title in ``known_comments`` and filled in if the title maps to exactly one id.
    """
    unwrapped = F.regexp_replace(
        decode_utf8(F.col("record_value")),
        r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z",
        "$1",
    )
    title = F.col("video_title")
    parsed = parse_records(rejects.withColumnRenamed("status", "old_status"), unwrapped)
    # A struct join key is never null, so the join retains records that need no lookup.
    lookup_key = F.struct(F.when(F.col("video_id").isNull(), title).alias("title"))
    parsed = materialize(parsed.withColumn("_wanted", lookup_key))

    key_counts = parsed.groupBy("_wanted").count()
    candidates = prefilter_by_keys(
        known_comments.select(
            F.struct(title.alias("title")).alias("_wanted"), "video_id"
        ),
        parsed,
        ["_wanted"],
    )
    unique_video_id = F.when(
        F.min("video_id") == F.max("video_id"), F.min("video_id")
    ).alias("_agreed")
    video_lookup = (
        candidates.where(F.col("_wanted.title").isNotNull())
        .groupBy("_wanted")
        .agg(unique_video_id)
    )
    joined = join_group_aggregates(
        parsed,
        key_counts.join(video_lookup, "_wanted", "left"),
        ["_wanted"],
        F.col("count"),
    )
    is_resolved = (F.col("status") == "no_video") & F.col("_agreed").isNotNull()
    status = F.when(is_resolved, STATUS_ACCEPTED).otherwise(F.col("status"))
    repaired_columns = {"video_id": F.coalesce("video_id", "_agreed"), "status": status}
    return joined.withColumns(repaired_columns).drop("_wanted", "_agreed", "count")


def read_quarantined_records(store: ResultStore) -> DataFrame:
    """Return the distinct rejected records not yet recovered, with their rejection reason and raw bytes."""
    recovered = store.results.read().where(F.col("stream_id") == RECOVERY)
    return (
        store.rejects.read()
        .drop("stream_id", "batch_id")
        .distinct()
        .join(recovered, POSITION_COLUMNS, "left_anti")
    )


def recover_rejects(store: ResultStore, release: ModelRelease) -> DataFrame:
    """Score and store the records fixed by :func:`repair_rejects`, and return every quarantined record's outcome.

    Existing results are unchanged. Recovered records no longer count as quarantined, so reruns store no duplicates.
    """
    original_results = store.results.read().where(F.col("stream_id") != RECOVERY)
    outcomes = materialize(
        score_parsed(
            repair_rejects(read_quarantined_records(store), original_results), release
        )
    )
    if not accepted(outcomes).isEmpty():
        batch = next(
            (RECOVERY, batch_id)
            for batch_id in count()
            if not store.results.holds_batch((RECOVERY, batch_id))
        )
        store.store_results(accepted(outcomes), batch)
    return outcomes.withColumn(
        "prediction", F.when(F.col("status") == STATUS_ACCEPTED, F.col("prediction"))
    )
