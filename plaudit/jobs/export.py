"""Export results to the search index and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.functions import ratios
from plaudit.jobs.results import batch_counts, build_batch_results
from plaudit.jobs.scoring import POSITION_COLUMNS, ResultStore
from plaudit.operators import documents, shares
from plaudit.operators.merging import prefilter_by_keys
from plaudit.operators.scaling import broadcast_if_small, with_column_computed_once
from plaudit.session import cached, materialize
from plaudit.sinks.search_index import (
    REJECTED_DOCUMENTS_SCHEMA,
    BulkFileIndex,
    SearchIndex,
)
from plaudit.sinks.segments import SegmentStore, generate_label, read_paths
from plaudit.sinks.tables import KeyedTable

_DAILY_SUMMARY_SCHEMA = f"""
    grain string, comment_day date, video_id string, videos bigint, {schemas.SENTIMENT_COUNT_FIELDS}, percentuale_positivi double"""


def export_documents(scored: DataFrame, output_dir: str) -> DataFrame:
    """Append the result documents that are not yet in ``output_dir``, one per line.

    Each export records its result ids in a hidden subdirectory, so a rerun writes no duplicates
    and completes any partially exported batch. Returns the ``result_id``, ``field_names``
    and ``document`` of the rows exported by this call.
    """
    spark = scored.sparkSession
    counts = batch_counts(scored)
    output_store = SegmentStore(spark, output_dir, "text")
    new_results = build_batch_results(scored, counts)
    if ledger_paths := [
        f"{segment.path}/_ledger/results" for segment in output_store.segments()
    ]:
        exported = prefilter_by_keys(
            read_paths(spark, ledger_paths, "batch_no bigint, result_id bigint"),
            counts,
            ["batch_no"],
        )
        new_results = new_results.join(
            broadcast_if_small(exported.select("result_id")), "result_id", "left_anti"
        )
    new_documents = materialize(
        new_results.select(
            "batch_no",
            "result_id",
            documents.list_present_fields(),
            documents.document(),
        )
    )

    def write_segment(path: str, _segment_number: int) -> None:
        new_documents.select("document").write.text(path)
        new_documents.select("batch_no", "result_id").write.parquet(
            f"{path}/_ledger/results"
        )

    if not new_documents.isEmpty():
        output_store.publish(generate_label(), write_segment)
    return new_documents.drop("batch_no")


def _index_documents(
    validated: DataFrame,
    index: SearchIndex,
    reject_store: SegmentStore,
    label: str | None,
) -> DataFrame:
    """Index each ``document`` whose rejection ``reason`` is null, creating the index if necessary.

    Invalid documents and those rejected by the index are appended to ``reject_store`` and returned.
    """
    index.create(documents.INDEX_MAPPING)
    valid = validated.where(F.col("reason").isNull()).select("document_id", "document")
    invalid = validated.where(F.col("reason").isNotNull()).select(
        "document_id", "reason"
    )
    reject_segment = reject_store.append(
        invalid.union(index.deliver(valid, label)), label
    )
    return read_paths(
        validated.sparkSession, [reject_segment.path], REJECTED_DOCUMENTS_SCHEMA
    )


def index_results(
    results: DataFrame,
    index: SearchIndex,
    reject_store: SegmentStore,
    label: str | None = None,
) -> DataFrame:
    """Index result rows, which must have a ``document_id``, and return the rejected ones with their reason."""
    validated = results.select(
        "document_id",
        documents.document(),
        documents.get_mapping_violation().alias("reason"),
    )
    return _index_documents(validated, index, reject_store, label)


def index_stored_batch(
    store: ResultStore,
    index: SearchIndex,
    reject_store: SegmentStore,
    batch: tuple[str, int],
) -> None:
    """Index one micro-batch of the result store, using each comment's topic, partition and offset as its id."""
    results = store.results.read_batch(batch).withColumn(
        "document_id", F.concat_ws(":", *POSITION_COLUMNS)
    )
    index_results(results, index, reject_store, label="-".join(map(str, batch)))


def read_indexed_comments(index: BulkFileIndex) -> DataFrame:
    """Read the output of :func:`index_stored_batch`: partition, offset, batch id, result columns and document."""

    def extract_long(column: str, separator: str, position: int) -> Column:
        return F.split_part(column, F.lit(separator), F.lit(position)).cast("long")

    return documents.with_result_columns(index.documents()).select(
        extract_long("document_id", ":", -2).alias("partition_no"),
        extract_long("document_id", ":", -1).alias("record_offset"),
        extract_long("label", "-", -1).alias("batch_id"),
        *schemas.RESULT_COLUMNS,
        "field_names",
        "document",
    )


def index_batches(
    scored: DataFrame,
    index: SearchIndex,
    reject_store: SegmentStore,
    label: str | None = None,
) -> DataFrame:
    """Index the results of archived batches and return the indexed and rejected document counts per batch."""
    video_counts = batch_counts(scored)
    results = build_batch_results(scored, video_counts).withColumn(
        "document_id", F.concat_ws(":", "batch_no", "result_id")
    )
    rejects = index_results(results, index, reject_store, label)
    document_counts = (
        shares.filter_has_video(video_counts)
        .groupBy("batch_no")
        .agg(F.sum(ratios.total_comment_count()).alias("documents"))
    )
    batch_no = F.substring_index("document_id", ":", 1).cast("long").alias("batch_no")
    reject_counts = rejects.groupBy(batch_no).agg(F.count("*").alias("refused"))
    counts = document_counts.join(reject_counts, "batch_no", "left").fillna(
        {"refused": 0}
    )
    return counts.select(
        "batch_no",
        "documents",
        (F.col("documents") - F.col("refused")).alias("delivered"),
        "refused",
    )


def deliver_queued(
    queued: DataFrame,
    index: SearchIndex,
    reject_store: SegmentStore,
    label: str | None = None,
) -> DataFrame:
    """Check the JSON documents that another writer queued, send those that fit, and return the refused ones."""
    validated = with_column_computed_once(
        queued, "reason", documents.get_document_violation(F.col("document"))
    ).select(
        F.concat_ws(":", F.lit("queued"), "batch_no", "document_id").alias(
            "document_id"
        ),
        F.regexp_replace("document", r"[\r\n]", " ").alias("document"),
        "reason",
    )
    with cached(validated):
        return _index_documents(validated, index, reject_store, label)


def write_daily_summary(scored: DataFrame, path: str) -> DataFrame:
    """Overwrite the dashboard's summary table (shares by day and video, with totals) and return its contents."""
    table = KeyedTable(
        scored.sparkSession,
        path,
        _DAILY_SUMMARY_SCHEMA,
        ["grain", "comment_day", "video_id"],
    )
    table.replace(shares.build_daily_rollup(scored))
    return table.read()
