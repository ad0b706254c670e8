"""End-to-end pipeline: collect, ingest, score and recompute sentiment shares."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from plaudit.jobs.collector import run_collector
from plaudit.jobs.scoring import ResultStore
from plaudit.model.registry import ModelRelease
from plaudit.operators.collect import DEFAULT_REGIONS
from plaudit.operators.shares import recompute_shares
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.landing import read_requests
from plaudit.sources.topics import COMMENT_TOPIC, FolderTopic
from plaudit.streaming.ingest import start_ingest
from plaudit.streaming.scoring import start_scoring


def run_pipeline(
    charts: DataFrame,
    responses: DataFrame,
    release: ModelRelease,
    base_dir: str,
    regions: Collection[str] | None = DEFAULT_REGIONS,
    label: str | None = None,
) -> DataFrame:
    """Run saved API responses through every stage and return the sentiment shares of each video in the store.

    Each stage reads the previous stage's output under ``base_dir``, which also holds failed calls
    and rejected records. Later runs append to the same store. Reusing the ``label`` of an earlier
    run only resumes that run.
    """
    spark = charts.sparkSession
    request_store = SegmentStore(spark, f"{base_dir}/requests")
    topic = FolderTopic(spark, f"{base_dir}/{COMMENT_TOPIC}")
    result_store = ResultStore(spark, base_dir)

    run_collector(
        charts,
        responses,
        request_store,
        SegmentStore(spark, f"{base_dir}/failed-calls"),
        regions,
        label=label,
    )
    quarantine = SegmentStore(spark, f"{base_dir}/quarantine")
    request_stream = read_requests(spark, request_store.path)
    start_ingest(
        request_stream, topic, quarantine, f"{base_dir}/checkpoints/ingest"
    ).awaitTermination()
    start_scoring(
        topic, lambda: release, result_store, f"{base_dir}/checkpoints/scoring"
    ).awaitTermination()
    return recompute_shares(result_store.results.read())
