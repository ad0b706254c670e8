"""Tests for the batch jobs: stored output, idempotency and handling of out-of-order loads."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from plaudit.jobs import export
from plaudit.jobs.access_log import RequestLog
from plaudit.jobs.catalogs import CommentCatalog, LatestShares, VideoCatalog
from plaudit.jobs.chain import run_pipeline
from plaudit.jobs.collector import FAILED_CALLS_SCHEMA, run_collector, run_raw_collector
from plaudit.jobs.consumer import ConsumerGroup
from plaudit.jobs.recovery import read_quarantined_records, recover_rejects
from plaudit.jobs.results import ResultArchive
from plaudit.jobs.scoring import ResultStore, replay_since
from plaudit.model.registry import ModelRelease
from plaudit.plans import collection_sql, shares_sql
from plaudit.plans.catalogue import PLANS
from plaudit.sinks.segments import SegmentStore
from plaudit.sinks.tables import BatchTable
from plaudit.sources.archive import read_table
from plaudit.sources.landing import read_requests
from plaudit.streaming import backfill
from tests import awkward
from tests.comparing import assert_rows, assert_tables_equal, records, rows, run_sql
from tests.rows import (
    at,
    chart,
    make_comment_json,
    make_df,
    plain,
    record,
    make_thread_response,
    scored,
)


def test_collector_publishes_requests_within_limits(spark, tmp_path):
    charts_df = make_df(
        spark, [chart(1, ["a", "b", "c"], "FR"), chart(2, ["a"])], "chart_responses"
    )
    pages = [
        make_thread_response(1, 1, "a", [None, "uno", "due"]),
        make_thread_response(2, 1, "c", ["tre"]),
        make_thread_response(3, 2, "a", ["quattro"]),
    ]
    threads_df = make_df(
        spark,
        [*pages, make_thread_response(4, 1, "b", None, error=awkward.ERROR_BODIES[2])],
        "thread_responses",
    )
    request_store = SegmentStore(spark, str(tmp_path / "requests"))
    failure_store = SegmentStore(spark, str(tmp_path / "failed"))
    run_collector(
        charts_df,
        threads_df,
        request_store,
        failure_store,
        ["FR"],
        videos_per_chart=2,
        threads_per_video=2,
    )

    published = records(read_requests(spark, request_store.path, stream=False))
    common_fields = {
        "videoId": "a",
        "videoTitle": "Titolo a",
        "created_at": "2024-03-24T10:00:00Z",
    }
    bodies = sorted(
        (json.loads(row["body"]) for row in published),
        key=lambda body: body["comment"] or "",
    )
    assert bodies == [
        common_fields | {"comment": None},
        common_fields | {"comment": "uno"},
    ]
    assert {row["http"]["method"] for row in published} == {"POST"}
    assert_rows(
        failure_store.read(FAILED_CALLS_SCHEMA).drop("message"),
        [("thread", 4, "FR", "b", "comments_disabled")],
    )


def test_pipeline_appends_new_runs_and_skips_duplicate_runs(spark, tmp_path, model):
    charts_df = make_df(spark, [chart(1, ["a"])], "chart_responses")
    threads_df = make_df(
        spark,
        [make_thread_response(1, 1, "a", ["bello", "brutto", None])],
        "thread_responses",
    )
    for label in ("monday", "monday", "tuesday"):
        result_df = run_pipeline(
            charts_df, threads_df, ModelRelease(model), str(tmp_path), label=label
        )
    assert_rows(result_df, [("a", "Titolo a", 2, 2, 50.0, 50.0)])
    assert_rows(
        ResultStore(spark, str(tmp_path)).rejects.read().select("status"),
        [("no_comment",)] * 2,
    )


@pytest.mark.parametrize(
    ("kind", "table", "key", "statement"),
    [
        (
            VideoCatalog,
            "chart_responses",
            "chart_id",
            collection_sql.VIDEO_CATALOG_UPSERT,
        ),
        (
            CommentCatalog,
            "thread_responses",
            "response_id",
            collection_sql.MERGE_NEW_COMMENTS,
        ),
        (
            LatestShares,
            "scored_comments",
            "batch_no",
            shares_sql.LATEST_VIDEO_SHARES_UPSERT,
        ),
    ],
    ids=["videos", "comments", "latest shares"],
)
def test_merge_handles_overlapping_duplicate_and_out_of_order_loads(
    spark, awkward_archive, tmp_path, kind, table, key, statement
):
    source_df = read_table(spark, awkward_archive, table)
    for load_filter in (
        F.col(key) >= 6,
        F.col(key) < 3,
        F.col(key).between(2, 7),
        F.col(key) < 3,
    ):
        kind(spark, str(tmp_path)).merge(source_df.where(load_filter))
    assert_tables_equal(
        kind(spark, str(tmp_path)).read(), run_sql(awkward_archive, statement)
    )


def test_shares_are_per_batch_and_rejects_are_reported_once(spark, tmp_path):
    comments = [
        scored(1, "a"),
        scored(2, "a"),
        scored(3, "a", 0),
        scored(4, None),
        scored(5, "a", 0, batch=1),
    ]
    store = ResultArchive(spark, str(tmp_path))
    store.store(make_df(spark, comments, "scored_comments"))
    store.store(make_df(spark, comments[:4], "scored_comments"))
    shares_df = store.results.read().select(
        "batch_no", "percentuale_positivi", "percentuale_negativi"
    )
    assert_rows(
        shares_df, [(0, 66.66666666666666, 33.33333333333333)] * 3 + [(1, 0.0, 100.0)]
    )
    assert_rows(store.rejects.read().select("result_id", "reason"), [(4, "no_video")])


def test_rescoring_is_idempotent(spark, awkward_archive, tmp_path, model):
    store = ResultArchive(spark, str(tmp_path))
    store.store(read_table(spark, awkward_archive, "scored_comments"))
    original_rows = rows(store.results.read())
    store.rescore(model)
    rescored_rows = rows(store.results.read())
    store.rescore(model)
    assert rows(store.results.read()) == rescored_rows != original_rows
    assert len(rescored_rows) == len(original_rows)


def test_consumer_groups_track_offsets_independently(spark, awkward_archive, tmp_path):
    topic_df = read_table(spark, awkward_archive, "topic_records")
    first_group = ConsumerGroup(spark, str(tmp_path), "first")
    assert first_group.consume(topic_df, portion=0.4)
    assert 0 < first_group.output().count() < topic_df.count()

    resumed_group = ConsumerGroup(spark, str(tmp_path), "first")
    assert resumed_group.consume(topic_df)
    assert not resumed_group.consume(topic_df)
    second_group = ConsumerGroup(spark, str(tmp_path), "second")
    assert second_group.consume(topic_df)
    assert rows(resumed_group.output()) == rows(second_group.output()) == rows(topic_df)


def test_batch_recovers_from_lost_shuffle_outputs_and_cached_blocks(
    spark, tmp_path, model, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write_batch = BatchTable.write_batch

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write_batch(*args)

    monkeypatch.setattr(BatchTable, "write_batch", write_after_executor_loss)
    topic_records = [
        record(offset, make_comment_json(comment=text))
        for offset, text in enumerate(["bello", "brutto"] * 50)
    ]
    store = ResultStore(spark, str(tmp_path))
    store.score_batch(
        make_df(spark, topic_records, "topic_records").repartition(3),
        ModelRelease(model),
        ("stream", 0),
    )
    assert_rows(
        store.comments().select("record_offset", "positive_comments"),
        [(offset, 50) for offset in range(100)],
    )


def test_batch_cache_is_materialized_before_reuse(spark, tmp_path, model, monkeypatch):
    store = ResultStore(spark, str(tmp_path))
    cache_loaded_flags = []

    def capture_cache_state(comments_df, _batch):
        cache_builder = (
            comments_df._jdf.queryExecution()
            .withCachedData()
            .collectLeaves()
            .head()
            .cacheBuilder()
        )
        cache_loaded_flags.append(cache_builder.isCachedColumnBuffersLoaded())

    monkeypatch.setattr(store, "store_results", capture_cache_state)
    topic_df = make_df(
        spark,
        [record(offset, make_comment_json()) for offset in range(30)],
        "topic_records",
    )
    store.score_batch(topic_df, ModelRelease(model), ("stream", 0))
    assert cache_loaded_flags == [True]


@pytest.mark.parametrize("failing", ["results", "rejects"])
def test_retry_completes_partially_written_batch_of_edge_case_records(
    spark, tmp_path, model, monkeypatch, failing
):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    # The invalid records are synthetic test data.
    values = [
        make_comment_json(),
        make_comment_json("", "", None),
        make_comment_json(None),
        make_comment_json(comment=None),
        None,
    ]
    topic_df = make_df(
        spark, [*map(record, range(5), values), record(0, values[0])], "topic_records"
    )
    store = ResultStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the disk is full"
    ):
        patch.setattr(getattr(store, failing), "write_batch", raise_disk_full)
        store.score_batch(topic_df, ModelRelease(model), ("stream", 0))
    store.score_batch(topic_df, ModelRelease(model), ("stream", 0))
    store.score_batch(topic_df.limit(0), ModelRelease(model), ("stream", 1))
    stored_df = store.comments().select(
        "record_offset", "video_id", "positive_comments", "negative_comments"
    )
    assert_rows(stored_df, [(0, "v1", 2, 0), (0, "v1", 2, 0), (1, "", 0, 1)])
    rejects_df = store.rejects.read().select("record_offset", "status")
    assert_rows(rejects_df, [(2, "no_video"), (3, "no_comment"), (4, "malformed")])
    assert store.results.holds_batch(("stream", 1)) and store.rejects.holds_batch(
        ("stream", 1)
    )


def test_replays_seek_by_timestamp_and_are_isolated(spark, tmp_path, model):
    topic_records = [
        record(offset, make_comment_json(), time=at(minute))
        for offset, minute in enumerate([0, 20, 5])
    ]
    topic_df = make_df(
        spark,
        [*topic_records, record(0, make_comment_json(), partition=1)],
        "topic_records",
    )
    store = ResultStore(spark, str(tmp_path))
    partial_replay_df = replay_since(
        topic_df, F.lit(at(20)), ModelRelease(model), store
    )
    inverted_release = ModelRelease(replace(model, weights=-model.weights), version=2)
    assert replay_since(topic_df, F.lit(at(0)), inverted_release, store).count() == 4
    assert_rows(
        partial_replay_df.select("partition_no", "record_offset"), [(0, 1), (0, 2)]
    )
    assert store.results.read().count() == 6
    assert_rows(store.as_scored_comments().select("prediction"), [(0.0,)] * 4)


@pytest.mark.parametrize("name", ["export_result_documents", "result_documents"])
@pytest.mark.parametrize("tables", ["archive", "awkward_archive"])
def test_documents_deserialize_to_result_rows(spark, request, tables, name):
    archive = request.getfixturevalue(tables)
    column_to_field = {"video_id": "videoId", "video_title": "videoTitle"}
    expected = {
        row.pop("result_id"): {
            column_to_field.get(key, key): value
            for key, value in row.items()
            if value is not None
        }
        for row in records(
            run_sql(archive, shares_sql.BATCH_RESULTS).drop_columns("batch_no")
        )
    }
    exported = records(PLANS[name](spark, archive))
    assert len(exported) == len(expected)
    assert {
        row["result_id"]: json.loads(row["document"]) for row in exported
    } == expected
    if name == "export_result_documents":
        assert all(
            row["field_names"] == ",".join(sorted(expected[row["result_id"]]))
            for row in exported
        )


def test_incremental_export_appends_only_new_batches(spark, tmp_path):
    comments_df = make_df(
        spark,
        [scored(1), scored(2), scored(3, batch=1, comment="due\nrighe")],
        "scored_comments",
    )
    load_dfs = (comments_df.where("batch_no = 0"), comments_df, comments_df)
    assert [
        export.export_documents(load_df, str(tmp_path)).count() for load_df in load_dfs
    ] == [2, 1, 0]
    lines = [
        line
        for file in tmp_path.glob("*/*.txt")
        for line in file.read_text().splitlines()
    ]
    assert Counter(json.loads(line)["comment"] for line in lines) == {
        "bello": 2,
        "due\nrighe": 1,
    }


def test_daily_summary_is_overwritten(spark, tmp_path):
    for video_id in ("old", "new"):
        summary_df = export.write_daily_summary(
            make_df(spark, [scored(1, video_id)], "scored_comments"), str(tmp_path)
        )
    expected = [("day_video", "new"), ("video", "new"), ("day", None), ("all", None)]
    assert_rows(summary_df.select("grain", "video_id"), expected)


def test_changed_batch_overwrites_its_results_and_rejects(spark, tmp_path):
    store = ResultArchive(spark, str(tmp_path))
    store.store(
        make_df(
            spark, [scored(8, batch=1), scored(9, None, batch=1)], "scored_comments"
        )
    )
    for video_ids in (["a", None], [None, None], ["a", "b"]):
        store.store(
            make_df(
                spark,
                [
                    scored(result_id, video_id)
                    for result_id, video_id in enumerate(video_ids)
                ],
                "scored_comments",
            )
        )
        expected = [*enumerate(video_ids), (8, "v1"), (9, None)]
        assert_rows(
            store.results.read().select("result_id", "video_id"),
            [row for row in expected if row[1]],
        )
        assert_rows(
            store.rejects.read().select("result_id", "video_id"),
            [row for row in expected if not row[1]],
        )


def test_export_completes_partially_exported_batch(spark, tmp_path):
    comments_df = make_df(spark, [scored(1), scored(2)], "scored_comments")
    exported_dfs = [
        export.export_documents(load_df, str(tmp_path))
        for load_df in (comments_df.where("result_id = 1"), comments_df)
    ]
    assert [rows(exported_df.select("result_id")) for exported_df in exported_dfs] == [
        [(1,)],
        [(2,)],
    ]


def test_raw_and_table_collectors_produce_same_requests_and_failures(spark, tmp_path):
    snippet = {"publishedAt": "2024-03-24T10:00:00Z", "textDisplay": "bello"}
    chart_body = {
        "items": [
            {"id": video_id, "snippet": {"title": f"Titolo {video_id}"}}
            for video_id in "ab"
        ]
    }
    thread_body = {"items": [{"snippet": {"topLevelComment": {"snippet": snippet}}}]}
    raw_responses = [(1, "chart", 1, "IT", None, at(0), 200, json.dumps(chart_body))]
    raw_responses += [(2, "thread", 1, None, "a", at(0), 200, json.dumps(thread_body))]
    raw_responses += [(3, "thread", 1, None, "b", at(0), 403, awkward.ERROR_BODIES[2])]
    pages = [
        make_thread_response(2, 1, "a", ["bello"]),
        make_thread_response(3, 1, "b", None, error=awkward.ERROR_BODIES[2]),
    ]
    raw_stores, table_stores = (
        [SegmentStore(spark, f"{tmp_path}/{source}/{name}") for name in "rf"]
        for source in ("raw", "tables")
    )
    run_raw_collector(make_df(spark, raw_responses, "raw_responses"), *raw_stores)
    charts_df = make_df(spark, [chart(1, ["a", "b"])], "chart_responses")
    run_collector(charts_df, make_df(spark, pages, "thread_responses"), *table_stores)
    published, expected = (
        records(read_requests(spark, stores[0].path, stream=False))
        for stores in (raw_stores, table_stores)
    )
    assert published == expected and len(expected) == 1
    assert_rows(
        raw_stores[1].read(FAILED_CALLS_SCHEMA).drop("region_code"),
        rows(table_stores[1].read(FAILED_CALLS_SCHEMA).drop("region_code")),
    )


def test_recovery_stores_each_repaired_comment_once(spark, tmp_path, model):
    values = [
        make_comment_json(),
        f"[{make_comment_json('v2', videoTitle='Altro')}]",
        make_comment_json(None, "brutto"),
    ]
    values += [make_comment_json(None, videoTitle="Altro"), "{"]
    store = ResultStore(spark, str(tmp_path))
    topic_df = make_df(spark, map(record, range(5), values), "topic_records")
    for stream_id in ("stream", "replay"):
        store.score_batch(topic_df, ModelRelease(model), (stream_id, 0))
    assert [recover_rejects(store, ModelRelease(model)).count() for _ in range(2)] == [
        4,
        2,
    ]
    stored_df = store.comments().select("record_offset", "video_id", "prediction")
    assert_rows(
        stored_df, [(0, "v1", 1.0), (0, "v1", 1.0), (1, "v2", 1.0), (2, "v1", 0.0)]
    )
    quarantined_df = read_quarantined_records(store).select("status", "record_value")
    assert_rows(quarantined_df, [("no_video", values[3].encode()), ("malformed", b"{")])


def test_reloading_log_file_overwrites_previous_load(spark, tmp_path):
    request_log = RequestLog(spark, str(tmp_path))
    for lines in (
        [(1, 0, "rotta"), (2, 0, "")],
        [(1, 0, awkward.BASE_LOG_ENTRY)],
        [(1, 0, awkward.BASE_LOG_ENTRY)],
    ):
        request_log.load(make_df(spark, lines, "access_log_lines"))
    expected_request = (
        "10.0.0.5",
        plain(at(455)),
        "GET",
        "/à?q=$1",
        "HTTP/1.1",
        200,
        512,
        "",
        "Prova (X; Y)",
    )
    assert_rows(request_log.requests.read(), [(1, 0, *expected_request)])
    assert_rows(request_log.quarantine.read(), [(2, 0, "")])


def test_large_replay_is_split_into_equal_batches(spark, tmp_path, model, monkeypatch):
    monkeypatch.setattr(backfill, "SPLITS_PER_CORE", 1)
    topic_df = make_df(
        spark, [record(i**9, make_comment_json()) for i in range(30)], "topic_records"
    )
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    replayed_df = replay_since(
        topic_df.repartition(num_partitions),
        F.lit(at(0)),
        ModelRelease(model),
        ResultStore(spark, str(tmp_path)),
    )
    assert_rows(
        replayed_df.select("batch_id", "record_offset"),
        [(i // 10, i**9) for i in range(30)],
    )
