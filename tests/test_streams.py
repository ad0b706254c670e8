"""Tests for streaming jobs under restarts, failures and late data. Malformed bodies and log lines are synthetic."""

import json
import os
import threading
from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plaudit import filesystem, schemas
from plaudit.jobs.scoring import ResultStore
from plaudit.model.registry import ModelRegistry, ModelRelease
from plaudit.operators.scaling import TimeRange
from plaudit.plans import collection_sql, ingest_sql, scoring_sql, shares_sql
from plaudit.plans.catalogue import PLANS
from plaudit.sinks.segments import SegmentStore
from plaudit.sinks.tables import KeyedTable
from plaudit.sources import landing
from plaudit.sources.topics import FolderTopic
from plaudit.streaming import backfill, connectors, matching, runner
from plaudit.streaming.bursts import CommentBursts
from plaudit.streaming.dashboard import Dashboard
from plaudit.streaming.hourly import HourlyShares
from plaudit.streaming.ingest import (
    FORWARDED_REQUESTS_SCHEMA,
    QUARANTINED_REQUESTS_SCHEMA,
    start_ingest,
    start_ingest_once,
)
from plaudit.streaming.matching import ChartMatches
from plaudit.streaming.scoring import start_scoring
from plaudit.streaming.sliding import SlidingWindowShares
from plaudit.streaming.totals import RunningShares
from tests import awkward
from tests.comparing import (
    assert_consistent_batches,
    assert_rows,
    assert_tables_equal,
    records,
    rows,
    run_sql,
)
from tests.rows import (
    at,
    chart,
    make_comment_json,
    make_df,
    write_parquet_file,
    plain,
    record,
    request,
    scored,
    write_archive,
)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def fail_once_after(monkeypatch):
    """Patch a method to raise once after its next call completes, simulating a crash before the checkpoint commit."""

    def inject_failure(cls, method_name):
        original = getattr(cls, method_name)

        def call_then_fail(*args, **kwargs):
            monkeypatch.setattr(cls, method_name, original)
            original(*args, **kwargs)
            raise RuntimeError("died before saving the position")

        monkeypatch.setattr(cls, method_name, call_then_fail)

    return inject_failure


def produce(topic, *values):
    topic.append(make_df(topic.spark, zip(values), "record_value string").coalesce(1))


def read_topic_values(topic):
    return [json.loads(row["record_value"]) for row in records(topic.read())]


def run(start):
    runner.run_with_restarts(start, restarts=1, pause=0)


def test_ingest_is_exactly_once_after_failure(
    spark, tmp_path, topic, checkpoint, fail_once_after
):
    input_dir = tmp_path / "inbox"
    quarantine = SegmentStore(spark, str(tmp_path / "quarantine"))
    first_batch = [
        request(1, make_comment_json("a")),
        request(2, "[1]"),
        request(3, make_comment_json("x"), "GET"),
    ]
    fail_once_after(FolderTopic, "append")
    for file_name, requests in {
        "first": first_batch,
        "second": [request(4, make_comment_json("b"))] * 2,
    }.items():
        write_parquet_file(input_dir, file_name, requests, "http_requests")
        run(
            lambda: start_ingest(
                landing.read_requests(spark, str(input_dir)),
                topic,
                quarantine,
                checkpoint,
            )
        )
    assert sorted(event["videoId"] for event in read_topic_values(topic)) == [
        "a",
        "b",
        "b",
    ]
    assert_rows(
        quarantine.read(QUARANTINED_REQUESTS_SCHEMA).drop("received_at"), [(2, "[1]")]
    )


def test_ingest_deduplicates_after_checkpoint_loss(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = SegmentStore(spark, str(tmp_path / "output"))
    early = request(1, make_comment_json())
    same_body = request(2, make_comment_json())
    later = request(3, "{}", time=at(days=400))
    runs = [([early, early], "a"), ([later, early, same_body], "a"), ([later], "b")]
    for run_index, (requests, checkpoint_name) in enumerate(runs):
        write_parquet_file(input_dir, run_index, requests, "http_requests")
        requests_df = landing.read_requests(spark, str(input_dir))
        start_ingest_once(
            requests_df, output, str(tmp_path / checkpoint_name)
        ).awaitTermination()
    assert_rows(
        output.read(FORWARDED_REQUESTS_SCHEMA).select("request_id"), [(1,), (2,), (3,)]
    )


def test_replayed_batch_keeps_original_model_version(
    spark, tmp_path, topic, checkpoint, model, fail_once_after
):
    store = ResultStore(spark, str(tmp_path))
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.publish(model)
    produce(
        topic,
        make_comment_json(),
        make_comment_json(comment="brutto"),
        "{",
        make_comment_json(video=None),
    )
    fail_once_after(ResultStore, "score_batch")
    with pytest.raises(StreamingQueryException):
        runner.run_with_restarts(
            lambda: start_scoring(topic, registry.latest, store, checkpoint), restarts=0
        )

    produce(topic, make_comment_json())
    ModelRegistry(spark, str(tmp_path / "models")).publish(
        replace(model, weights=-model.weights)
    )
    start_scoring(topic, registry.latest, store, checkpoint).awaitTermination()
    stored_df = store.results.read().select(
        "batch_id", "model_version", "comment", "prediction", "percentuale_positivi"
    )
    assert_rows(
        stored_df,
        [
            (0, 1, "bello", 1.0, 50.0),
            (0, 1, "brutto", 0.0, 50.0),
            (1, 2, "bello", 0.0, 0.0),
        ],
    )
    assert_rows(
        store.rejects.read().select("record_offset", "status"),
        [(2, "malformed"), (3, "no_video")],
    )


def test_new_checkpoint_does_not_overwrite_existing_batches(
    spark, tmp_path, topic, model
):
    store = ResultStore(spark, str(tmp_path))
    produce(topic, make_comment_json("history"))
    start_scoring(
        topic, lambda: ModelRelease(model), store, str(tmp_path / "old")
    ).awaitTermination()
    for video_id in ("live", "during the stop", None):
        start_scoring(
            topic,
            lambda: ModelRelease(model),
            store,
            str(tmp_path / "new"),
            start="latest",
        ).awaitTermination()
        produce(topic, make_comment_json(video_id))
    assert_rows(
        store.comments().select("video_id"),
        [("history",), ("live",), ("during the stop",)],
    )


def test_running_shares_count_replayed_batch_once(
    spark, tmp_path, topic, checkpoint, model, fail_once_after
):
    running_shares = RunningShares(spark, str(tmp_path / "table"))
    for values in (
        [make_comment_json(), make_comment_json("v2")],
        [make_comment_json(comment="brutto", created_at=None)],
    ):
        produce(topic, *values)
        fail_once_after(KeyedTable, "upsert")
        run(lambda: running_shares.start(topic, model, checkpoint, state_partitions=2))
    assert_rows(
        running_shares.table.read().drop("last_appended_at"),
        [("v1", 1, 1, 50.0, 50.0), ("v2", 1, 0, 100.0, 0.0)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (SlidingWindowShares, shares_sql.STREAM_SLIDING_SHARES),
        (CommentBursts, shares_sql.STREAM_COMMENT_BURSTS),
    ],
    ids=["sliding", "bursts"],
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_archive, tmp_path, checkpoint, fail_once_after, kind, statement
):
    comments = awkward.tables()["scored_comments"]
    input_dir = tmp_path / "inbox"
    min_batch_by_time = {
        at(0): 0,
        at(30, microseconds=1): 0,
        at(584.99): 0,
        at(600): 0,
        at(585): 1,
        at(15): 2,
    }
    job = kind(spark, str(tmp_path / "table"))
    for batch_index in range(3):
        batch_rows = [
            row
            for row in comments
            if max(min_batch_by_time.get(row[2], 0), row[0] % 3) == batch_index
        ]
        write_parquet_file(input_dir, batch_index, batch_rows, "scored_comments")
        if batch_index == 1:
            fail_once_after(KeyedTable, "upsert")
        run(
            lambda: job.start(
                landing.read_folder(
                    spark, str(input_dir), schemas.SCORED_COMMENTS, stream=True
                ),
                checkpoint,
            )
        )
    assert_tables_equal(job.table.read(), run_sql(awkward_archive, statement))


def test_late_comment_merges_two_bursts(spark, tmp_path):
    bursts = CommentBursts(spark, str(tmp_path))
    bursts.add(
        make_df(
            spark,
            [scored(1, time=at(0)), scored(2, time=at(30)), scored(3, time=at(90))],
            "scored_comments",
        )
    )
    assert bursts.table.read().count() == 3
    bursts.add(
        make_df(spark, [scored(4, prediction=0, time=at(15))], "scored_comments")
    )
    expected = [
        (plain(at(0)), plain(at(30)), 2, 1),
        (plain(at(90)), plain(at(90)), 1, 0),
    ]
    assert_rows(bursts.table.read().drop("video_id", "percentuale_positivi"), expected)


def test_hourly_window_closes_two_hours_after_window_end(spark, tmp_path):
    micro_batches = [
        [
            scored(1, time=at(179.99), batch=0),
            scored(2, time=at(0), batch=1),
            scored(3, time=at(180), batch=1),
        ],
        [
            scored(4, time=at(1), batch=1),
            scored(5, time=at(59), batch=2),
            scored(6, time=at(60), batch=2),
        ],
    ]
    for batch_index in (0, 1, 1):
        hourly_shares = HourlyShares(spark, str(tmp_path))
        hourly_shares.add(
            make_df(spark, micro_batches[batch_index], "scored_comments"),
            label=str(batch_index),
        )
    assert_rows(
        hourly_shares.late_comments().select("result_id", "comment"), [(5, "bello")]
    )
    assert ("v1", plain(at(0)), 2, 0, 100.0, 1) in rows(hourly_shares.table.read())


def test_stream_join_handles_either_side_arriving_first(
    spark, awkward_archive, tmp_path, checkpoint, fail_once_after
):
    tables = awkward.tables()
    matches = ChartMatches(spark, str(tmp_path / "table"))
    Random(3).shuffle(tables["thread_responses"])
    chart_batches = [tables["chart_responses"][1:], tables["chart_responses"][:1], []]
    fail_once_after(KeyedTable, "upsert")
    for batch_index in range(3):
        write_parquet_file(
            tmp_path / "charts",
            batch_index,
            chart_batches[batch_index],
            "chart_responses",
        )
        write_parquet_file(
            tmp_path / "threads",
            batch_index,
            tables["thread_responses"][batch_index::3],
            "thread_responses",
        )
        run(
            lambda: matches.start(
                landing.read_charts(spark, str(tmp_path / "charts"), stream=True),
                landing.read_threads(spark, str(tmp_path / "threads"), stream=True),
                checkpoint,
            )
        )
    assert_tables_equal(
        matches.table.read(),
        run_sql(awkward_archive, collection_sql.STREAM_MATCH_CHARTS_TO_THREADS),
    )


def test_max_files_per_trigger_splits_backlog_into_batches(
    spark, tmp_path, checkpoint, model
):
    topic = FolderTopic(spark, f"{tmp_path}/topic", maxFilesPerTrigger="1")
    store = ResultStore(spark, str(tmp_path))
    for video_id in "abc":
        produce(topic, make_comment_json(video_id))
    start_scoring(
        topic, lambda: ModelRelease(model), store, checkpoint
    ).awaitTermination()
    assert_rows(store.comments().select("batch_id", "video_id"), enumerate("abc"))


def test_backfill_scales_chunk_count_with_input_and_removes_temp_files(
    spark, monkeypatch
):
    monkeypatch.setattr(backfill, "SPLITS_PER_CORE", 1)
    history_df = spark.range(
        1200, numPartitions=12 * spark.sparkContext.defaultParallelism
    )
    with backfill.replayed_table(history_df, "id") as (_, chunks):
        paths = [chunk.path for chunk in chunks]
        rows_by_chunk = [rows(spark.read.parquet(path)) for path in paths]
    assert not any(filesystem.exists(spark, path) for path in paths)
    assert len(rows_by_chunk) == 12
    assert [row_id for chunk_rows in rows_by_chunk for (row_id,) in chunk_rows] == list(
        range(1200)
    )


def test_dashboard_refreshes_on_each_trigger(spark, tmp_path, checkpoint):
    dashboard = Dashboard(spark, f"{tmp_path}/panels")
    comments = []
    third_refresh_started = threading.Event()

    def append_and_read_comments():
        comments.append(scored(len(comments), time=at(10 * len(comments))))
        if len(comments) == 3:
            third_refresh_started.set()
        return make_df(spark, comments, "scored_comments")

    dashboard.start(append_and_read_comments, checkpoint, every=None).awaitTermination()
    assert_rows(
        dashboard.table.read().where("panel = 'total'").select("positive_comments"),
        [(1,)],
    )
    query = dashboard.start(append_and_read_comments, checkpoint, every="1 second")
    try:
        assert third_refresh_started.wait(120)
    finally:
        query.stop()
    assert_rows(
        dashboard.table.read().where("panel = 'total'").select("positive_comments"),
        [(2,)],
    )


LINES = ["", ' 10.0.0.1 - "GET /à"\t\\ ', "doppia", "doppia"]


def test_lines_round_trip_through_topic(spark, tmp_path, topic, fail_once_after):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines_df = landing.read_lines(spark, str(input_dir))
    output = SegmentStore(spark, f"{tmp_path}/out", "text")
    receipts = SegmentStore(spark, f"{tmp_path}/receipts")
    produce(topic, "not an envelope")
    for file_name in ("first.txt", "second.txt"):
        (input_dir / file_name).write_text("".join(f"{line}\n" for line in LINES))
        run(
            lambda: connectors.start_lines_to_topic(
                lines_df, topic, str(tmp_path / "source")
            )
        )
        fail_once_after(SegmentStore, "append")
        run(
            lambda: connectors.start_topic_to_lines(
                topic, output, receipts, str(tmp_path / "sink")
            )
        )
    written_lines = [
        line
        for file in tmp_path.glob("out/*/*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(LINES * 2)
    quarantined_df = receipts.read(connectors.LINE_RECEIPTS_SCHEMA).where(
        "status = 'rejected'"
    )
    assert_rows(quarantined_df.select("record_value"), [(b"not an envelope",)])


def test_log_shipper_sends_each_file_once_regardless_of_age(
    spark, tmp_path, topic, checkpoint, fail_once_after
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    fail_once_after(FolderTopic, "append")
    for name, modified_at in (("access.1", at(days=30)), ("access.2", at(days=0))):
        (log_dir / name).write_text("\r\n".join(LINES))
        os.utime(log_dir / name, (modified_at.timestamp(),) * 2)
        run(
            lambda: connectors.start_log_shipper(
                landing.read_lines(spark, str(log_dir)), topic, checkpoint
            )
        )
    shipped = [
        (event["path"].rpartition("/")[2], event["message"], event["type"])
        for event in read_topic_values(topic)
    ]
    assert sorted(shipped) == sorted(
        (name, line, "nginx") for name in ("access.1", "access.2") for line in LINES
    )


@pytest.mark.parametrize("tables", ["archive", "awkward_archive"])
def test_backfilled_comment_topic_matches_reference_sql(spark, request, tables):
    archive = request.getfixturevalue(tables)
    events_df = PLANS["ingest_requests_to_topic"](spark, archive)
    assert_tables_equal(
        events_df.drop("record_value"), run_sql(archive, ingest_sql.FORWARDED_EVENTS)
    )
    assert all(
        ",".join(sorted(json.loads(row["record_value"]))) == row["field_names"]
        for row in records(events_df)
    )


@pytest.mark.parametrize("tables", ["archive", "awkward_archive"])
def test_backfilled_result_store_matches_reference_sql(spark, request, tables):
    archive = request.getfixturevalue(tables)
    stored_df = PLANS["streamed_batch_shares"](spark, archive)
    expected = run_sql(archive, scoring_sql.SCORED_RECORDS)
    assert_tables_equal(stored_df.select(expected.column_names), expected)
    assert_consistent_batches(records(stored_df))


@pytest.mark.parametrize("instalments", [2, 5])
def test_subscription_from_latest_reads_all_subsequent_records(
    spark, archive, monkeypatch, instalments
):
    monkeypatch.setattr(backfill, "instalments_for", lambda *_: instalments)
    after_first_third_sql = """
        SELECT partition_no, record_offset FROM topic_records WHERE topic = 'comments'
        WINDOW log AS (PARTITION BY partition_no)
        QUALIFY 3 * (record_offset - min(record_offset) OVER log)
            > max(record_offset) OVER log - min(record_offset) OVER log"""
    expected = run_sql(
        archive,
        f"FROM ({scoring_sql.SCORED_RECORDS}) NATURAL JOIN ({after_first_third_sql})",
    )
    stored_df = PLANS["live_subscription_from_latest"](spark, archive)
    assert_tables_equal(stored_df.select(expected.column_names), expected)
    assert_consistent_batches(records(stored_df))
    assert not spark.streams.active


def test_model_refresh_handles_offset_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "instalments_for", lambda *_: 5)
    topic_records = [record(offset, make_comment_json()) for offset in (0, 1, 2**33)]
    archive = write_archive(
        tmp_path, **awkward.tables() | {"topic_records": topic_records}
    )
    stored_df = PLANS["stream_model_refresh"](spark, archive)
    assert_rows(
        stored_df.select("record_offset", "model_version"), [(0, 1), (1, 2), (2**33, 2)]
    )


def test_backfill_chunks_stay_balanced_with_outlier_timestamp(spark):
    timestamps_df = spark.range(1000).select(
        F.timestamp_seconds(F.col("id") + F.sign("id") * 1_711_324_800).alias("time")
    )
    chunk_sizes = rows(
        backfill.with_chunk_number(timestamps_df, "time").groupBy("instalment").count()
    )
    assert [size for _, size in chunk_sizes] == pytest.approx([500, 500], abs=5)


def test_batch_prunes_history_outside_its_time_range(spark, tmp_path, checkpoint):
    """Old files are deliberately corrupted, so the test fails if any of them is read."""
    input_dir = tmp_path / "inbox"
    output = SegmentStore(spark, str(tmp_path / "output"))
    matches = ChartMatches(spark, str(tmp_path / "matches"))
    empty_responses_df = make_df(spark, [], "thread_responses")
    for day in range(2):
        for file in [
            *tmp_path.glob("output/0*/*.parquet"),
            *tmp_path.glob("matches/0*/[er][ne]*/*.parquet"),
        ]:
            file.write_bytes(b"rubbish")
        write_parquet_file(
            input_dir,
            day,
            [request(day, make_comment_json(), time=at(days=day))],
            "http_requests",
        )
        start_ingest_once(
            landing.read_requests(spark, str(input_dir)), output, checkpoint
        ).awaitTermination()
        charts_df = make_df(
            spark, [chart(day, ["a"], time=at(days=day))], "chart_responses"
        )
        matches.add(matching.union_entries_and_responses(charts_df, empty_responses_df))
    assert (
        output.read(
            FORWARDED_REQUESTS_SCHEMA, TimeRange.between(at(days=1), None)
        ).count()
        == 1
    )
    assert matches.table.read().count() == 2


def test_dashboard_reads_only_recent_batches(spark, tmp_path, model):
    store = ResultStore(spark, str(tmp_path))
    assert store.recent_comments(15).count() == 0
    for batch_id, minutes in enumerate([[0, 5], [10, 45], [60], [1]]):
        topic_records = [
            record(minute, make_comment_json(created_at=at(minute).isoformat()))
            for minute in minutes
        ]
        store.score_batch(
            make_df(spark, topic_records, "topic_records"),
            ModelRelease(model),
            ("stream", batch_id),
        )
    recent_df = store.recent_comments(15)
    assert_rows(recent_df.select("record_offset"), [(45,), (60,)])
    assert {file.split("/")[-2] for file in recent_df.inputFiles()} == {
        "batch_id=1",
        "batch_id=2",
    }
