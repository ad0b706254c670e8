"""Tests that sinks stay correct under replays and failures."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plaudit.session import get_shared_dir
from plaudit.sinks.segments import SegmentStore
from plaudit.sinks.tables import BatchTable, KeyedTable, SchemaMismatchError
from plaudit.sources.landing import read_folder
from plaudit.sources.topics import FolderTopic, KafkaTopic, to_topic_records, open_topic
from tests.comparing import assert_rows, records
from tests.rows import make_df

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_append_is_idempotent_per_label(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    for label, value in [("a", "first"), ("b", "second"), ("a", "replayed")]:
        store.append(make_df(spark, [(1, value)], KEY_VALUE_SCHEMA), label)
    assert_rows(store.read(KEY_VALUE_SCHEMA), [(1, "first"), (1, "second")])


def test_failed_publish_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    df = make_df(spark, [(1, "x")], KEY_VALUE_SCHEMA)

    def write_and_fail(path, _segment_number):
        df.write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        store.publish("a", write_and_fail)
    assert read_folder(spark, store.path, KEY_VALUE_SCHEMA).isEmpty()
    store.append(df, "a")
    assert_rows(read_folder(spark, store.path, KEY_VALUE_SCHEMA), [(1, "x")])


def test_publish_detects_concurrent_writer(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))

    def write_with_concurrent_append(path, _segment_number):
        make_df(spark, [(1, "slow")], KEY_VALUE_SCHEMA).write.parquet(path)
        store.append(make_df(spark, [(1, "fast")], KEY_VALUE_SCHEMA))

    with pytest.raises(RuntimeError, match="another writer"):
        store.publish("slow", write_with_concurrent_append)
    assert_rows(store.read(KEY_VALUE_SCHEMA), [(1, "fast")])


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        SegmentStore(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_rewriting_batch_overwrites_only_its_partition(spark, tmp_path):
    BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).write(
        make_df(spark, [(1, "a"), (2, "b"), (2, "c")], KEY_VALUE_SCHEMA)
    )
    reopened_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    reopened_table.write(make_df(spark, [(2, "d")], KEY_VALUE_SCHEMA))
    reopened_table.write_batch(make_df(spark, [("e",)], "value string"), [3])
    assert_rows(reopened_table.read(), [(1, "a"), (2, "d"), (3, "e")])
    assert_rows(reopened_table.read_batch([2]), [(2, "d")])


def test_rejects_schema_mismatch_and_non_table_directory(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])
    with pytest.raises(SchemaMismatchError, match="another schema"):
        BatchTable(spark, table.path, "key bigint, value double", ["key"])
    with pytest.raises(SchemaMismatchError, match="value string"):
        table.write(make_df(spark, [(1, 2)], "key bigint, value int"))
    with pytest.raises(SchemaMismatchError, match="not this table"):
        BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    change_batches = [
        [(1, "a", False), (None, "n", False), (9, None, True)],
        [(1, "b", False), (2, "c", False)],
        [(None, None, True)],
        [(2, None, True), (3, "d", False)],
        [(2, "e", False)],
    ]
    expected = {}
    for changes in change_batches:
        table.upsert(make_df(spark, changes, f"{KEY_VALUE_SCHEMA}, removed boolean"))
        expected |= {key: value for key, value, _ in changes}
        assert_rows(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_small_upserts_are_merged_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=1)
    table.replace(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    for change in [(0, "a", False), (1, None, True), (0, "b", False)]:
        table.upsert(make_df(spark, [change], f"{KEY_VALUE_SCHEMA}, removed boolean"))
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert_rows(table.read().where("key < 2"), [(0, "b")])
    assert table.read().count() == 4999


def test_replayed_upsert_leaves_rows_and_side_tables_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for label, value in [("a", "old"), ("b", "new"), ("a", "old")]:
        df = make_df(spark, [(1, value)], KEY_VALUE_SCHEMA)
        table.upsert(df, label, sides={"log": df})
    assert_rows(table.read(), [(1, "new")])
    assert_rows(table.read_side("log", KEY_VALUE_SCHEMA), [(1, "old"), (1, "new")])


def test_offsets_increase_across_appends(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "numbers"))
    for start in (0, 100):
        topic.append(
            spark.range(start, start + 100, 1, 3).select(
                F.col("id").cast("string").alias("record_value")
            )
        )
    topic_records = records(topic.read())
    assert {(row["topic"], row["record_key"]) for row in topic_records} == {
        ("numbers", None)
    }
    assert (
        len({(row["partition_no"], row["record_offset"]) for row in topic_records})
        == 200
    )
    sorted_by_offset = sorted(
        topic_records, key=lambda row: (row["partition_no"], row["record_offset"])
    )
    assert sorted_by_offset == sorted(
        topic_records, key=lambda row: (row["partition_no"], int(row["record_value"]))
    )


def test_kafka_and_folder_topics_have_same_schema(spark, tmp_path):
    assert isinstance(
        open_topic(spark, "kafka://broker.example:9092/comments"), KafkaTopic
    )
    kafka_schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"""
    assert (
        to_topic_records(make_df(spark, [], kafka_schema)).dtypes
        == open_topic(spark, str(tmp_path)).read().dtypes
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
