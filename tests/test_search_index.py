"""Tests for the search index sink. Index responses are mocked, so no network requests are made."""

import json

import pytest

from plaudit.jobs.export import index_batches, deliver_queued
from plaudit.operators.documents import INDEX_MAPPING
from plaudit.sinks.search_index import (
    REJECTED_DOCUMENTS_SCHEMA,
    BulkFileIndex,
    HttpIndex,
)
from plaudit.sinks.segments import SegmentStore
from plaudit.sinks.tables import SchemaMismatchError
from tests.comparing import assert_rows
from tests.rows import make_df, scored

URL = "http://index.example/videos"


class FlakyIndex:
    """Fake index that throttles each document once (HTTP 429), then rejects those whose comment is "brutto"."""

    def __init__(self):
        self.seen = set()

    def __call__(self, method, url, content_type, body):
        if method == "PUT":
            return 400, b'{"error": {"type": "resource_already_exists_exception"}}'
        assert (url, content_type, body[-1:]) == (
            f"{URL}/_bulk",
            "application/x-ndjson",
            b"\n",
        )
        lines = [json.loads(line) for line in body.splitlines()]
        items = [
            self.reply(action["index"]["_id"], document)
            for action, document in zip(lines[::2], lines[1::2])
        ]
        return 200, json.dumps({"items": [{"index": item} for item in items]}).encode()

    def reply(self, document_id, document):
        if document_id not in self.seen:
            self.seen.add(document_id)
            return {"_id": document_id, "status": 429}
        if document["comment"] == "brutto":
            return {
                "_id": document_id,
                "status": 400,
                "error": {"type": "parse", "reason": "too rude"},
            }
        return {"_id": document_id, "status": 201}


@pytest.fixture
def comments(spark):
    return make_df(
        spark,
        [scored(1), scored(2, comment="brutto"), scored(3, "x" * 40_000, batch=1)],
        "scored_comments",
    )


def test_retries_throttled_documents_and_reports_rejects(spark, comments, tmp_path):
    reject_store = SegmentStore(spark, str(tmp_path))
    report_df = index_batches(
        comments,
        HttpIndex(URL, FlakyIndex(), request_bytes=1, first_pause=0),
        reject_store,
    )
    assert_rows(report_df, [(0, 2, 1, 1), (1, 1, 0, 1)])
    assert_rows(
        reject_store.read(REJECTED_DOCUMENTS_SCHEMA),
        [("0:2", "too rude"), ("1:3", "videoId is too long for a keyword")],
    )


def test_raises_when_retries_are_exhausted_or_index_creation_fails(
    spark, comments, tmp_path
):
    index = HttpIndex(
        URL, lambda method, *_: (200 if method == "PUT" else 503, b""), first_pause=0
    )
    with pytest.raises(Exception, match="still busy after 5 attempts"):
        index_batches(comments, index, SegmentStore(spark, str(tmp_path)))
    with pytest.raises(OSError, match="could not create"):
        HttpIndex(URL, lambda *_: (400, b"bad mapping")).create(INDEX_MAPPING)


def test_bulk_files_contain_action_line_before_each_document(spark, comments, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path / "index"))
    index_batches(comments, index, SegmentStore(spark, str(tmp_path / "refused")))
    lines = [
        json.loads(line)
        for file in tmp_path.glob("index/bulk/*/*.txt")
        for line in file.read_text().splitlines()
    ]
    comments_by_id = {
        action["index"]["_id"]: document["comment"]
        for action, document in zip(lines[::2], lines[1::2])
    }
    assert comments_by_id == {"0:1": "bello", "0:2": "brutto"}
    assert json.loads((tmp_path / "index/mapping.json").read_text()) == {
        "mappings": INDEX_MAPPING
    }
    with pytest.raises(SchemaMismatchError):
        index.create({"properties": {}})


def test_indexing_is_idempotent_per_label_and_upserts_by_id(spark, comments, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path / "index"))
    reject_store = SegmentStore(spark, str(tmp_path / "refused"))
    for _ in range(2):
        index_batches(comments, index, reject_store, "first")
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("index/bulk/*/*.txt")
        )
        == 4
    )
    index_batches(
        make_df(spark, [scored(2, comment='{"index":{"_id":')], "scored_comments"),
        index,
        reject_store,
        "second",
    )
    assert_rows(
        index.documents().select("document_id", "label"),
        [("0:1", "first"), ("0:2", "second")],
    )


def test_queued_documents_are_validated_against_mapping(spark, tmp_path):
    expected_reasons = {
        '{"videoId": "v1",\n "comment": 7, "prediction": "1.0", "created_at": "2024-02-29T00:00:00"}': None,
        '{"videoTitle": null}': None,
        None: "the document is not one JSON object",
        "[{}]": "the document is not one JSON object",
        '{"likes": 1, "comment": {}}': "likes is not in the mapping",
        '{"comment": {}}': "comment is not a single value",
        '{"created_at": "2023-02-29T00:00:00"}': "created_at does not have the mapped format",
        '{"percentuale_positivi": true}': "percentuale_positivi is not a number",
        '{"positive_comments": 1e19}': "positive_comments is not a 64-bit number",
        json.dumps({"videoId": "è" * 17_000}): "videoId is too long for a keyword",
    }
    queued_df = make_df(
        spark,
        [(i, 0, document) for i, document in enumerate(expected_reasons)],
        "queued_documents",
    )
    index = BulkFileIndex(spark, str(tmp_path / "index"))
    rejected_df = deliver_queued(
        queued_df, index, SegmentStore(spark, str(tmp_path / "refused"))
    )
    assert_rows(
        rejected_df,
        [
            (f"queued:0:{i}", reason)
            for i, reason in enumerate(expected_reasons.values())
            if reason
        ],
    )
    assert_rows(
        index.documents().select("document"),
        [(document.replace("\n", " "),) for document in list(expected_reasons)[:2]],
    )


def test_spark_session_stays_serializable_after_indexing(spark, comments, tmp_path):
    index_batches(
        comments,
        BulkFileIndex(spark, f"{tmp_path}/index"),
        SegmentStore(spark, f"{tmp_path}/refused"),
    )
    # A fitted MLlib model references its session and is shipped to tasks, so the session must stay serializable.
    assert spark._jvm.org.apache.spark.util.Utils.serialize(spark._jsparkSession)
