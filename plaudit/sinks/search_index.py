"""Sinks that write documents in the Elasticsearch/OpenSearch bulk format.

Every document has an id, so resending it overwrites the existing document instead of creating a duplicate.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import compress
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import filesystem
from plaudit.sinks.segments import SegmentStore, read_paths
from plaudit.sinks.tables import SchemaMismatchError

REJECTED_DOCUMENTS_SCHEMA = "document_id string, reason string"

_BULK_ACTION_PREFIX = '{"index":{"_id":'

# Takes method, URL, content type and body; returns the status code and the response body.
Transport = Callable[[str, str, str, bytes], tuple[int, bytes]]


class SearchIndex(Protocol):
    """Search index interface used by the delivery job."""

    def create(self, mapping: Mapping) -> None:
        """Create the index if it does not exist."""

    def deliver(self, documents_df: DataFrame, label: str | None = None) -> DataFrame:
        """Index ``(document_id, document)`` rows under the batch ``label`` and return the rejected documents.

        Indexing may be lazy, so the caller must run an action on the result.
        """


def _build_bulk_entries(documents_df: DataFrame) -> DataFrame:
    action = F.to_json(
        F.struct(F.struct(F.col("document_id").alias("_id")).alias("index"))
    )
    return documents_df.select(F.concat(action, F.lit("\n"), "document").alias("entry"))


class BulkFileIndex:
    """Sink that writes a mapping file and bulk request files, for an index the Spark cluster cannot reach."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.requests = SegmentStore(spark, f"{path}/bulk", "text")

    def create(self, mapping: Mapping) -> None:
        mapping_json = json.dumps({"mappings": mapping}, indent=2)
        if (
            filesystem.get_or_create_text_file(
                self.spark, f"{self.path}/mapping.json", mapping_json
            )
            != mapping_json
        ):
            raise SchemaMismatchError(f"{self.path} was created with another mapping")

    def deliver(self, documents_df: DataFrame, label: str | None = None) -> DataFrame:
        self.requests.append(_build_bulk_entries(documents_df), label)
        return read_paths(self.spark, [], REJECTED_DOCUMENTS_SCHEMA)

    def documents(self) -> DataFrame:
        """Return the latest ``document`` and ``label`` per ``document_id``: the index state after loading the files."""
        paths = [segment.path for segment in self.requests.segments()]
        if not paths:
            return read_paths(
                self.spark, [], "document_id string, document string, label string"
            )
        # Using the action prefix as the line separator keeps each action with its document and large files splittable.
        entries_df = self.spark.read.text(paths, lineSep=_BULK_ACTION_PREFIX).where(
            F.col("value") != ""
        )
        lines = F.split(F.concat(F.lit(_BULK_ACTION_PREFIX), "value"), "\n")
        segment_name = F.regexp_extract("_metadata.file_path", r"/([^/]*)/[^/]*\z", 1)
        record = F.struct(
            lines[1].alias("document"),
            F.regexp_replace(segment_name, r"\A\d+-", "").alias("label"),
        )
        grouped_by_id = entries_df.groupBy(
            F.get_json_object(lines[0], "$.index._id").alias("document_id")
        )
        return grouped_by_id.agg(F.max_by(record, segment_name).alias("last")).select(
            "document_id", "last.*"
        )


def send_over_http(
    method: str, url: str, content_type: str, body: bytes
) -> tuple[int, bytes]:
    """Send an HTTP request. This is the default :data:`Transport`; supply your own to add authentication."""
    request = urllib.request.Request(
        url, body, {"Content-Type": content_type}, method=method
    )
    try:
        with urllib.request.urlopen(request, timeout=120) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


def _is_retryable(status: int) -> bool:
    return status == 429 or status >= 500


@dataclass(frozen=True)
class HttpIndex:
    """Sink for the index at ``url``. Each task sends its partition in bulk requests of about ``request_bytes``."""

    url: str
    transport: Transport = send_over_http
    request_bytes: int = 5 * 2**20
    attempts: int = 5
    first_pause: float = 1.0

    def create(self, mapping: Mapping) -> None:
        status, body = self.transport(
            "PUT",
            self.url,
            "application/json",
            json.dumps({"mappings": mapping}).encode(),
        )
        if status >= 300 and b"resource_already_exists_exception" not in body:
            raise OSError(f"could not create {self.url}: {status} {body!r}")

    def deliver(self, documents_df: DataFrame, label: str | None = None) -> DataFrame:
        return _build_bulk_entries(documents_df).mapInArrow(
            self._send_partition, REJECTED_DOCUMENTS_SCHEMA
        )

    def _send_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            f"{entry}\n".encode()
            for batch in batches
            for entry in batch.column("entry").to_pylist()
        )
        for chunk in self._requests(entries):
            if rejected := self._send(chunk):
                yield pa.RecordBatch.from_pylist(rejected)

    def _requests(self, entries: Iterable[bytes]) -> Iterator[list[bytes]]:
        chunk, chunk_bytes = [], 0
        for entry in entries:
            chunk.append(entry)
            chunk_bytes += len(entry)
            if chunk_bytes >= self.request_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
        if chunk:
            yield chunk

    def _send(self, entries: list[bytes]) -> list[dict[str, str]]:
        """Send one bulk request, retrying 429 and 5xx failures with exponential backoff. Return rejected documents."""
        rejected = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            status, body = self.transport(
                "POST", f"{self.url}/_bulk", "application/x-ndjson", b"".join(entries)
            )
            if _is_retryable(status):
                continue
            if status >= 300:
                raise OSError(f"{self.url} refused a whole request: {status} {body!r}")
            results = [item["index"] for item in json.loads(body)["items"]]
            rejected += [
                {
                    "document_id": result["_id"],
                    "reason": result["error"].get("reason") or result["error"]["type"],
                }
                for result in results
                if result["status"] >= 300 and not _is_retryable(result["status"])
            ]
            entries = list(
                compress(
                    entries, (_is_retryable(result["status"]) for result in results)
                )
            )
            if not entries:
                return rejected
        raise OSError(f"{self.url} was still busy after {self.attempts} attempts")


def open_index(spark: SparkSession, uri: str) -> SearchIndex:
    """Return an :class:`HttpIndex` for an HTTP(S) URL, or a :class:`BulkFileIndex` for any other path."""
    return (
        HttpIndex(uri)
        if uri.startswith(("http://", "https://"))
        else BulkFileIndex(spark, uri)
    )
