"""Append-only output directories with exactly-once segment writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import filesystem
from plaudit.operators.scaling import TimeRange

_SEGMENT_NAME = re.compile(r"(\d{9})-([\w.-]+)(?:~(-?\d+)~(-?\d+))?")

# By default, Spark's JSON writer truncates timestamps to milliseconds and omits null fields.
_WRITE_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
}


class Segment(NamedTuple):
    """The output directory of one committed write."""

    number: int
    label: str
    path: str


def generate_label() -> str:
    """Return a random label for a write that has no idempotency key."""
    return uuid.uuid4().hex


def read_paths(
    spark: SparkSession, paths: Sequence[str], schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``paths`` with the given schema, returning an empty DataFrame if there are no paths."""
    if not paths:
        return (
            spark.range(0)
            .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.format(file_format).schema(schema).load(list(paths))


class SegmentStore:
    """A directory of numbered segments, one subdirectory per write. Supports a single writer at a time.

    Each segment is written to a hidden staging directory and then renamed, so readers, including
    file streams, never see a partial write. The label in its name is an idempotency key: writing
    the same label again, as a replayed micro-batch does, is a no-op. Committed files are immutable.
    The name can also encode the time range of its rows, so readers can prune it without opening it.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def segments(self, time_range: TimeRange | None = None) -> list[Segment]:
        """List the committed segments, oldest first, pruning those known to be outside ``time_range``."""
        matches = (
            _SEGMENT_NAME.fullmatch(name)
            for name in filesystem.list_names(self.spark, self.path)
        )
        return [
            Segment(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
            and (
                not time_range
                or not match[3]
                or time_range.overlaps(TimeRange(int(match[3]), int(match[4])))
            )
        ]

    def publish(
        self,
        label: str,
        write_fn: Callable[[str, int], None],
        period: TimeRange | None = None,
    ) -> Segment:
        """Call ``write_fn(staging_dir, segment_number)`` and commit its output, unless ``label`` already exists."""
        existing_segments = self.segments()
        for segment in existing_segments:
            if segment.label == label:
                return segment
        segment_number = existing_segments[-1].number + 1 if existing_segments else 1
        segment_name = "~".join(
            [f"{segment_number:09d}-{label}", *map(str, period or ())]
        )
        if "~" in label or not _SEGMENT_NAME.fullmatch(segment_name):
            raise ValueError(
                f"a label holds only letters, digits, '.', '-' and '_': {label!r}"
            )
        filesystem.make_folder(self.spark, f"{self.path}/_drafts")
        staging_dir = f"{self.path}/_drafts/{generate_label()}"
        write_fn(staging_dir, segment_number)
        if self.segments() != existing_segments:
            raise RuntimeError(
                f"another writer published to {self.path} meanwhile; run this delivery again"
            )
        filesystem.publish(self.spark, staging_dir, f"{self.path}/{segment_name}")
        return Segment(segment_number, label, f"{self.path}/{segment_name}")

    def append(
        self, df: DataFrame, label: str | None = None, period: TimeRange | None = None
    ) -> Segment:
        """Append ``df`` as one segment."""
        writer = df.write.format(self.file_format).options(
            **_WRITE_OPTIONS.get(self.file_format, {})
        )
        return self.publish(
            label or generate_label(),
            lambda staging_dir, _: writer.save(staging_dir),
            period,
        )

    def adopt(self, source_dir: str) -> Segment:
        """Move a fully written directory on the same file system into the store as one segment."""
        return self.publish(
            generate_label(),
            lambda staging_dir, _: filesystem.publish(
                self.spark, source_dir, staging_dir
            ),
        )

    def read(self, schema: str, time_range: TimeRange | None = None) -> DataFrame:
        """Read all committed segments, or only those that may overlap ``time_range``."""
        return read_paths(
            self.spark,
            [segment.path for segment in self.segments(time_range)],
            schema,
            self.file_format,
        )
