"""Helpers for tasks that process Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text that a task tokenizes at a time. A longer text is never split across chunks.
CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a limit.

    Spark's default lets a batch of documents reach tens of megabytes, and the JVM and Python each hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``CHUNK_BYTES``, bounding task memory regardless of batch size."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = find_run_starts(offsets(byte_lengths)[:-1] // CHUNK_BYTES).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any of the equal-length columns changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
