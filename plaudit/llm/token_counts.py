"""Count the tokens of each document in flat, unindexed token files.

Each file is an array of little-endian token IDs with a separator after each document. Files are split into
blocks, which tasks read by byte range and scan for separators with one vectorised comparison. A document
may span many blocks, so a prefix scan over per-block aggregates gives each block the number of preceding
documents and the end offset of the last one. Tokens are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.scaling import with_cumulative_aggregates
from plaudit.session import materialize

_SCANNED_BLOCKS_SCHEMA = (
    "file string, file_tokens long, offset long, length long, separators array<long>"
)

_TOKENS_PER_TASK = 64 * 2**20

# The prefix scan has two levels: within each run of this many blocks, then across the runs of a file.
_BLOCKS_PER_RUN = 4096


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(
                block["file"].replace("s3a://", "s3://", 1)
            )
            with filesystem.open_input_file(path) as source:
                content = source.read_at(
                    block["length"] * dtype.itemsize, block["offset"] * dtype.itemsize
                )
            offsets = (
                np.flatnonzero(
                    np.frombuffer(content, dtype, block["length"]) == separator
                )
                + block["offset"]
            )
            yield batch.slice(i, 1).append_column(
                "separators", pa.ListArray.from_arrays([0, len(offsets)], offsets)
            )


def _list_blocks(
    spark: SparkSession, path: str, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return ``file``, ``file_tokens``, ``offset`` and ``length`` for each block, reading only file metadata."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_tokens = F.floor(F.col("length") / dtype.itemsize).alias("file_tokens")
    files_df = listing_df.select(
        F.col("_metadata.file_path").alias("file"), file_tokens
    ).where("file_tokens > 0")
    (total_tokens,) = files_df.agg(F.zeroifnull(F.sum("file_tokens"))).first()
    offsets = F.sequence(
        F.lit(0).cast("long"),
        F.col("file_tokens") - 1,
        F.lit(block_tokens).cast("long"),
    )
    blocks_df = files_df.select("*", F.explode(offsets).alias("offset"))
    blocks_df = blocks_df.withColumn(
        "length", F.least(F.col("file_tokens") - F.col("offset"), F.lit(block_tokens))
    )
    return blocks_df.repartition(
        max(spark.sparkContext.defaultParallelism, total_tokens // _TOKENS_PER_TASK)
    )


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per document in the token files under ``path``, on any file system Arrow supports.

    The columns are ``file``, ``doc_no`` (zero-based per file), ``start`` (in tokens), ``n_tokens``
    (excluding the separator) and ``terminated``. The result does not depend on ``block_tokens``.

    Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false; documents never span files. Trailing bytes that do not
    form a complete token are ignored. Documents are not deduplicated. Empty files, files whose
    names start with ``_`` or ``.``, and an empty directory produce no rows.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "token_bytes must be 1, 2, 4 or 8, and the separator must fit in it"
        )
    dtype = np.dtype(f"<u{token_bytes}")
    blocks_df = _list_blocks(spark, path, dtype, block_tokens)
    scan_blocks = partial(_find_separators, separator=separator, dtype=dtype)
    scanned_df = materialize(blocks_df.mapInArrow(scan_blocks, _SCANNED_BLOCKS_SCHEMA))

    separator_count = F.size("separators").alias("found")
    last_separator = F.array_max("separators").alias("last")
    cumulative_df = with_cumulative_aggregates(
        scanned_df.select("file", "offset", separator_count, last_separator),
        ["file"],
        ["offset"],
        block=F.floor(F.col("offset") / (block_tokens * _BLOCKS_PER_RUN)),
        sums={"documents_before": F.col("found")},
        maxima={"previous_end": F.col("last")},
    )
    joined_df = scanned_df.join(cumulative_df.hint("merge"), ["file", "offset"])

    # If the last document has no trailing separator, it ends at the end of the file.
    file_tokens = F.col("file_tokens")
    is_unterminated = (F.col("offset") + F.col("length") == file_tokens) & ~F.col(
        "last"
    ).eqNullSafe(file_tokens - 1)
    ends = F.when(is_unterminated, F.array_append("separators", file_tokens)).otherwise(
        F.col("separators")
    )
    previous_ends = F.array_prepend("separators", F.coalesce("previous_end", F.lit(-1)))
    spans = F.slice(
        F.arrays_zip(previous_ends.alias("previous"), ends.alias("end")),
        1,
        F.size(ends),
    )
    return joined_df.select(
        "file",
        "file_tokens",
        "documents_before",
        F.posexplode(spans).alias("at", "span"),
    ).select(
        "file",
        (F.col("documents_before") + F.col("at")).alias("doc_no"),
        (F.col("span.previous") + 1).alias("start"),
        (F.col("span.end") - F.col("span.previous") - 1).alias("n_tokens"),
        (F.col("span.end") < file_tokens).alias("terminated"),
    )
