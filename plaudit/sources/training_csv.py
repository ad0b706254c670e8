"""Readers for annotated CSV files, stored in a directory or in a table with one file per row.

Fields are mapped by position, since header names vary between files. Quoting follows RFC 4180: a
doubled quote is an escaped quote, a backslash is a literal, and a quoted field may span lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.operators.scaling import (
    materialize_lookup,
    repartition_if_small,
    with_column_computed_once,
)
from plaudit.schemas import ANNOTATIONS
from plaudit.session import materialize

FIELDS = ("id", *ANNOTATIONS, "comment")

# Annotations are read as strings and cast afterwards, so an invalid value cannot corrupt the whole record.
_TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELDS)
_INTEGER = r"\A[+-]?[0-9]+\z"

# A prime, so that records with a fixed number of lines cannot span every chunk boundary.
LINES_PER_CHUNK = 1009


def _quoted_field_pattern(separator: str) -> str:
    """Return a regex for a quoted field. The opening quote must be the field's first character."""
    return rf'(?<![^{re.escape(separator)}\n])"(?:[^"]++|"")*+"'


def _record_pattern(separator: str) -> str:
    """Return a regex for one record, which ends at the next unquoted LF or CRLF."""
    return rf'(?:{_quoted_field_pattern(separator)}|[^"\r\n]++|"|\r(?!\n))++'


def _has_unclosed_quote(text: Column, separator: str) -> Column:
    return ~text.rlike(
        rf'\A(?:{_quoted_field_pattern(separator)}|[^"]++|(?<=[^{re.escape(separator)}\n])")*+\z'
    )


def _cast_field(name: str, text: Column) -> Column:
    if name in ANNOTATIONS:
        return F.when(text.rlike(_INTEGER), text.try_cast("int")).alias(name)
    return F.nullif(text, F.lit("")).alias(name)


def _parse_splits(
    splits_df: DataFrame,
    has_header: Column,
    passthrough_cols: list[str],
    separator: str,
) -> DataFrame:
    """Split ``content`` into records, then rebalance them across partitions before parsing their fields."""
    records = F.regexp_extract_all("content", F.lit(_record_pattern(separator)), 0)
    lines = splits_df.select(
        *passthrough_cols,
        has_header.alias("has_header"),
        F.posexplode(records).alias("position", "line"),
    )
    data_rows_df = lines.where(~F.col("has_header") | (F.col("position") > 0)).hint(
        "rebalance"
    )
    fields = F.from_csv("line", _TEXT_FIELDS, {"sep": separator, "escape": '"'})
    parsed_df = with_column_computed_once(data_rows_df, "record", fields)
    return parsed_df.select(
        *passthrough_cols,
        *(_cast_field(name, F.col("record")[name]) for name in FIELDS),
    )


def parse_training_files(files: DataFrame, separator: str = ",") -> DataFrame:
    """Parse the CSV text in ``content`` into typed records, preceded by the other input columns."""
    return _parse_splits(
        repartition_if_small(files),
        F.lit(True),
        [name for name in files.columns if name != "content"],
        separator,
    )


def _split_on_record_boundaries(lines: DataFrame, separator: str) -> DataFrame:
    """Split each ``file`` into ``content`` values of complete records, indexed from 0 by ``piece``.

    Lines are grouped into chunks. Each chunk's final quote state is computed for both possible initial
    states, inside and outside quotes. A prefix scan over just those two flags finds the chunks that
    actually start inside a quoted field, and each of those is merged into the previous chunk.
    """
    chunk_keys = ["file", "split", "chunk"]
    text = F.col("text")
    numbered_df = lines.withColumn("number", F.monotonically_increasing_id())
    ordered_lines = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    chunks = numbered_df.groupBy(
        "file", "split", F.expr(f"number div {LINES_PER_CHUNK}").alias("chunk")
    )
    chunks = materialize(
        chunks.agg(
            F.concat(F.array_join(ordered_lines, "\n"), F.lit("\n")).alias("text")
        )
    )

    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    quote_states_df = chunks.select(
        *chunk_keys,
        _has_unclosed_quote(text, separator).cast("int").alias("from_outside"),
        _has_unclosed_quote(F.concat(F.lit('"'), text), separator)
        .cast("int")
        .alias("from_inside"),
        text.rlike(r"[^\r\n]").alias("filled"),
    )
    # A chunk preserves, flips or sets the quote state, so the state is the last value set plus later flips, mod 2.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flip_counts_df = quote_states_df.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(preceding_window)
    )
    last_set_state = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")),
        ignorenulls=True,
    ).over(preceding_window)
    is_boundary = ((F.zeroifnull(last_set_state) + F.col("flips")) % 2 == 0) & (
        F.count_if("filled").over(preceding_window) > 0
    )
    running_window = preceding_window.rowsBetween(Window.unboundedPreceding, 0)
    piece_ids_df = flip_counts_df.withColumn("is_cut", is_boundary).select(
        *chunk_keys, F.count_if("is_cut").over(running_window).alias("piece")
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "chunk", "text")))["text"], ""
    )
    return (
        chunks.join(materialize_lookup(piece_ids_df), chunk_keys)
        .groupBy("file", "piece")
        .agg(content.alias("content"))
    )


def read_training_csv(
    spark: SparkSession, path: str, separator: str = ",", multi_line: bool = True
) -> DataFrame:
    """Read the CSV files under ``path`` as typed records, each with its source ``file``.

    Files of any size are read in splits. Spark's built-in multi-line mode cannot split files, and rewrites
    line endings inside quoted fields. If no field spans lines, pass ``multi_line=False`` to avoid the shuffles.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    file_col = F.col("_metadata.file_path").alias("file")
    if multi_line:
        split_col = F.col("_metadata.file_block_start").alias("split")
        lines = reader.text(path, lineSep="\n").select(file_col, split_col, "value")
        return _parse_splits(
            _split_on_record_boundaries(lines, separator),
            F.col("piece") == 0,
            ["file"],
            separator,
        )
    records_df = reader.csv(path, _TEXT_FIELDS, sep=separator, header=True, escape='"')
    return records_df.select(
        file_col, *(_cast_field(name, F.col(name)) for name in FIELDS)
    )
