"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa

from plaudit.sources.archive import TABLE_SCHEMAS


def run_sql(archive, sql):
    """Run a DuckDB query against an archive's tables and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = os.path.join(archive, f"{table_name}.parquet")
            conn.read_parquet(
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def _normalize_timestamps(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    fields = zip(table.column_names, types)
    return table.cast(pa.schema(fields))


def records(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps as naive UTC datetimes."""
    return _normalize_timestamps(
        result if isinstance(result, pa.Table) else result.toArrow()
    ).to_pylist()


def rows(result):
    """Return the rows as sorted tuples, with nulls last and non-float columns compared before floats."""

    def sort_key(row):
        non_floats = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            non_floats,
            [value for value in row if isinstance(value, float)],
        )

    return sorted((tuple(record.values()) for record in records(result)), key=sort_key)


def assert_rows(result, expected):
    """Assert that the result contains exactly the expected tuples, in any order."""
    assert Counter(rows(result)) == Counter(expected)


def assert_tables_equal(df, expected):
    """Assert that schemas and rows match, allowing for floating-point error from summation order."""
    actual = _normalize_timestamps(df.toArrow())
    expected = _normalize_timestamps(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_consistent_batches(stored_rows):
    """Assert that each partition's offsets are unique and in batch order, and that shares are computed per batch."""
    partitions = defaultdict(list)
    groups = defaultdict(list)
    for row in stored_rows:
        partitions[row["partition_no"]].append((row["record_offset"], row["batch_id"]))
        groups[row["batch_id"], row["video_id"]].append(row)
    for offset_batch_pairs in partitions.values():
        offsets, batch_ids = zip(*sorted(offset_batch_pairs), strict=True)
        assert len(set(offsets)) == len(offsets)
        assert list(batch_ids) == sorted(batch_ids)
    for group in groups.values():
        positive_count = sum(row["prediction"] == 1 for row in group)
        negative_count = len(group) - positive_count
        for row in group:
            assert (row["positive_comments"], row["negative_comments"]) == (
                positive_count,
                negative_count,
            )
            assert row["percentuale_positivi"] == positive_count / len(group) * 100
            assert row["percentuale_negativi"] == negative_count / len(group) * 100
