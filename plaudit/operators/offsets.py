"""Seek, slice and summarize topic partitions by offset."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.scaling import materialize_lookup, broadcast_if_small
from plaudit.session import materialize

PARTITION = ["topic", "partition_no"]

# For up to this many partitions, offsets are inlined as literals to allow predicate pushdown.
LITERAL_POSITIONS = 200


def seek_to_offsets(
    records: DataFrame, positions: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Return the records at or after each partition's ``next_offset``. ``positions`` must be cheap to re-read.

    Partitions without a position are kept in full if ``keep_others`` is set, and dropped otherwise.
    """
    offset = F.col("record_offset")
    next_offsets = positions.select(*PARTITION, "next_offset")
    offset_rows = next_offsets.head(LITERAL_POSITIONS + 1)
    if len(offset_rows) > LITERAL_POSITIONS:
        joined = records.join(broadcast_if_small(next_offsets), PARTITION, "left")
        return joined.where(
            F.coalesce(offset >= F.col("next_offset"), F.lit(keep_others))
        ).select(*records.columns)
    partition_starts = [
        ((F.col("topic") == topic) & (F.col("partition_no") == partition_no), start)
        for topic, partition_no, start in offset_rows
    ]
    if keep_others:
        return records.where(
            ~reduce(
                or_,
                (
                    in_partition & (offset < start)
                    for in_partition, start in partition_starts
                ),
                F.lit(False),
            )
        )
    return records.where(
        reduce(
            or_,
            (
                in_partition & (offset >= start)
                for in_partition, start in partition_starts
            ),
            F.lit(False),
        )
    )


def from_time(records: DataFrame, start: Column) -> DataFrame:
    """Read each partition from the first offset appended at or after ``start``.

    As when a consumer seeks by timestamp, later offsets are included even if their timestamps are older.
    """
    since_start = records.where(F.col("appended_at") >= start)
    return seek_to_offsets(
        records,
        materialize(
            since_start.groupBy(PARTITION).agg(
                F.min("record_offset").alias("next_offset")
            )
        ),
    )


def quantile_cuts(value: Column | str, num_slices: int) -> Column:
    """Return an aggregate for the inclusive upper bounds of ``num_slices`` slices of roughly equal size."""
    return F.percentile_approx(
        value, [i / num_slices for i in range(1, num_slices + 1)], 1000
    )


def get_slice_index(value: Column, cuts: Column) -> Column:
    """Return the zero-based slice index of a value, given its :func:`quantile_cuts`. Null maps to slice 0."""
    return F.size(F.filter(cuts, lambda cut: value > cut))


def iter_offset_slices(records: DataFrame, num_slices: int) -> Iterator[DataFrame]:
    """Yield ``num_slices`` slices of roughly equal size, each covering the next offset range of every partition."""
    if num_slices == 1:
        yield records
        return
    offset = F.col("record_offset")
    bounds = F.array_prepend(
        quantile_cuts(offset, num_slices), F.min(offset) - 1
    ).alias("_bounds")
    partition_bounds = materialize(records.groupBy(PARTITION).agg(bounds))
    for slice_index in range(num_slices):
        remaining = seek_to_offsets(
            records,
            partition_bounds.withColumn(
                "next_offset", F.col("_bounds")[slice_index] + 1
            ),
        )
        bounded = remaining.join(broadcast_if_small(partition_bounds), PARTITION).where(
            offset <= F.col("_bounds")[slice_index + 1]
        )
        yield bounded.select(*records.columns)


def with_offset_slice(
    records: DataFrame,
    num_slices: int,
    output_col: str,
    history: Fraction | None = None,
) -> DataFrame:
    """Split each partition into ``num_slices`` roughly equal slices and add each record's zero-based slice index.

    Records in the first ``history`` fraction of their partition's offset range get -1, regardless of ``num_slices``.
    """
    offset = F.col("record_offset")
    min_offset = F.col("_low")
    max_offset = F.col("_high")
    partition_stats = records.groupBy(PARTITION).agg(
        quantile_cuts(offset, num_slices).alias("_cuts"),
        F.min(offset).alias("_low"),
        F.max(offset).alias("_high"),
    )
    slice_index = get_slice_index(offset, F.col("_cuts"))
    if history is not None:
        relative_offset, offset_span = (
            (end.cast("decimal(20)") - min_offset) for end in (offset, max_offset)
        )
        slice_index = F.when(
            relative_offset * history.denominator <= offset_span * history.numerator, -1
        ).otherwise(slice_index)
    return records.join(materialize_lookup(partition_stats), PARTITION).select(
        *records.columns, slice_index.alias(output_col)
    )


def summarize_consumption(consumed: DataFrame, positions: DataFrame) -> DataFrame:
    """Summarize the consumed records per partition and count the missing offsets up to the consumer's position."""
    summary = consumed.groupBy(PARTITION).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("record_value").isNull()).alias("null_values"),
        F.sum(F.zeroifnull(F.octet_length("record_value"))).alias("value_bytes"),
        F.min("record_offset").alias("first_offset"),
    )
    missing_offsets = F.col("next_offset") - F.col("first_offset") - F.col("records")
    return summary.join(positions, PARTITION).withColumn(
        "missing_offsets", missing_offsets
    )
