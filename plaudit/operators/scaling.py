"""Skew-aware helpers that keep work evenly distributed when one key holds much of the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from plaudit.session import materialize

# Session config key and default for the broadcast threshold, in estimated in-memory bytes.
BROADCAST_LIMIT = "spark.plaudit.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A group is hot if it holds at least 1 / HOT_GROUPS of all rows, so this also caps the number of hot groups.
HOT_GROUPS = 100_000

# Keys with at most this many rows are never split across salts.
ROWS_PER_SALT = 100_000


def repartition_if_small(rows: DataFrame, mix: bool = False) -> DataFrame:
    """Repartition a small input so text processing uses every core. A large input is never shuffled.

    Spark splits files by byte range, but a split with no Parquet row group is empty. So when there
    are about as many splits as cores, their rows are counted, which reads only the footers. With
    ``mix``, a small input is always repartitioned so that any subset of it is evenly distributed too.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_partitions > 2 * num_cores:
        return rows
    if num_partitions > num_cores / 2 and not mix:
        partition_sizes = [
            size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
        ]
        if max(partition_sizes, default=0) <= 1.5 * sum(partition_sizes) / num_cores:
            return rows
    return rows.repartition(num_cores)


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often later steps reference it.

    Catalyst inlines an ordinary column's expression into every filter that references it, which
    would parse the same JSON several times. It does not inline through a generator.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Return a conservative (high) estimate of one value's size in a hash relation, in bytes."""
    base_size = F.lit(16).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return base_size + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            base_size,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                base_size,
                lambda acc, item: acc + _estimate_size_bytes(item, kind.elementType),
            ),
            base_size,
        )
    return base_size


def _fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate that checks whether a table's estimated hash relation fits the broadcast threshold."""
    row_size = sum(
        (
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in rows.schema
        ),
        F.lit(32),
    )
    threshold = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )
    return F.zeroifnull(F.sum(row_size)) <= threshold


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Estimate a stored table's size and hint a broadcast join if it fits, or a sort-merge join otherwise.

    Spark's own choice is based on file size, which is misleading for keys that compress well.
    The estimate scans ``lookup``, so use :func:`materialize_lookup` if it is expensive to compute.
    """
    (can_broadcast,) = lookup.agg(_fits_broadcast(lookup)).first()
    return F.broadcast(lookup) if can_broadcast else lookup.hint("merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and apply the join hint chosen by :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(rows))


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    group_size: Column,
    stored: bool = False,
) -> DataFrame:
    """Join ``aggregates``, which has one row per group, onto each group's rows. Null keys never match.

    A window or a plain join would send all of a popular video's rows to one task. Small aggregates
    are broadcast, so ``rows`` is not shuffled. Otherwise only the hot groups' aggregates are
    broadcast, and the remaining rows, whose groups are all small, are shuffled.
    ``group_size`` is an expression over ``aggregates`` that gives a group's row count.
    The aggregates are materialized once; set ``stored`` if the caller has already done so.
    """
    keys = list(keys)
    aggregates = aggregates if stored else materialize(aggregates)
    can_broadcast, total_rows = aggregates.agg(
        _fits_broadcast(aggregates), F.sum(group_size)
    ).first()
    if can_broadcast:
        return rows.join(F.broadcast(aggregates), keys)
    is_hot = group_size >= total_rows / HOT_GROUPS
    hot_aggregates = broadcast_if_small(aggregates.where(is_hot))
    non_hot_rows = rows.join(hot_aggregates.select(keys), keys, "left_anti").join(
        aggregates.where(~is_hot).hint("merge"), keys
    )
    return rows.join(hot_aggregates, keys).unionByName(non_hot_rows)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with a stored ``lookup``, which may have several rows per key.

    A small lookup is broadcast. Otherwise each hot key, including null, is salted in proportion to its
    row count, only those keys' lookup rows are replicated, and only their hashes are broadcast.
    The rows are materialized first so that a retried task assigns the same salts.
    """
    keys = list(keys)
    (can_broadcast,) = lookup.agg(_fits_broadcast(lookup)).first()
    if can_broadcast:
        return rows.join(F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dict(rows.dtypes)[name]) for name in keys)
    )
    rows_with_id = materialize(
        rows.withColumn("_salt", F.monotonically_increasing_id())
    )
    rows_per_salt = max(ROWS_PER_SALT, rows_with_id.count() / HOT_GROUPS)
    salt_counts = rows_with_id.groupBy(key_hash.alias("_key")).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(materialize(salt_counts.where(F.col("_salts") > 1)))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == F.col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    salted_rows = add_salt(rows_with_id, F.pmod(F.xxhash64("_salt"), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_small_group_size: int,
    tasks_per_split: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the small groups' rows, repartitioned by key, and the large groups' rows, unshuffled.

    A group, including the null group, is small if it has at most ``max_small_group_size`` rows or is not hot.
    Only the large groups' key hashes are broadcast, so never more than :data:`HOT_GROUPS`. ``rows`` is
    read once to compute group sizes and once for each result, so it must be cheap to re-read.
    """
    key_hash = F.xxhash64(*keys)
    groups = rows.select(
        key_hash.alias("_key"), F.spark_partition_id().alias("_split")
    ).groupBy("_key")
    group_sizes = materialize(
        groups.agg(F.count("*").alias("_rows"), F.max("_split").alias("_split"))
    )
    total_rows, max_partition_id = group_sizes.agg(
        F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.max("_split"))
    ).first()
    large_keys = F.broadcast(
        group_sizes.where(
            F.col("_rows") > max(max_small_group_size, total_rows // HOT_GROUPS)
        ).select("_key")
    )
    small_group_rows = rows.join(large_keys, key_hash == F.col("_key"), "left_anti")
    large_group_rows = rows.join(large_keys, key_hash == F.col("_key"), "left_semi")
    return (
        small_group_rows.repartition(tasks_per_split * (max_partition_id + 1), *keys),
        large_group_rows,
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so few rows of a hot group are shuffled.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= count)


def top_n_overall(
    rows: DataFrame, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Only those rows reach the unpartitioned window."""
    return (
        rows.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_cumulative_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None = None,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums and maxima over each group's preceding rows without sorting the group in one task.

    Each group is split into blocks that are scanned in parallel, and only one summary row per
    block goes through the group-wide window. The first row of a group gets sums of 0 and null
    maxima. Keys must not be null, and ``order_by`` must have no ties within a group.

    By default the blocks are balanced range partitions, materialized so that their boundaries cannot
    change when a task is retried. Pass ``block``, which must be non-decreasing along ``order_by``,
    if there is a cheaper way to form blocks of bounded size.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    block_keys = [*keys, "_block"]
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    if block is None:
        rows_with_block = materialize(
            rows.repartitionByRange(*keys, *order_by).withColumn(
                "_block", F.spark_partition_id()
            )
        )
    else:
        rows_with_block = rows.withColumn("_block", block)
    block_summaries = rows_with_block.groupBy(*block_keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    prefix_aggregates = block_summaries.select(
        *block_keys,
        *(F.sum(name).over(preceding_blocks).alias(f"_{name}") for name in sums),
        *(F.max(name).over(preceding_blocks).alias(f"_{name}") for name in maxima),
    )
    local_aggregates = rows_with_block.withColumns(
        {name: value.over(preceding_rows) for name, value in aggregates.items()}
    )
    return local_aggregates.join(prefix_aggregates, block_keys).select(
        *rows.columns,
        *((F.zeroifnull(name) + F.zeroifnull(f"_{name}")).alias(name) for name in sums),
        *(F.greatest(name, f"_{name}").alias(name) for name in maxima),
    )


class TimeRange(NamedTuple):
    """An inclusive time range in epoch microseconds. It is empty if ``first`` exceeds ``last``."""

    first: int = 1
    last: int = 0

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> TimeRange:
        """Build a range from the minimum and maximum of a timestamp column."""
        first, last = rows.agg(
            F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
        ).first()
        return cls() if first is None else cls(first, last)

    @classmethod
    def between(cls, since: datetime | None, until: datetime | None) -> TimeRange:
        """Build a range from two timezone-aware datetimes. ``None`` leaves that end unbounded."""
        epoch = datetime.fromtimestamp(0, UTC)
        microsecond = timedelta(microseconds=1)
        return cls(
            (since - epoch) // microsecond if since else -(2**62),
            (until - epoch) // microsecond if until else 2**62,
        )

    def widened(self, seconds: int) -> TimeRange:
        """Return the range extended by ``seconds`` at both ends. An empty range stays empty."""
        margin = seconds * 1_000_000 if self.first <= self.last else 0
        return TimeRange(self.first - margin, self.last + margin)

    def overlaps(self, other: TimeRange) -> bool:
        """Return whether the two ranges intersect."""
        return max(self.first, other.first) <= min(self.last, other.last)

    def holds(self, column: str) -> Column:
        """Return a pushdown-friendly predicate that checks whether a timestamp column is within the range."""
        return F.col(column).between(
            *(F.timestamp_micros(F.lit(bound)) for bound in self)
        )


def get_time_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a timestamp column's minimum and maximum, or nulls, as literals that allow predicate pushdown."""
    first, last = TimeRange.of(rows, column)
    earliest, latest = (
        F.timestamp_micros(F.lit(bound if first <= last else None).cast("long"))
        for bound in (first, last)
    )
    return earliest, latest
