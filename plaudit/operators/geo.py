"""Geolocate IPv4 addresses against a table that may contain nested, overlapping or duplicate ranges.

A range join on ``between`` would compare every row with every range. Instead, each range is split
into at most 62 aligned (CIDR) blocks that cover it exactly, and every address belongs to just 33
blocks. Finding the ranges that contain an address then becomes an equi-join on block id. Ranges are
aggregated per block first, so overlapping ranges are never joined to each other.

Block ids use binary heap indexing: 1 is the whole address space, ``2n`` and
``2n + 1`` are the two halves of ``n``, and ``2**32 + a`` is the single address ``a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions import ratios
from plaudit.functions.addresses import ADDRESS_BITS, MAX_ADDRESS, ipv4_number
from plaudit.operators.scaling import broadcast_if_small
from plaudit.session import materialize

LOCATION_COLUMNS = ("country_code", "city", "latitude", "longitude")

_FIRST_LEAF_ID = 2**ADDRESS_BITS

# Lookups equi-join on pages of 2**14 addresses, then filter to the one matching range within the page.
_PAGE_BITS = 14


def _block_levels() -> Column:
    return F.sequence(F.lit(0), F.lit(ADDRESS_BITS))


def _get_ancestor_block(block: Column, levels: Column) -> Column:
    return F.call_function("shiftright", block, levels)


def _explode_containing_blocks(df: DataFrame, address_col: str) -> DataFrame:
    """Return one row for each ``block`` that contains the address."""
    levels_df = df.withColumn("level", F.explode(_block_levels()))
    return levels_df.withColumn(
        "block",
        _get_ancestor_block(F.col(address_col) + _FIRST_LEAF_ID, F.col("level")),
    ).drop("level")


def _split_range_into_blocks(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Split ``first`` to ``last`` into the minimal set of blocks, with one row per ``block`` and its ``level``.

    At each level, the blocks inside the range are contiguous. The parent level covers all of them
    except a boundary block whose sibling lies outside the range.
    """
    low = _get_ancestor_block(first + (_FIRST_LEAF_ID - 1), F.col("level")) + 1
    high = _get_ancestor_block(last + (_FIRST_LEAF_ID + 1), F.col("level")) - 1
    boundary_blocks = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    levels_df = df.withColumn("level", F.explode(_block_levels())).where(low <= high)
    return levels_df.withColumn("block", F.explode(boundary_blocks)).where(
        F.col("block").isNotNull()
    )


def split_into_disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Split the input into disjoint ranges that do not cross a ``page`` boundary.

    Each output range spans ``first`` to ``last`` and takes the location of the narrowest input range
    that contains it. Ties are broken by the lowest ``range_id``.
    """
    width = F.col("ip_to").cast("decimal(20,0)") - F.col("ip_from")
    clamped_df = ranges.where(F.col("ip_from") <= F.col("ip_to")).select(
        F.greatest("ip_from", F.lit(0)).alias("first"),
        F.least("ip_to", F.lit(MAX_ADDRESS)).alias("last"),
        F.struct(width.alias("width"), "range_id", *LOCATION_COLUMNS).alias("choice"),
    )
    clamped_df = clamped_df.where(F.col("first") <= F.col("last"))
    blocks_df = _split_range_into_blocks(clamped_df, F.col("first"), F.col("last"))
    narrowest_df = blocks_df.groupBy("block").agg(F.min("choice").alias("choice"))

    page_size = 2**_PAGE_BITS
    start, end = (
        F.call_function("shiftleft", F.col("block") + offset, F.col("level"))
        - _FIRST_LEAF_ID
        for offset in (0, 1)
    )
    page_aligned_df = (
        blocks_df.where(start % page_size == 0).select("block", "level").distinct()
    )
    page_starts_df = page_aligned_df.select(
        F.explode(F.sequence(start, end - 1, F.lit(page_size))).alias("first")
    )
    range_bounds_df = clamped_df.select(
        F.explode(F.array("first", F.col("last") + 1)).alias("first")
    )
    split_points_df = page_starts_df.union(range_bounds_df).where(
        F.col("first") <= MAX_ADDRESS
    )

    # The root block contains every address, so this row keeps split points that start a gap from being dropped by the join.
    root_df = ranges.sparkSession.range(1, 2, numPartitions=1).toDF("block")
    candidates_df = _explode_containing_blocks(split_points_df, "first").join(
        narrowest_df.unionByName(root_df, allowMissingColumns=True), "block"
    )
    best_matches_df = candidates_df.groupBy("first").agg(
        F.min("choice").alias("choice")
    )
    next_split_point = F.lead("first").over(Window.partitionBy("page").orderBy("first"))
    return (
        best_matches_df.withColumn("page", F.shiftright("first", _PAGE_BITS))
        .withColumn(
            "last", F.coalesce(next_split_point, (F.col("page") + 1) * page_size) - 1
        )
        .where(F.col("choice").isNotNull())
        .select(
            "page", "first", "last", *(f"choice.{name}" for name in LOCATION_COLUMNS)
        )
    )


class IpLocator:
    """An IP range lookup table, materialized once for reuse and broadcast if it is small."""

    def __init__(self, ranges: DataFrame) -> None:
        internal_names = {"page": "_page", "first": "_first", "last": "_last"}
        disjoint_ranges_df = materialize(
            split_into_disjoint_ranges(ranges).withColumnsRenamed(internal_names)
        )
        self._stretches = broadcast_if_small(disjoint_ranges_df)

    def locate(self, df: DataFrame, address: Column) -> DataFrame:
        """Add location columns for a numeric address, null if unmatched. Rows are never dropped or duplicated."""
        ip = F.col("_address")
        join_condition = (F.shiftright(ip, _PAGE_BITS) == F.col("_page")) & ip.between(
            F.col("_first"), F.col("_last")
        )
        located_df = df.withColumn("_address", address).join(
            self._stretches, join_condition, "left"
        )
        return located_df.select(*df.columns, *LOCATION_COLUMNS)


def country_or_unknown() -> Column:
    """Return ``country_code``, or ``unknown`` for unmatched addresses and ranges without a country."""
    return F.coalesce("country_code", F.lit("unknown")).alias("country_code")


def aggregate_traffic_by_country(
    log_lines_df: DataFrame, locator: IpLocator
) -> DataFrame:
    """Count log lines and distinct client addresses per country. Each address is looked up once."""
    client_ip = ipv4_number(F.substring_index("line_text", " ", 1))
    clients_df = log_lines_df.groupBy(client_ip.alias("address")).agg(
        F.count("*").alias("lines")
    )
    countries_df = (
        locator.locate(clients_df, F.col("address"))
        .groupBy(country_or_unknown())
        .agg(F.sum("lines").alias("line_count"), F.count("address").alias("addresses"))
    )
    return countries_df.withColumn(
        "traffic_percentage",
        ratios.percentage("line_count", log_lines_df.agg(F.count("*")).scalar()),
    )


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Return each range's validation status, the number of ranges overlapping it, and the lowest of their ids.

    Another range overlaps this one in exactly one of three ways: it starts within this range's
    *tail* (everything after the first address), this range starts within its tail, or both start
    at the same address. Each case is counted from per-block aggregates.
    """
    start, end = F.col("ip_from"), F.col("ip_to")
    is_valid = (start >= 0) & (start <= end) & (end <= MAX_ADDRESS)
    valid_df = ranges.where(is_valid).select("range_id", "ip_from", "ip_to")

    def aggregate_by_key(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count("*").alias("others"), F.min("range_id").alias("lowest")
        )

    # Starts are keyed by block id and tails by negated block id, so flipping the sign joins each to the other.
    starts_df = _explode_containing_blocks(valid_df, "ip_from").select(
        "range_id", "block"
    )
    tails_df = _split_range_into_blocks(valid_df, start + 1, end).select(
        "range_id", (-F.col("block")).alias("block")
    )
    keyed_df = starts_df.union(tails_df)
    block_totals_df = broadcast_if_small(
        materialize(aggregate_by_key(keyed_df, "block"))
    )
    tail_overlaps_df = keyed_df.withColumn("block", -F.col("block")).join(
        block_totals_df, "block"
    )

    # Among ranges with the same start, each range except the lowest id counts all the others,
    # and also emits one overlap row on behalf of the range with the lowest id.
    shared_starts_df = broadcast_if_small(
        materialize(aggregate_by_key(valid_df, "ip_from").where(F.col("others") > 1))
    )
    non_lowest_df = valid_df.join(shared_starts_df, "ip_from").where(
        F.col("range_id") != F.col("lowest")
    )
    start_overlaps_df = non_lowest_df.select(
        "range_id", F.col("others") - 1, "lowest"
    ).union(non_lowest_df.select("lowest", F.lit(1), "range_id"))

    overlaps_df = (
        tail_overlaps_df.select("range_id", "others", "lowest")
        .union(start_overlaps_df)
        .groupBy("range_id")
        .agg(
            F.sum("others").alias("overlap_count"),
            F.min("lowest").alias("first_overlap_id"),
        )
    )
    status = (
        F.when(F.col("overlap_count") > 0, "overlapping")
        .when(is_valid, "ok")
        .otherwise("invalid")
    )
    return ranges.join(overlaps_df, "range_id", "left").select(
        "range_id",
        status.alias("status"),
        F.zeroifnull("overlap_count").alias("overlap_count"),
        "first_overlap_id",
    )
