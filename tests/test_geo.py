"""Compare IP lookups and range validation with brute-force results on random, heavily overlapping ranges."""

from random import Random

import pytest
from pyspark.sql import functions as F

from plaudit.functions.addresses import MAX_ADDRESS
from plaudit.operators.geo import IpLocator, validate_ranges
from tests.comparing import assert_rows
from tests.rows import make_df


def random_ranges(seed):
    rng = Random(seed)
    bounds = [
        (0, 0),
        (MAX_ADDRESS, MAX_ADDRESS),
        (9, 3),
        (None, 5),
        (-3, 2),
        (MAX_ADDRESS - 1, 2**40),
    ]
    for _ in range(120):
        start = rng.choice([0, 2**14, 2**20, 2**31]) + rng.randint(
            0, rng.choice([20, 100_000])
        )
        bounds.append((start, start + rng.randint(0, rng.choice([0, 3, 300, 200_000]))))
    bounds += rng.sample(bounds, 30) + [(0, MAX_ADDRESS)] * (seed % 2)
    rng.shuffle(bounds)
    return [
        (range_id, start, end, f"X{range_id}")
        for range_id, (start, end) in enumerate(bounds)
    ]


@pytest.mark.parametrize(("seed", "broadcast_limit"), [(0, 0), (1, 2**26), (2, 2**26)])
def test_lookup_matches_narrowest_range(spark, broadcast_up_to, seed, broadcast_limit):
    broadcast_up_to(broadcast_limit)
    ranges = random_ranges(seed)
    bounded_ranges = [ip_range for ip_range in ranges if ip_range[1] is not None]
    boundaries = {
        boundary + delta
        for ip_range in bounded_ranges
        for boundary in (*ip_range[1:3], ip_range[2] >> 14 << 14)
        for delta in (-1, 0, 1)
    }
    addresses = [boundary for boundary in boundaries if 0 <= boundary <= MAX_ADDRESS]

    def get_expected_country(address):
        matches = [
            (end - start, range_id, code)
            for range_id, start, end, code in bounded_ranges
            if start <= address <= end
        ]
        return min(matches)[2] if matches else None

    locator = IpLocator(make_df(spark, ranges, "ip_ranges"))
    located_df = locator.locate(
        make_df(spark, zip([*addresses, None]), "address bigint"), F.col("address")
    )
    expected = [(address, get_expected_country(address)) for address in addresses]
    assert_rows(located_df.select("address", "country_code"), [*expected, (None, None)])


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_overlap_counts_match_brute_force(spark, seed):
    ranges = random_ranges(seed)
    bounded_ranges = [ip_range for ip_range in ranges if ip_range[1] is not None]
    valid_ranges = {
        range_id: (start, end)
        for range_id, start, end, _ in bounded_ranges
        if 0 <= start <= end <= MAX_ADDRESS
    }
    expected = [
        (range_id, "invalid", 0, None)
        for range_id, *_ in ranges
        if range_id not in valid_ranges
    ]
    for range_id, (start, end) in valid_ranges.items():
        overlap_ids = [
            other_id
            for other_id, (low, high) in valid_ranges.items()
            if other_id != range_id and low <= end and start <= high
        ]
        expected.append(
            (
                range_id,
                "overlapping" if overlap_ids else "ok",
                len(overlap_ids),
                min(overlap_ids, default=None),
            )
        )
    assert_rows(validate_ranges(make_df(spark, ranges, "ip_ranges")), expected)


def test_duplicate_ranges_are_not_compared_pairwise(spark):
    duplicates_df = spark.range(50_000).selectExpr(
        "id AS range_id", "5L AS ip_from", "900L AS ip_to"
    )
    summary_df = (
        validate_ranges(duplicates_df)
        .groupBy("overlap_count", "first_overlap_id")
        .count()
    )
    assert_rows(summary_df, [(49_999, 0, 49_999), (49_999, 1, 1)])
