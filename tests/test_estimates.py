"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from plaudit.operators import estimates
from plaudit.plans import scoring_sql, search_sql, topics_sql
from plaudit.plans.catalogue import PLANS
from tests.comparing import records, rows, run_sql


@pytest.fixture(params=["archive", "awkward_archive"])
def tables(request):
    return request.getfixturevalue(request.param)


def pair_with_exact(estimated, exact, key_col):
    estimated_by_key, exact_by_key = (
        {row[key_col]: row for row in records(table)} for table in (estimated, exact)
    )
    assert estimated_by_key.keys() == exact_by_key.keys()
    return [(estimated_by_key[key], exact_by_key[key]) for key in exact_by_key]


def test_distinct_counts(spark, tables):
    result = PLANS["approx_distinct_daily"](spark, tables)
    for estimate, exact in pair_with_exact(
        result, run_sql(tables, search_sql.DISTINCT_DAILY), "period"
    ):
        assert estimate["comments"] == exact["comments"]
        for column in ("distinct_videos", "distinct_texts", "distinct_terms"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05)


def test_frequent_terms(spark, tables):
    result = PLANS["approx_frequent_terms"](spark, tables)
    estimated_counts = {
        (prediction, term): count for prediction, term, count in rows(result)
    }
    for prediction, term, count, total in rows(
        run_sql(tables, search_sql.TERMS_PER_PREDICTION)
    ):
        estimate = estimated_counts.pop((prediction, term), None)
        if estimate is None:
            assert count < 0.002 * total
        else:
            assert count >= 0.001 * total and abs(estimate - count) <= 0.001 * total
    assert not estimated_counts


def test_frequent_terms_when_vocabulary_exceeds_sketch_size(spark):
    bucket = F.col("id") % 10_000
    text = (
        F.when(bucket < 20, "comune")
        .when(bucket < 29, "raro")
        .otherwise(F.col("id").cast("string"))
    )
    comments = spark.range(400_000).select(
        F.lit(1.0).alias("prediction"), text.alias("comment")
    )
    ((_, term, estimate),) = rows(estimates.estimate_frequent_terms(comments))
    assert term == "comune" and abs(estimate - 800) <= 400


def test_delay_percentiles(spark, tables):
    result = PLANS["approx_topic_delay_percentiles"](spark, tables)
    for estimate, exact in pair_with_exact(
        result, run_sql(tables, topics_sql.SORTED_TOPIC_DELAYS), "append_day"
    ):
        delays = exact["delays"]
        assert (estimate["records"], estimate["max_delay"]) == (len(delays), delays[-1])
        for percentile in (50, 95, 99):
            delay = estimate[f"p{percentile}_delay"]
            tolerance = 0.005 * len(delays) + 1
            assert delay in delays
            first_rank = bisect_left(delays, delay) + 1
            last_rank = bisect_right(delays, delay)
            assert (
                first_rank - tolerance
                <= percentile * len(delays) / 100
                <= last_rank + tolerance
            )


def test_sampled_shares(spark, tables):
    result = PLANS["sampled_video_shares"](spark, tables)
    for estimate, exact in pair_with_exact(
        result, run_sql(tables, scoring_sql.RESCORED_VIDEO_SHARES), "video_id"
    ):
        assert (estimate["comments"], estimate["sampled_comments"]) == (
            exact["comments"],
            min(exact["comments"], 400),
        )
        tolerance = 12.5 if exact["comments"] > 400 else 1e-9
        assert estimate["estimated_percentuale_positivi"] == pytest.approx(
            exact["percentuale_positivi"], abs=tolerance
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    comments = spark.range(100_000).select(
        F.col("id").alias("result_id"), F.lit("hot").alias("video_id")
    )
    sample = rows(estimates.sample_per_video(comments, 400).select("result_id"))
    assert sample == rows(
        estimates.sample_per_video(comments.repartition(3), 400).select("result_id")
    )
    assert len(set(sample)) == 400
    assert all(
        70 <= sum(result_id // 25_000 == quartile for (result_id,) in sample) <= 130
        for quartile in range(4)
    )
