"""Approximate metrics from mergeable sketches and samples, for when exact aggregation is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions import times
from plaudit.functions.text import terms
from plaudit.operators.scaling import join_group_aggregates, top_n_per_group
from plaudit.operators.terms import explode_distinct_terms

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# Pre-aggregate sketches into this many buckets so that no single task merges the sketches of every partition.
_MERGE_BUCKETS = 1024


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def estimate_distinct_per_day(comments_df: DataFrame) -> DataFrame:
    """Estimate the distinct videos, texts and terms per UTC day and overall (period ``all``).

    The input is scanned once. The overall row is computed by merging the daily HyperLogLog sketches.
    """
    timestamped_df = comments_df.where(F.col("created_at").isNotNull())
    exploded_df = timestamped_df.select(
        times.utc_date("created_at").alias("day"),
        _hash_text(F.col("video_id")).alias("video"),
        _hash_text(F.col("comment")).alias("text"),
        terms(F.col("comment")).alias("terms"),
    ).select("*", F.posexplode_outer("terms").alias("position", "term"))
    is_first_row = F.zeroifnull("position") == 0
    sketch_inputs = {
        "distinct_videos": F.when(is_first_row, F.col("video")),
        "distinct_texts": F.when(is_first_row, F.col("text")),
        "distinct_terms": _hash_text(F.col("term")),
    }
    partial_sketches_df = exploded_df.groupBy("day", _merge_bucket()).agg(
        F.count_if(is_first_row).alias("comments"),
        *(
            F.hll_sketch_agg(value, _HLL_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    merge_aggs = [F.zeroifnull(F.sum("comments")).alias("comments")]
    merge_aggs += [F.hll_union_agg(name).alias(name) for name in sketch_inputs]
    daily_df = partial_sketches_df.groupBy("day").agg(*merge_aggs)
    overall_df = daily_df.agg(*merge_aggs)
    return daily_df.unionByName(overall_df, allowMissingColumns=True).select(
        F.coalesce(F.col("day").cast("string"), F.lit("all")).alias("period"),
        "comments",
        *(
            F.zeroifnull(F.hll_sketch_estimate(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def _hash_text(text: Column) -> Column:
    """Hash non-null text so that empty strings, which the sketch would otherwise skip, are counted."""
    return F.when(text.isNotNull(), F.xxhash64(text))


def estimate_frequent_terms(scored_df: DataFrame, support: float = 0.002) -> DataFrame:
    """Estimate which terms make up at least ``support`` of each prediction's (comment, term) pairs.

    A fixed-size frequent-items sketch avoids counting the whole vocabulary. Its error stays
    below ``support / 4``, so a threshold of ``0.75 * support`` returns every term at or
    above ``support`` and none below ``support / 2``.
    """
    max_candidates = math.ceil(2 / support)
    max_items_tracked = math.ceil(12 / support)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("term"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    return (
        explode_distinct_terms(scored_df)
        .groupBy("prediction", _merge_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("pairs"))
        .groupBy("prediction")
        .agg(merged_sketch.alias("sketch"), F.sum("pairs").alias("pairs"))
        .select(
            "prediction",
            "pairs",
            F.inline(top_terms).alias("term", "estimated_comments"),
        )
        .where(F.col("estimated_comments") >= F.col("pairs") * (0.75 * support))
        .drop("pairs")
    )


def estimate_delay_percentiles(parsed_df: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the delay, in seconds, from a comment's arrival to its append to the topic."""
    delay = F.unix_seconds("appended_at") - F.unix_seconds("created_at")
    delays_df = parsed_df.select(
        times.utc_date("appended_at").alias("append_day"), delay.alias("delay")
    )
    daily_df = delays_df.groupBy("append_day").agg(
        F.count("delay").alias("records"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("delay").alias("max_delay"),
    )
    quantiles = (
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(["p50_delay", "p95_delay", "p99_delay"])
    )
    return daily_df.where(F.col("records") > 0).select(
        "append_day", "records", *quantiles, "max_delay"
    )


def sample_per_video(comments_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` comments per video, with the video's total in ``comments``.

    The sample consists of the rows with the lowest ``result_id`` hashes. Rows whose hash is far too
    high to qualify are filtered out before the shuffle. This leaves about ``2 * size + 200``
    rows per video; by a Chernoff bound, the probability of leaving too few is below ``exp(-100)``.
    """
    counts_df = comments_df.groupBy("video_id").agg(F.count("*").alias("comments"))
    uniform_hash = F.xxhash64("result_id", F.lit(seed)) / 2.0**64 + 0.5
    with_counts_df = join_group_aggregates(
        comments_df, counts_df, ["video_id"], F.col("comments")
    )
    candidates_df = with_counts_df.where(
        uniform_hash * F.col("comments") <= 2 * size + 200
    )
    return top_n_per_group(
        candidates_df, ["video_id"], [uniform_hash, "result_id"], size, "_drawn"
    ).drop("_drawn")
