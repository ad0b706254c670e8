"""Token-level feature attribution for the hashed model."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.times import utc_date
from plaudit.model import features
from plaudit.model.classifier import SentimentModel
from plaudit.operators.scaling import top_n_per_group, with_column_computed_once


def _with_margin_contribution(
    hashed_tokens_df: DataFrame, model: SentimentModel
) -> DataFrame:
    """Add ``effect``, the margin contribution per occurrence. The broadcast model has at most 65,537 rows."""
    weights_df = model.to_table(hashed_tokens_df.sparkSession)
    effects_df = weights_df.select(
        F.col("bucket").cast("int"), (F.col("idf") * F.col("weight")).alias("effect")
    )
    return hashed_tokens_df.join(F.broadcast(effects_df), "bucket", "left").fillna(
        {"effect": 0.0}
    )


def _token_counts(comments_df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one row per comment and distinct non-stop-word ``token``, numbered from 0, with its ``occurrences``.

    Tokens are sorted and space-terminated, so duplicates form a run whose length gives their count.
    A comment without tokens produces one row with 0 occurrences.
    """
    sorted_tokens = F.sort_array(features.feature_tokens("comment", stop_words))
    concatenated_df = with_column_computed_once(
        comments_df, "_spaced", F.array_join(F.array_append(sorted_tokens, ""), " ")
    )
    runs = F.posexplode_outer(
        F.regexp_extract_all("_spaced", F.lit(r"([^ ]*+ )\1*+"), 0)
    ).alias("number", "_run")
    token = F.substring_index("_run", " ", 1)
    output_columns = {
        "token": token,
        "occurrences": F.octet_length("_run") / (F.octet_length(token) + 1),
    }
    return (
        concatenated_df.select("*", runs)
        .fillna({"number": 0, "_run": ""})
        .withColumns(output_columns)
    )


def top_tokens_per_comment(
    comments_df: DataFrame, model: SentimentModel, key: str = "result_id"
) -> DataFrame:
    """Return each comment's margin and the tokens with the largest positive and negative contributions.

    ``key`` uniquely identifies a comment. Repeated tokens are counted within the row, and map-side
    aggregation reduces the token rows to one row per comment before the shuffle.
    """
    token_counts_df = _token_counts(comments_df, model.stop_words).select(
        key, "number", "token", "occurrences"
    )
    contribution = F.col("occurrences") * F.col("effect")
    top_tokens_df = (
        _with_margin_contribution(features.with_bucket(token_counts_df), model)
        .where((contribution != 0) | (F.col("number") == 0))
        .groupBy(key)
        .agg(
            (F.sum(contribution) + model.intercept).alias("margin"),
            F.min(
                F.when(
                    contribution > 0, F.struct((-contribution).alias("push"), "token")
                )
            ).alias("up"),
            F.min(
                F.when(contribution < 0, F.struct(contribution.alias("push"), "token"))
            ).alias("down"),
        )
    )
    return top_tokens_df.select(
        key,
        "margin",
        F.col("up.token").alias("positive_token"),
        (-F.col("up.push")).alias("positive_effect"),
        F.col("down.token").alias("negative_token"),
        F.col("down.push").alias("negative_effect"),
    )


def most_influential_tokens(
    comments_df: DataFrame, model: SentimentModel, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` positive and ``top_n`` negative tokens by total margin contribution."""
    total_effect = F.col("total_effect")
    tokens_df = (
        _with_margin_contribution(
            features.build_vocabulary(comments_df, model.stop_words), model
        )
        .withColumn("total_effect", F.col("occurrences") * F.col("effect"))
        .where(total_effect != 0)
        .withColumn(
            "direction", F.when(total_effect > 0, "positive").otherwise("negative")
        )
    )
    top_tokens_df = top_n_per_group(
        tokens_df,
        ["direction"],
        [F.abs(total_effect).desc(), "token"],
        top_n,
        "token_rank",
    )
    return top_tokens_df.select(
        "direction",
        "token_rank",
        "token",
        "bucket",
        "occurrences",
        "effect",
        "total_effect",
    )


def daily_coverage(comments_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Count out-of-vocabulary token occurrences per day, as a signal for retraining.

    ``blind_comments`` counts comments with no known token, whose prediction depends only on the intercept.
    """
    is_known = np.zeros(features.BUCKETS)
    is_known[model.buckets] = model.idf != 0
    term_counts_df = features.with_term_counts(
        comments_df.where(F.col("created_at").isNotNull()), model.stop_words
    )
    daily_df = (
        features.with_weighted_sum(term_counts_df, "term_counts", is_known, "known")
        .select(
            "created_at",
            F.col("known").cast("long"),
            features.vector_sum("term_counts").cast("long").alias("all"),
        )
        .groupBy(utc_date("created_at").alias("comment_day"))
        .agg(
            F.count("*").alias("comments"),
            F.sum("all").alias("tokens"),
            F.sum(F.col("all") - F.col("known")).alias("unknown_tokens"),
            F.count_if(F.col("known") == 0).alias("blind_comments"),
        )
    )
    unknown_rate = F.try_divide("unknown_tokens", "tokens").alias("unknown_rate")
    return daily_df.select(
        "comment_day",
        "comments",
        "tokens",
        "unknown_tokens",
        unknown_rate,
        "blind_comments",
    )
