"""Plans that search the stored comments and summarise their terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.times import iso_seconds
from plaudit.operators import estimates, shares, terms
from plaudit.operators.scaling import get_time_bounds
from plaudit.plans import inputs
from plaudit.sources.archive import read_table, read_text_table


def search_comments(
    spark: SparkSession, archive: str, text: str = "Capolavoro città NOIOSO"
) -> DataFrame:
    """Return the stored comments that contain any term in the search text."""
    matches = terms.match_any(read_table(spark, archive, "scored_comments"), text)
    return matches.select(
        "result_id",
        "video_id",
        "created_at",
        "comment",
        "prediction",
        "matched_terms",
        "occurrences",
    )


def search_phrase(
    spark: SparkSession, archive: str, phrase: str = "non mi piace"
) -> DataFrame:
    """Return the stored comments that contain an exact phrase, with their predictions."""
    matches = terms.match_phrase(read_table(spark, archive, "scored_comments"), phrase)
    return matches.select(
        "result_id", "video_id", "comment", "prediction", "occurrences", "first_pos"
    )


def search_live_results(spark: SparkSession, archive: str) -> DataFrame:
    """Run every saved search (terms or phrase, plus a time range) against the scoring stream's result store."""
    matches = inputs.build_streamed_store(spark, archive).search(
        read_table(spark, archive, "search_requests")
    )
    return matches.withColumn("created_at", iso_seconds("created_at")).select(
        "search_id",
        "partition_no",
        "record_offset",
        "video_id",
        "created_at",
        "comment",
        "prediction",
        "occurrences",
    )


def top_terms(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 100 terms by document frequency, with their sentiment, for the word cloud."""
    return terms.get_top_terms(inputs.read_comment_texts(spark, archive))


def top_terms_per_video(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most frequent terms in each video's positive and negative comments."""
    comments = shares.filter_has_video(inputs.read_comment_texts(spark, archive))
    return terms.get_top_terms_per_video(
        comments, read_table(spark, archive, "lexicon")
    )


def polarising_terms(spark: SparkSession, archive: str) -> DataFrame:
    """Return the terms that best separate positive from negative comments."""
    return terms.get_top_polarising_terms(inputs.read_comment_texts(spark, archive))


def trending_terms(spark: SparkSession, archive: str) -> DataFrame:
    """Return the terms with the highest lift in the 15 minutes up to the latest comment."""
    _, latest_time = get_time_bounds(
        read_table(spark, archive, "scored_comments"), "created_at"
    )
    return terms.get_top_terms_by_lift(
        inputs.read_comment_texts(spark, archive), shares.is_recent(latest_time)
    )


def approx_distinct_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct counts of videos, texts and terms per day and overall."""
    return estimates.estimate_distinct_per_day(
        read_text_table(spark, archive, "scored_comments")
    )


def approx_frequent_terms(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the frequent terms in positive and negative comments using a bounded-size sketch."""
    return estimates.estimate_frequent_terms(inputs.read_comment_texts(spark, archive))
