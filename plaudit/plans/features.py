"""Query plans for each stage of the classifier's feature extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.model import features
from plaudit.plans import inputs


def tokenize_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per token of each stored comment, flagging the tokens kept after stop word removal."""
    tokens_df = features.explode_tokens(
        inputs.read_comment_texts(spark, archive), inputs.stop_words(spark, archive)
    )
    return tokens_df.select("result_id", "token_pos", "token", "kept")


def hashed_term_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Return each stored comment's term counts per hash bucket."""
    buckets_df = features.explode_buckets(
        inputs.read_comment_texts(spark, archive), inputs.stop_words(spark, archive)
    )
    return buckets_df.select("result_id", "bucket", "term_count")


def fit_idf_weights(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each hash bucket's document frequency and IDF over the training set."""
    return features.build_idf_table(
        inputs.training_rows(spark, archive), inputs.stop_words(spark, archive)
    )


def tfidf_features(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stored comments' non-zero TF-IDF features, using IDF weights fitted on the training set."""
    return features.with_tfidf(
        hashed_term_counts(spark, archive), fit_idf_weights(spark, archive)
    ).drop("term_count")


def hash_bucket_collisions(spark: SparkSession, archive: str) -> DataFrame:
    """Find hash collisions among the training tokens, to check whether the bucket count is large enough."""
    return features.find_hash_collisions(
        inputs.training_rows(spark, archive), inputs.stop_words(spark, archive)
    )
