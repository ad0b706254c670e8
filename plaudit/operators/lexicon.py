"""Lexicon-based sentiment scoring, which requires no training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import terms
from plaudit.model.features import with_weighted_sum
from plaudit.operators.scaling import join_group_aggregates, salted_join

MAX_BROADCAST_WORDS = 50_000


def polarity(score: Column) -> Column:
    """Label a score as positive, negative or neutral according to its sign."""
    return (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )


class WeightTable:
    """Integer weight columns keyed by ``word``, summed over the tokens that ``tokenizer`` extracts from a text.

    A table of up to ``broadcast_words`` words is broadcast to avoid a shuffle.
    A larger table is joined to the deduplicated texts instead, with the same result.
    """

    def __init__(
        self,
        weights: DataFrame,
        tokenizer: Callable[[Column], Column],
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> None:
        self._weights, self._cut = weights, tokenizer
        self._kinds = [name for name in weights.columns if name != "word"]
        head_rows = weights.head(broadcast_words + 1)
        self._small = head_rows if len(head_rows) <= broadcast_words else None

    def with_totals(self, df: DataFrame, text_col: str) -> DataFrame:
        """Sum each weight column over all token occurrences and add the total under the same column name."""
        totals_df = (
            self._by_join(df, text_col)
            if self._small is None
            else self._by_lookup(df, text_col)
        )
        return totals_df.select(
            *df.columns,
            *(F.zeroifnull(name).cast("long").alias(name) for name in self._kinds),
        )

    def _by_lookup(self, df: DataFrame, text_col: str) -> DataFrame:
        if not self._small:
            return df.withColumns(dict.fromkeys(self._kinds, F.lit(0)))
        vocabulary = [row.word for row in self._small]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_words", outputCol="_counts"
        )
        vectorized_df = vectorizer.transform(
            df.withColumn("_words", self._cut(F.col(text_col)))
        )
        for name in self._kinds:
            vectorized_df = with_weighted_sum(
                vectorized_df, "_counts", [row[name] for row in self._small], name
            )
        return vectorized_df

    def _by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed_df = df.withColumn(
            "_digest", F.sha2(F.coalesce(text_col, F.lit("")), 256)
        )
        tokens_df = (
            keyed_df.groupBy("_digest")
            .agg(F.count("*").alias("_copies"), F.first(text_col).alias("_text"))
            .select(
                "_digest",
                "_copies",
                F.explode_outer(self._cut(F.col("_text"))).alias("word"),
            )
        )
        weighted_df = salted_join(tokens_df, self._weights, ["word"], "left")
        totals_df = weighted_df.groupBy("_digest", "_copies").agg(
            *(F.sum(name).alias(name) for name in self._kinds)
        )
        return join_group_aggregates(keyed_df, totals_df, ["_digest"], F.col("_copies"))


class SentimentLexicon:
    """A sentiment scorer backed by a table of word weights."""

    def __init__(
        self, lexicon: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> None:
        weights = lexicon.where(F.col("weight") != 0).select(
            "word", F.col("weight").alias("sentiment_score")
        )
        self._table = WeightTable(weights, terms, broadcast_words)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``sentiment_score``, the summed weight of every term occurrence, and its ``polarity``."""
        return self._table.with_totals(df, text_col).withColumn(
            "polarity", polarity(F.col("sentiment_score"))
        )


def compute_prediction_agreement(
    scored_df: DataFrame, lexicon: SentimentLexicon
) -> DataFrame:
    """Count lexicon polarities per video and compute how often the non-neutral ones match the prediction."""
    score = F.col("sentiment_score")
    prediction = F.col("prediction")
    video_counts_df = (
        lexicon.score(scored_df, "comment")
        .groupBy("video_id")
        .agg(
            F.count_if(score > 0).alias("lexicon_positive"),
            F.count_if(score < 0).alias("lexicon_negative"),
            F.count_if(score == 0).alias("lexicon_neutral"),
            F.count_if(
                ((score > 0) & (prediction == 1)) | ((score < 0) & (prediction == 0))
            ).alias("agreements"),
        )
    )
    non_neutral_count = F.col("lexicon_positive") + F.col("lexicon_negative")
    return video_counts_df.withColumn(
        "agreement_rate", F.try_divide("agreements", non_neutral_count)
    )
