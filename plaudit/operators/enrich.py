"""Enrich inbound messages with sentiment and geolocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.addresses import ipv4_number
from plaudit.functions.text import terms
from plaudit.functions.times import utc_date
from plaudit.operators.geo import IpLocator, country_or_unknown
from plaudit.operators.lexicon import WeightTable, SentimentLexicon

SENTIMENT_CLASSES = ("negative", "neutral", "positive")

# Weights are summed as fixed-point integers so that ties do not depend on summation order.
_FIXED_POINT_SCALE = 10**9


def enrich(
    messages_df: DataFrame, lexicon: SentimentLexicon, locator: IpLocator
) -> DataFrame:
    """Add the lexicon sentiment of ``message`` and the location of ``ip``. No rows are dropped."""
    return locator.locate(
        lexicon.score(messages_df, "message"), ipv4_number(F.col("ip"))
    )


def _extract_features(text: Column) -> Column:
    def build_ngrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.concat(F.array(F.lit("")), tokens, F.array_compact(bigrams))

    return F.flatten(F.transform(F.array(terms(text)), build_ngrams))


def with_model_sentiment(messages_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Score ``message`` with a pretrained three-class model, adding ``<class>_score`` columns and ``polarity``.

    ``weights_df`` has a ``<class>_weight`` per ``feature``: a unigram, a space-separated bigram, or the
    empty string for the intercept. Every occurrence counts. A message is neutral unless another class
    has the strictly highest score.
    """
    scaled_weights = (
        F.round(F.col(f"{name}_weight") * _FIXED_POINT_SCALE).cast("long").alias(name)
        for name in SENTIMENT_CLASSES
    )
    weight_table = WeightTable(
        weights_df.select(F.col("feature").alias("word"), *scaled_weights),
        _extract_features,
    )
    negative, neutral, positive = map(F.col, SENTIMENT_CLASSES)
    polarity = F.when(positive > F.greatest(negative, neutral), "positive")
    polarity = polarity.when(negative > F.greatest(neutral, positive), "negative")
    return weight_table.with_totals(messages_df, "message").select(
        *messages_df.columns,
        *(
            (F.col(name) / _FIXED_POINT_SCALE).alias(f"{name}_score")
            for name in SENTIMENT_CLASSES
        ),
        polarity.otherwise("neutral").alias("polarity"),
    )


def aggregate_daily_sentiment_by_country(enriched_df: DataFrame) -> DataFrame:
    """Return polarity counts and the mean score of deduplicated messages per UTC day and country."""
    day = utc_date("received_at").alias("message_day")
    deduplicated_df = enriched_df.select(
        "message_id", day, country_or_unknown(), "sentiment_score"
    ).distinct()
    score = F.col("sentiment_score")
    return deduplicated_df.groupBy("message_day", "country_code").agg(
        F.count_if(score > 0).alias("positive_messages"),
        F.count_if(score < 0).alias("negative_messages"),
        F.count_if(score == 0).alias("neutral_messages"),
        F.avg(score).alias("mean_score"),
    )
