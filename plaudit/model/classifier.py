"""A fitted classifier, consisting of a stop word list and an IDF and weight per hash bucket."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import filesystem, schemas
from plaudit.model.features import BUCKETS, with_term_counts, with_weighted_sum

# Sentinel bucket for the intercept row of a weight table.
INTERCEPT_BUCKET = -1


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """Logistic regression over hashed TF-IDF features.

    ``buckets``, ``idf`` and ``weights`` are parallel arrays; missing buckets default to 0. There
    are at most 65,536 buckets, so the whole model is serialised with the tasks and scoring needs
    no join or shuffle in either batch or streaming queries.
    """

    stop_words: tuple[str, ...]
    buckets: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def from_table(
        cls, weights_df: DataFrame, stop_words: Collection[str]
    ) -> SentimentModel:
        """Build a model from a ``(bucket, idf, weight)`` table, ignoring out-of-range buckets."""
        valid_df = weights_df.where(
            F.col("bucket").between(INTERCEPT_BUCKET, BUCKETS - 1)
        )
        arrow_table = (
            valid_df.select("bucket", "idf", "weight")
            .limit(BUCKETS + 2)
            .toArrow()
            .sort_by("bucket")
        )
        buckets, idf, weights = (column.to_numpy() for column in arrow_table.columns)
        if len(np.unique(buckets)) < len(buckets):
            raise ValueError("the weight table holds a bucket twice")
        if not (np.isfinite(idf).all() and np.isfinite(weights).all()):
            raise ValueError("the weight table holds a missing or infinite number")
        is_feature = buckets != INTERCEPT_BUCKET
        return cls(
            tuple(stop_words),
            buckets[is_feature],
            idf[is_feature],
            weights[is_feature],
            float(weights[~is_feature].sum()),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as ``(bucket, idf, weight)`` rows, including the intercept."""
        columns = {
            "bucket": np.append(INTERCEPT_BUCKET, self.buckets).astype("int64"),
            "idf": np.append(1.0, self.idf),
            "weight": np.append(self.intercept, self.weights),
        }
        return spark.createDataFrame(pa.table(columns), schemas.MODEL_WEIGHTS)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a model written by :meth:`save`."""
        stop_words = json.loads(filesystem.read_text(spark, f"{path}/stop_words.json"))
        return cls.from_table(read_weights(spark, path), stop_words)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weight table and the stop words to a new directory."""
        self.to_table(spark).write.parquet(f"{path}/weights")
        filesystem.create_text_file(
            spark, f"{path}/stop_words.json", json.dumps(self.stop_words)
        )

    def score(self, df: DataFrame, text_col: str = "comment") -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction``. For null text, the margin is the intercept."""
        return self.score_counts(with_term_counts(df, self.stop_words, text_col)).drop(
            "term_counts"
        )

    def score_counts(self, term_counts_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows that already have ``term_counts``. A margin of 0 predicts class 0."""
        margin = F.col("margin")
        output_columns = {
            "probability": 1 / (1 + F.exp(-margin)),
            "prediction": (margin > 0).cast("double"),
        }
        return self.with_margin(term_counts_df, "margin").withColumns(output_columns)

    def with_margin(self, term_counts_df: DataFrame, output_col: str) -> DataFrame:
        """Add the log odds of the positive class to rows that have ``term_counts``."""
        coefficients = np.zeros(BUCKETS)
        coefficients[self.buckets] = self.idf * self.weights
        weighted_df = with_weighted_sum(
            term_counts_df, "term_counts", coefficients, "_effect"
        )
        return weighted_df.withColumn(
            output_col, F.col("_effect") + self.intercept
        ).drop("_effect")


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the weight table of the model saved at ``path``."""
    return spark.read.schema(schemas.MODEL_WEIGHTS).parquet(f"{path}/weights")
