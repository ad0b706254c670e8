"""Train the sentiment classifier with MLlib."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.model.classifier import SentimentModel
from plaudit.model.features import BUCKETS, MIN_DOC_FREQ, with_term_counts
from plaudit.session import run_in_parallel, materialize

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# With regularisation the optimum is unique and the solver converges well before this limit.
MAX_PENALISED_ITERATIONS = 1000

# Each task returns a dense gradient on every iteration, so avoid very small partitions.
_ROWS_PER_TASK = 100_000
_MIN_TASKS = 4

# A typical second derivative of the log loss, which lies between 0 and 1/4. Only affects convergence speed.
_LOSS_CURVATURE = 1 / 8

# Large enough to make the scaling row's weight negligible, small enough to keep the feature means precise.
_SCALING_VALUE = 1e10


class UntrainableError(ValueError):
    """Raised when the training data does not contain both classes."""


def usable(labelled_df: DataFrame, label: str = "positive") -> DataFrame:
    """Keep rows with a binary label and a non-null comment. MLlib fails on nulls and treats 2 as a third class."""
    return labelled_df.where(F.col(label).isin(0, 1) & F.col("comment").isNotNull())


@dataclass(frozen=True)
class FitResult:
    """A fitted model and the MLlib pipeline it was extracted from, if any."""

    model: SentimentModel
    stages: PipelineModel | None = None


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled rows with precomputed ``term_counts``, reusable across fits."""

    rows: DataFrame
    stop_words: tuple[str, ...]

    @classmethod
    def prepare(
        cls, labelled_df: DataFrame, stop_words: Collection[str]
    ) -> TrainingExamples:
        """Tokenise and hash ``labelled_df``, and materialize the result in shared storage."""
        return cls(
            materialize(with_term_counts(labelled_df, stop_words)), tuple(stop_words)
        )

    def where(self, condition: Column) -> TrainingExamples:
        """Return the examples that match ``condition``."""
        return TrainingExamples(self.rows.where(condition), self.stop_words)


def _base_rate_model(
    stop_words: tuple[str, ...], positives: int, negatives: int
) -> SentimentModel:
    empty = np.empty(0, "int64")
    return SentimentModel(
        stop_words,
        empty,
        empty,
        empty,
        intercept=math.log((positives + 1) / (negatives + 1)),
    )


def _with_scaling_row(
    features_df: DataFrame, label: str, row_count: int, penalty: float
) -> DataFrame:
    """Append a preconditioning row so that the iteration count does not grow with the training set.

    MLlib's solver divides each feature by its standard deviation, regardless of ``standardization``.
    For a rare hash bucket, the penalty then has far higher curvature than the loss. The gap widens with
    more data, so the solver needs more and more iterations, each of which returns a dense gradient.

    The added row has a very large value in every bucket and a near-zero weight. Variance is quadratic in
    the value, so each variance rises by the amount that balances the curvatures. The loss is linear in
    the value, so the optimum shifts by only about 1e-9 per coefficient, far less than ``TOLERANCE``.
    """
    scaling_row_df = features_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias(label),
        array_to_vector(F.array_repeat(F.lit(_SCALING_VALUE), BUCKETS)).alias(
            "features"
        ),
        F.lit(row_count * penalty / _LOSS_CURVATURE / _SCALING_VALUE**2).alias(
            "_weight"
        ),
    )
    return features_df.unionByName(scaling_row_df)


def fit(
    examples: TrainingExamples,
    label: str = "positive",
    penalty: float = 0.0,
    allow_one_class: bool = False,
) -> FitResult:
    """Fit IDF and logistic regression on the examples that are valid for ``label``.

    The objective is the mean log loss plus ``penalty / 2`` times the sum of squared weights on
    the unscaled features. If either class is missing, raise :class:`UntrainableError`, or, when
    ``allow_one_class`` is set, return a model that predicts the smoothed base rate.
    """
    return fit_per_penalty(examples, [penalty], label, allow_one_class)[0]


def fit_per_penalty(
    examples: TrainingExamples,
    penalties: Sequence[float],
    label: str = "positive",
    allow_one_class: bool = False,
) -> list[FitResult]:
    """Run :func:`fit` for each penalty in parallel, sharing one IDF model and one copy of the features."""
    train_df = usable(examples.rows, label).select(label, "term_counts")
    row_count, positives = train_df.agg(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    if not 0 < positives < row_count:
        if not allow_one_class:
            raise UntrainableError(
                f"'{label}' needs both classes, but {positives} of {row_count} usable rows are 1"
            )
        return [
            FitResult(
                _base_rate_model(examples.stop_words, positives, row_count - positives)
            )
        ] * len(penalties)

    train_df = train_df.coalesce(max(_MIN_TASKS, row_count // _ROWS_PER_TASK))
    idf = IDF(
        minDocFreq=MIN_DOC_FREQ, inputCol="term_counts", outputCol="features"
    ).fit(train_df)
    doc_freq_ratios = np.array(idf.docFreq) / row_count
    active_buckets = np.flatnonzero(doc_freq_ratios)
    idf_factors = idf.idf.toArray()[active_buckets]
    # Estimated from the document frequencies. A penalty below this barely slows convergence.
    min_variance = np.min(
        doc_freq_ratios[active_buckets] * idf_factors**2, initial=np.inf
    )
    # Truncate the lineage so that the 1 MB IDF model is not shipped with every iteration's tasks.
    features_df = materialize(
        idf.transform(train_df).select(label, "features")
    ).withColumn("_weight", F.lit(1.0))

    def fit_regression(penalty: float) -> FitResult:
        lr_model = LogisticRegression(
            labelCol=label,
            weightCol="_weight",
            family="binomial",
            regParam=penalty,
            standardization=False,
            maxIter=MAX_PENALISED_ITERATIONS if penalty else MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(
            _with_scaling_row(features_df, label, row_count, penalty)
            if penalty > min_variance
            else features_df
        )
        weights = lr_model.coefficients.toArray()[active_buckets]
        model = SentimentModel(
            examples.stop_words,
            active_buckets,
            idf_factors,
            weights,
            lr_model.intercept,
        )
        return FitResult(model, PipelineModel([idf, lr_model]))

    return run_in_parallel(
        train_df.sparkSession,
        [partial(fit_regression, penalty) for penalty in penalties],
    )


def verify_predictions(
    model: SentimentModel, fit_result: FitResult, examples: TrainingExamples
) -> None:
    """Raise if predictions from ``model``, typically reloaded from storage, differ from the MLlib pipeline's."""
    expected_df = fit_result.stages.transform(examples.rows).select(
        "term_counts", F.col("prediction").alias("expected")
    )
    # The two implementations sum in a different order, so rounding can flip the sign of a near-zero margin.
    has_margin = F.abs("margin") > 1e-9
    mismatches = (
        model.score_counts(expected_df)
        .where(has_margin & (F.col("prediction") != F.col("expected")))
        .count()
    )
    if mismatches:
        raise RuntimeError(
            f"the saved model differs from the fitted one on {mismatches} texts"
        )
