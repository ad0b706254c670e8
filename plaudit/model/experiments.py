"""Classifier variants, each evaluated on held-out texts.

Splits are keyed on the MD5 of the text, so duplicate texts always land in the same split. Independent
fits run concurrently because a single fit leaves the cluster idle between iterations.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plaudit.functions.text import tokens
from plaudit.model import evaluation
from plaudit.model.classifier import SentimentModel
from plaudit.model.features import with_term_counts
from plaudit.model.training import TrainingExamples, fit, fit_per_penalty, usable
from plaudit.session import run_in_parallel

logger = logging.getLogger(__name__)

DEFAULT_PENALTY = 0.01
CANDIDATE_PENALTIES = (Decimal("0.001"), Decimal("0.01"), Decimal("0.1"))
NEGATION = "non"


def _split_bucket() -> Column:
    """Return the first hex digit of the comment's MD5 as an integer from 0 to 15."""
    return F.conv(F.substring(F.md5("comment"), 1, 1), 16, 10).cast("int")


def is_held_out() -> Column:
    """Return whether a row belongs to the 25% of texts held out for testing."""
    return _split_bucket() < 4


def _predict_held_out(
    examples: TrainingExamples, label: str = "positive", penalty: float = 0.0
) -> DataFrame:
    model = fit(
        examples.where(~is_held_out()), label, penalty, allow_one_class=True
    ).model
    return model.score_counts(usable(examples.rows, label).where(is_held_out()))


def evaluate_holdout(labelled_df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Fit on the training split and return the held-out predictions with ``holdout_accuracy``."""
    scored_df = _predict_held_out(
        TrainingExamples.prepare(usable(labelled_df), stop_words)
    )
    evaluated_df, accuracy = evaluation.with_accuracy(scored_df, "holdout_accuracy")
    logger.info("held-out accuracy: %s", accuracy)
    return evaluated_df.select(
        "id", "comment", "positive", "probability", "prediction", "holdout_accuracy"
    )


def evaluate_holdout_per_annotation(
    labelled_df: DataFrame,
    stop_words: Collection[str],
    annotations: Sequence[str],
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return held-out predictions from one classifier per annotation. The texts are hashed only once."""
    examples = TrainingExamples.prepare(labelled_df, stop_words)

    def predict(annotation: str) -> DataFrame:
        return _predict_held_out(examples, annotation, penalty).select(
            F.lit(annotation).alias("annotation"),
            "id",
            "comment",
            F.col(annotation).alias("label"),
            "probability",
            "prediction",
        )

    prediction_dfs = run_in_parallel(
        labelled_df.sparkSession, [partial(predict, name) for name in annotations]
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def compare_negation_handling(
    labelled_df: DataFrame, stop_words: Collection[str], negation: str = NEGATION
) -> DataFrame:
    """Return held-out predictions using the baseline stop words and the same list without ``negation``.

    The baseline filters out "non", which gives "mi piace" and "non mi piace" the same features.
    """
    usable_df = usable(labelled_df).select("id", "comment", "positive")

    def train(words: Collection[str]) -> SentimentModel:
        return fit(
            TrainingExamples.prepare(usable_df.where(~is_held_out()), words),
            allow_one_class=True,
        ).model

    stop_word_lists = {
        "baseline_prediction": stop_words,
        "negation_prediction": [word for word in stop_words if word != negation],
    }
    models = run_in_parallel(
        labelled_df.sparkSession,
        [partial(train, words) for words in stop_word_lists.values()],
    )
    comparison_df = usable_df.where(is_held_out()).withColumn(
        "negated", F.array_contains(tokens(F.col("comment")), negation)
    )
    for name, model in zip(stop_word_lists, models, strict=True):
        comparison_df = model.score(comparison_df).select(
            *comparison_df.columns, F.col("prediction").alias(name)
        )
    logger.info(
        "held-out accuracies: %s", negation_accuracies(comparison_df).first().asDict()
    )
    return comparison_df


def negation_accuracies(comparison_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compare_negation_handling` into one row of model accuracies, overall and on negated texts."""
    return comparison_df.agg(
        *(
            evaluation.accuracy(
                prediction=f"{model}_prediction", where=condition
            ).alias(f"{model}_{scope}")
            for model in ("baseline", "negation")
            for scope, condition in (("overall", None), ("negated", F.col("negated")))
        )
    )


def cross_validate(
    labelled_df: DataFrame,
    stop_words: Collection[str],
    penalties: Sequence[Decimal] = CANDIDATE_PENALTIES,
    folds: int = 4,
) -> DataFrame:
    """Compute the held-out log loss per penalty and fold, flagging the penalty with the lowest mean.

    Both IDF and weights are fitted without the held-out fold. Ties go to the larger penalty.
    """
    folds_df = usable(labelled_df).select(
        "comment", "positive", (_split_bucket() % folds).alias("fold")
    )
    examples = TrainingExamples.prepare(folds_df, stop_words)
    total_rows = examples.rows.count()

    def evaluate_model(model: SentimentModel, penalty: Decimal, fold: int) -> DataFrame:
        return model.with_margin(
            examples.rows.where(F.col("fold") == fold), "margin"
        ).agg(
            F.lit(penalty).cast(_infer_decimal_type(penalties)).alias("penalty"),
            F.lit(fold).alias("fold"),
            (total_rows - F.count("*")).alias("train_rows"),
            F.count("*").alias("test_rows"),
            evaluation.log_loss("margin").alias("log_loss"),
        )

    def run_fold(fold: int) -> DataFrame:
        fits = fit_per_penalty(
            examples.where(F.col("fold") != fold),
            list(map(float, penalties)),
            allow_one_class=True,
        )
        return reduce(
            DataFrame.union,
            (
                evaluate_model(result.model, penalty, fold)
                for result, penalty in zip(fits, penalties)
            ),
        )

    fold_tasks = [partial(run_fold, fold) for fold in range(folds)]
    penalty_rank = F.rank().over(Window.orderBy("mean_log_loss", F.desc("penalty")))
    return (
        reduce(DataFrame.union, run_in_parallel(labelled_df.sparkSession, fold_tasks))
        .withColumn(
            "mean_log_loss", F.avg("log_loss").over(Window.partitionBy("penalty"))
        )
        .withColumn("chosen", penalty_rank == 1)
    )


def _infer_decimal_type(values: Sequence[Decimal]) -> DecimalType:
    """Return the narrowest decimal type that fits all values and has at least one integer digit."""
    scale = max(0, *(-value.as_tuple().exponent for value in values))
    return DecimalType(
        scale + max(1, *(value.adjusted() + 1 for value in values)), scale
    )


def with_four_way_polarity(
    comments_df: DataFrame,
    labelled_df: DataFrame,
    stop_words: Collection[str],
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Add ``polarity``: positive, negative, mixed or neutral.

    The ``positive`` and ``negative`` annotations are set independently, so each gets its own binary
    classifier and the two predictions are combined into four classes.
    """
    labels = ("positive", "negative")
    examples = TrainingExamples.prepare(
        usable(usable(labelled_df, "positive"), "negative"), stop_words
    )
    positive_fit, negative_fit = run_in_parallel(
        labelled_df.sparkSession,
        [
            partial(fit, examples, label, penalty, allow_one_class=True)
            for label in labels
        ],
    )
    term_counts_df = with_term_counts(comments_df, stop_words)
    scored_df = negative_fit.model.with_margin(
        positive_fit.model.with_margin(term_counts_df, "_praise"), "_blame"
    )
    classes = F.array(*map(F.lit, ("neutral", "positive", "negative", "mixed")))
    class_index = (F.col("_praise") > 0).cast("int") + 2 * (F.col("_blame") > 0).cast(
        "int"
    )
    return scored_df.select(
        *comments_df.columns, classes[class_index].alias("polarity")
    )
