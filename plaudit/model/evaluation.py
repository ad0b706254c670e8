"""Label quality and prediction metrics. Scored rows store the ground-truth label in ``positive``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.scaling import with_cumulative_aggregates
from plaudit.schemas import ANNOTATIONS


def accuracy(
    label: str = "positive", prediction: str = "prediction", where: Column | None = None
) -> Column:
    """Return an aggregate for the fraction of correct predictions, which is null if there are no rows."""
    is_correct = (F.col(prediction) == F.col(label)).cast("double")
    return F.avg(is_correct if where is None else F.when(where, is_correct))


def with_accuracy(
    scored_df: DataFrame, output_col: str
) -> tuple[DataFrame, float | None]:
    """Add the overall accuracy as the constant column ``output_col``; return the DataFrame and the accuracy."""
    (overall_accuracy,) = scored_df.agg(accuracy()).first()
    return (
        scored_df.withColumn(output_col, F.lit(overall_accuracy).cast("double")),
        overall_accuracy,
    )


def log_loss(margin: str, label: str = "positive") -> Column:
    """Return an aggregate for the mean log loss (natural log), in a numerically stable form that avoids overflow."""
    wrong_class_margin = F.when(F.col(label) == 1, -F.col(margin)).otherwise(
        F.col(margin)
    )
    return F.avg(
        F.greatest(wrong_class_margin, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(wrong_class_margin)))
    )


def confusion_by_slice(
    scored_df: DataFrame,
    slice_cols: Sequence[str] = ("subjective", "negative", "ironic"),
) -> DataFrame:
    """Compute confusion matrix counts and metrics, overall and for values 0 and 1 of each of ``slice_cols``."""
    slices = (
        F.when(F.col(name).isin(0, 1), F.concat(F.lit(f"{name}="), name))
        for name in slice_cols
    )
    outcomes = {
        "true_positives": (1, 1),
        "false_positives": (1, 0),
        "true_negatives": (0, 0),
        "false_negatives": (0, 1),
    }

    def count_outcome(predicted: int, actual: int) -> Column:
        matches_outcome = (F.col("prediction") == predicted) & (
            F.col("positive") == actual
        )
        return F.count_if(matches_outcome)

    counts_df = (
        scored_df.select(
            "prediction",
            "positive",
            F.explode(F.array(F.lit("all"), *slices)).alias("slice"),
        )
        .where(F.col("slice").isNotNull())
        .groupBy("slice")
        .agg(*(count_outcome(*values).alias(name) for name, values in outcomes.items()))
    )
    tp, fp, tn, fn = map(F.col, outcomes)
    return counts_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
            "positive_precision": F.try_divide(tp, tp + fp),
            "positive_recall": F.try_divide(tp, tp + fn),
        }
    )


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute one ROC point per distinct margin, numbered by descending margin, and the exact AUC.

    Margins are nearly unique per text, so the cumulative counts are distributed across many tasks.
    """
    positives = F.col("ones")
    negatives = F.col("zeros")
    margins_df = scored_df.groupBy("margin").agg(
        F.count_if(F.col("positive") == 1).alias("ones"),
        F.count_if(F.col("positive") == 0).alias("zeros"),
    )
    cumulative_sums = {
        "points_above": F.lit(1),
        "ones_above": positives,
        "zeros_above": negatives,
    }
    points_df = with_cumulative_aggregates(
        margins_df, [], [F.desc("margin")], sums=cumulative_sums
    )

    u_statistic_expr = F.sum(negatives * (F.col("ones_above") + positives / 2))
    n_positives, n_negatives, u_statistic = points_df.agg(
        F.sum(positives), F.sum(negatives), u_statistic_expr
    ).first()
    true_positives = F.col("ones_above") + positives
    false_positives = F.col("zeros_above") + negatives
    return points_df.select(
        (F.col("points_above") + 1).alias("point_no"),
        "margin",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, F.lit(n_positives or 0)).alias(
            "true_positive_rate"
        ),
        F.try_divide(false_positives, F.lit(n_negatives or 0)).alias(
            "false_positive_rate"
        ),
        F.lit(
            u_statistic / (n_positives * n_negatives)
            if n_positives and n_negatives
            else None
        )
        .cast("double")
        .alias("auc"),
    )


def calibration(scored_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted probabilities with the observed positive rate in equal-width bins."""
    probability_bin = F.least(
        F.floor(F.col("probability") * bins), F.lit(bins - 1)
    ).cast("int")
    return scored_df.groupBy(probability_bin.alias("probability_bin")).agg(
        F.count("*").alias("comments"),
        F.count_if(F.col("positive") == 1).alias("labelled_positive"),
        F.avg("positive").alias("observed_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("probability") - F.col("positive")) ** 2).alias("brier_score"),
    )


def _count_conflicting_ids(labelled_df: DataFrame) -> Column:
    """Return a struct with the number of IDs labelled both 0 and 1 for each annotation.

    Only two bitmasks per ID are shuffled: the annotations labelled 0 and those labelled 1.
    """
    bits = {name: 1 << position for position, name in enumerate(ANNOTATIONS)}

    def build_bitmask(label: int) -> Column:
        return F.bit_or(
            sum(
                F.when(F.col(name) == label, bit).otherwise(0)
                for name, bit in bits.items()
            )
        )

    masks_df = (
        labelled_df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(build_bitmask(0).bitwiseAND(build_bitmask(1)).alias("both"))
    )
    conflict_counts = (
        F.count_if(F.col("both").bitwiseAND(bit) > 0).alias(name)
        for name, bit in bits.items()
    )
    return masks_df.agg(F.struct(*conflict_counts)).scalar()


def label_quality(labelled_df: DataFrame) -> DataFrame:
    """Report class balance, missing and invalid values, and IDs with conflicting labels per annotation."""

    def aggregate_label_stats(name: str) -> Column:
        value = F.col(name)
        usable_ones, usable_zeros = (
            F.count_if((value == label) & F.col("comment").isNotNull())
            for label in (1, 0)
        )
        return F.struct(
            F.lit(name).alias("annotation"),
            F.count_if(value == 1).alias("ones"),
            F.count_if(value == 0).alias("zeros"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(~value.isin(0, 1)).alias("illegal"),
            (usable_ones + usable_zeros).alias("usable_rows"),
            ((usable_ones > 0) & (usable_zeros > 0)).alias("trainable"),
        ).alias(name)

    stats_df = labelled_df.agg(*map(aggregate_label_stats, ANNOTATIONS)).withColumn(
        "conflicts", _count_conflicting_ids(labelled_df)
    )
    reports = (
        F.col(name).withField("conflicting_ids", F.col("conflicts")[name])
        for name in ANNOTATIONS
    )
    return stats_df.select(F.inline(F.array(*reports)))
