"""Column expressions for prediction counts, percentages and exact ordering of fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive_comments"
NEGATIVE = "negative_comments"

_LONG_DIVISION_BASE = 10**18


def count_predictions(where: Column | None = None) -> list[Column]:
    """Return aggregates that count positive (1) and negative (0) predictions. "Negative" means "not predicted positive"."""
    prediction = (
        F.col("prediction") if where is None else F.when(where, F.col("prediction"))
    )
    return [
        F.count_if(prediction == 1).alias(POSITIVE),
        F.count_if(prediction == 0).alias(NEGATIVE),
    ]


def sum_prediction_counts() -> list[Column]:
    """Return aggregates that sum the counts produced by :func:`count_predictions`."""
    return [F.sum(name).alias(name) for name in (POSITIVE, NEGATIVE)]


def total_comment_count() -> Column:
    """Return the sum of the positive and negative comment counts."""
    return F.col(POSITIVE) + F.col(NEGATIVE)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total * 100`` without rounding, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def positive_share() -> Column:
    """Return the percentage of counted comments that are positive."""
    return percentage(POSITIVE, total_comment_count()).alias("percentuale_positivi")


def negative_share() -> Column:
    """Return the percentage of counted comments that are negative."""
    return percentage(NEGATIVE, total_comment_count()).alias("percentuale_negativi")


def share_columns() -> list[Column]:
    """Return the positive and negative count columns, followed by their percentages."""
    return [F.col(POSITIVE), F.col(NEGATIVE), positive_share(), negative_share()]


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that orders fractions of counts exactly.

    With billions of rows, distinct fractions can round to the same double. Long division to 36
    decimal places distinguishes any two fractions whose denominators are at most 10**18.
    """
    digits = []
    dividend = numerator
    for _ in range(3):
        digits.append(F.call_function("div", dividend, denominator))
        dividend = (dividend % denominator).cast("decimal(19,0)") * _LONG_DIVISION_BASE
    return F.array(*digits)
