"""Classify document quality from text features and site-level priors (hierarchical empirical Bayes).

A logistic regression scores each text. Grouped aggregations then estimate the rate of high-quality
documents at the corpus, host and path levels. Each level is a beta-binomial centred on its parent,
with prior strength estimated from the between-group variance. Sparse paths therefore shrink towards
their host's rate, and sparse hosts towards the corpus rate. A document's posterior odds are its
path's prior odds multiplied by the likelihood ratio of its text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.corpus import column, resolve_quality_labels, text_hash
from plaudit.llm.signals import junk_ratios, safe_ratio, text_counts
from plaudit.operators.scaling import join_group_aggregates
from plaudit.session import materialize

# Bounds on prior strength, as document pseudo-counts. The upper bound applies when there is no between-group variance.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6

# Clip site priors this far from 0 and 1, so strong text evidence can always override the prior.
_MIN_UNCERTAINTY = 1e-3


def _feature_columns() -> list[Column]:
    return [
        *(F.sqrt(value) for value in junk_ratios().values()),
        safe_ratio("n_distinct_words", "n_words"),
        F.log1p(safe_ratio("word_chars", "n_words")),
        F.log1p(safe_ratio("n_words", "n_lines")),
        F.log1p("n_words"),
    ]


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over text features, with the base-rate log odds of its training labels."""

    intercept: float
    weights: tuple[float, ...]
    base_log_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> TextClassifier:
        """Fit using Newton's method with L2 regularization. Return an all-zero model if either class is missing."""
        if labels.all() or not labels.any():
            return cls(0.0, (0.0,) * features.shape[1], 0.0)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
        ridge = np.diag([1e-9] + [penalty] * features.shape[1])
        coefs = np.zeros(design.shape[1])
        for _ in range(100):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge
            step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge @ coefs)
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        weights = coefs[1:] / scale
        return cls(
            float(coefs[0] - weights @ mean),
            tuple(weights.tolist()),
            math.log(labels.sum() / (~labels).sum()),
        )

    def log_odds(self, features: Column) -> Column:
        """Return the predicted log odds that a text with these features is high quality."""
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )


def _fit_on_sample(featurized: DataFrame, max_rows: int) -> TextClassifier:
    """Fit on up to ``max_rows`` labelled rows, sampled by lowest hash so partitioning does not affect the result."""
    labelled = featurized.where(F.col("good").isNotNull())
    sample_key = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(2**40)) / 2**40
    prefiltered = labelled.where(sample_key < 2 * max_rows / max(labelled.count(), 1))
    sample = (
        prefiltered.orderBy(sample_key, "doc_id")
        .limit(max_rows)
        .select("features", "good")
        .collect()
    )
    features = np.array([row.features for row in sample], float).reshape(
        len(sample), len(_feature_columns())
    )
    return TextClassifier.fit(features, np.array([row.good for row in sample], bool))


def _estimate_prior_strength(
    group_stats: DataFrame, parent_rate: Column, parent_size: Column
) -> float:
    """Estimate the beta-binomial prior strength, as a document pseudo-count, by the method of moments.

    Variation around the parent rate is sampling noise plus an overdispersion term that grows with
    group size and with the intraclass correlation, ``1 / (strength + 1)``.
    """
    size = F.col("size")
    variance = parent_rate * (1 - parent_rate)
    dof_correction = 1 - size / parent_size
    sum_squares, sampling_term, correlation_term = group_stats.agg(
        F.sum(size * (F.col("good_sum") / size - parent_rate) ** 2),
        F.sum(variance * dof_correction),
        F.sum(variance * dof_correction * (size - 1)),
    ).first()
    if not correlation_term or sum_squares <= sampling_term:
        return _STRONGEST_PRIOR
    return min(
        max(correlation_term / (sum_squares - sampling_term) - 1, _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Classify every row of ``docs`` using a model trained on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``host`` and ``path`` are the grouping keys for site priors. The regression is fitted on at most
    ``max_training_rows`` labelled rows. Site rates include all documents, using the label where available
    and the predicted probability otherwise. Each document is excluded from its own site's rates (leave-one-out).

    Returns one row per input row: ``doc_id``, ``kept`` (``quality >= threshold``), the posterior
    ``quality``, ``text_quality`` from the text alone, ``host_rate``, ``path_rate`` and ``text_hash``.

    Text that is null or has no words gets a ``quality`` of 0. A null host or path forms its own group.
    Rows with a null ID are scored as unlabelled. Duplicate rows each count and get identical results.
    Null, out-of-range or conflicting labels are ignored. Text features have no effect unless both
    classes are labelled; with no labels at all, ``quality`` is 0.5, which passes the default threshold.
    Text is never truncated, extra columns are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select(
        "doc_id",
        text_hash(),
        F.xxhash64(column(host)).alias("host"),
        F.xxhash64(column(path)).alias("path"),
        "text",
    )
    featurized = text_counts(keyed_docs, repeats=False).select(
        "doc_id",
        "text_hash",
        "host",
        "path",
        "n_words",
        F.array(*_feature_columns()).alias("features"),
    )
    featurized = materialize(
        featurized.join(resolve_quality_labels(labels).hint("merge"), "doc_id", "left")
    )
    classifier = _fit_on_sample(featurized, max_training_rows)
    scored = featurized.withColumn("log_odds", classifier.log_odds(F.col("features")))
    scored = scored.withColumn(
        "own", F.coalesce(F.col("good").cast("double"), _sigmoid(F.col("log_odds")))
    )

    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("size"), F.sum("own").alias("good_sum")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("size").alias("size"), F.sum("good_sum").alias("good_sum")
        )
    )
    corpus_size, corpus_sum = host_stats.agg(F.sum("size"), F.sum("good_sum")).first()
    corpus_rate = corpus_sum / corpus_size if corpus_size else 0.5
    host_lookup = host_stats.toDF("host", "host_size", "host_sum")
    site_stats = join_group_aggregates(
        path_stats, host_lookup, ["host"], F.col("host_size"), stored=True
    )
    host_strength = _estimate_prior_strength(
        host_stats, F.lit(corpus_rate), F.lit(corpus_size or 1)
    )
    path_strength = _estimate_prior_strength(
        site_stats, F.col("host_sum") / F.col("host_size"), F.col("host_size")
    )

    def smooth_rate(
        sum_col: str, size_col: str, prior: Column, strength: float
    ) -> Column:
        return (F.col(sum_col) - F.col("own") + strength * prior) / (
            F.col(size_col) - 1 + strength
        )

    host_rate = smooth_rate("host_sum", "host_size", F.lit(corpus_rate), host_strength)
    path_rate = smooth_rate("good_sum", "size", host_rate, path_strength)
    prior = F.least(
        F.greatest(path_rate, F.lit(_MIN_UNCERTAINTY)), F.lit(1 - _MIN_UNCERTAINTY)
    )
    posterior = _sigmoid(
        F.log(prior / (1 - prior)) + F.col("log_odds") - classifier.base_log_odds
    )
    quality = F.when(F.col("n_words") > 0, F.round(posterior, 6)).otherwise(0.0)
    return join_group_aggregates(
        scored, site_stats, ["host", "path"], F.col("size")
    ).select(
        "doc_id",
        (quality >= threshold).alias("kept"),
        quality.alias("quality"),
        F.round(_sigmoid(F.col("log_odds")), 6).alias("text_quality"),
        F.round(host_rate, 6).alias("host_rate"),
        F.round(path_rate, 6).alias("path_rate"),
        "text_hash",
    )
