"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Labelled documents are split by text hash into a training set and a holdout set. The training set is
used to propose a cutoff for each rule. Relaxing all cutoffs together, in equal steps until they reject
nothing, gives a sequence of candidates. Each step is tested per stratum on the holdout set with an exact
binomial test, which is equivalent to requiring the Clopper-Pearson bound on the false rejection rate
to stay within the limit. The steps are nested, so fixed-sequence testing needs no correction across
steps; a Bonferroni correction is applied across strata. Each stratum uses the strictest step that
passes (Learn then Test; Angelopoulos et al., 2021).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.arrays import index_range
from plaudit.llm.corpus import column, resolve_quality_labels, text_hash
from plaudit.llm.signals import junk_ratios, safe_ratio, text_counts
from plaudit.operators.scaling import join_group_aggregates
from plaudit.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Cutoffs are searched on a grid with spacing 1 / _CUTOFF_GRID_SIZE.
_CUTOFF_GRID_SIZE = 200
_RELAXATION_STEPS = 50

# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
_GOOD_WEIGHT = 4


@dataclass(frozen=True)
class QualityRuleResults:
    """Per-row verdicts (``documents``) and per-stratum cutoffs with their test statistics (``strata``)."""

    documents: DataFrame
    strata: DataFrame


def _rule_metrics() -> dict[str, Column]:
    return junk_ratios() | {"repeated_windows": safe_ratio("n_repeat_words", "n_words")}


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Return the exact binomial CDF: the probability of at most ``k`` successes in ``n`` trials.

    Both tails are summed with Horner's method relative to the term at ``k``, which avoids factorials.
    By the Chernoff bounds, terms outside ``lower`` to ``upper`` are negligible in double precision.
    Time and memory are therefore O(sqrt(n)), which scales to holdout sets with billions of rows.
    """
    mean = n * p
    lower = F.greatest(F.floor(mean - 40 * F.sqrt(mean)), F.lit(0))
    upper = F.least(F.ceil(mean + 10 * F.sqrt(mean) + 40), n)

    def next_term_ratio(successes: Column) -> Column:
        return (n - successes) / (successes + 1) * (p / (1 - p))

    lower_tail = F.aggregate(
        F.sequence(lower, k - 1),
        F.lit(1.0),
        lambda acc, i: 1 + acc / next_term_ratio(i),
    )
    upper_tail = F.aggregate(
        F.sequence(upper - 1, k),
        F.lit(0.0),
        lambda acc, i: (1 + acc) * next_term_ratio(i),
    )
    odds_against = upper_tail / F.when(k > lower, lower_tail).otherwise(1.0)
    return (
        F.when(k < lower, 0.0).when(k >= upper, 1.0).otherwise(1 / (1 + odds_against))
    )


def _propose_cutoffs(train_df: DataFrame) -> dict[str, float]:
    """Return each rule's median highest-gain cutoff, or 1 (rejects nothing) if no cutoff has a positive gain."""
    binned_df = train_df.select(
        "good",
        *(
            F.ceil(metric * _CUTOFF_GRID_SIZE).alias(name)
            for name, metric in _rule_metrics().items()
        ),
    )
    gain = F.when(F.col("good"), -_GOOD_WEIGHT).otherwise(1)
    histogram_df = (
        binned_df.unpivot("good", None, "rule", "step")
        .groupBy("rule", "step")
        .agg(F.sum(gain).alias("gain"))
    )
    rejections_df = histogram_df.select(
        "rule",
        "gain",
        F.explode(index_range(F.col("step").cast("int"))).alias("cutoff"),
    )
    gains_df = (
        rejections_df.groupBy("rule", "cutoff")
        .agg(F.sum("gain").alias("gain"))
        .where(F.col("gain") > 0)
    )
    best_df = gains_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("rule").orderBy(F.desc("gain")))
    ).where("rank = 1")
    cutoffs_df = best_df.groupBy("rule").agg(F.median("cutoff") / _CUTOFF_GRID_SIZE)
    return dict.fromkeys(_rule_metrics(), 1.0) | dict(cutoffs_df.collect())


def _relax_cutoffs(
    base_cutoffs: Mapping[str, float], step: Column
) -> dict[str, Column]:
    return {
        name: 1 - (1 - cutoff) * (1 - step / _RELAXATION_STEPS)
        for name, cutoff in base_cutoffs.items()
    }


def _failed_rules(cutoffs: Mapping[str, Column] | Column) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(metric > cutoffs[name], name)
                for name, metric in _rule_metrics().items()
            )
        )
    )


def _calibrate_cutoffs(
    holdout_df: DataFrame,
    base_cutoffs: Mapping[str, float],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return, per stratum, the strictest step that passes the binomial test on good holdout documents."""
    steps = index_range(F.lit(_RELAXATION_STEPS))
    n_failed_steps = F.size(
        F.filter(
            steps,
            lambda step: F.size(_failed_rules(_relax_cutoffs(base_cutoffs, step))) > 0,
        )
    )
    fails_strictest = F.size(_failed_rules(_relax_cutoffs(base_cutoffs, F.lit(0)))) > 0
    severity = F.when(fails_strictest, n_failed_steps).otherwise(0).alias("severity")
    histogram_df = materialize(
        holdout_df.select("stratum", severity).groupBy("stratum", "severity").count()
    )
    tests_df = (
        histogram_df.select("*", F.explode(steps).alias("step"))
        .groupBy("stratum", "step")
        .agg(
            F.sum("count").alias("n_holdout"),
            F.sum(
                F.when(F.col("severity") > F.col("step"), F.col("count")).otherwise(0)
            ).alias("n_rejected"),
        )
    )
    n_rejected = F.col("n_rejected")
    n_holdout = F.col("n_holdout")
    tests_df = tests_df.withColumn(
        "p_value",
        F.when(
            n_rejected < max_false_rejection * n_holdout,
            binomial_tail(n_rejected, n_holdout, max_false_rejection),
        ),
    )
    alpha = (1 - confidence) / max(histogram_df.select("stratum").distinct().count(), 1)
    strictest_test = F.min(
        F.struct("step", "n_holdout", "n_rejected", "p_value")
    ).alias("test")
    return (
        tests_df.where(F.col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(strictest_test)
        .select("stratum", "test.*")
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityRuleResults:
    """Apply quality rules to every row of ``docs``, calibrating on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Two fixed base rules apply first: a text must have at least ten words, and at most 20% of them may
    be in repeated five-word windows. With probability ``confidence``, the calibrated rules then reject
    at most ``max_false_rejection`` of the remaining good documents, in all strata simultaneously. A
    stratum with too few labels to establish this bound gets no cutoffs, so only the base rules apply.

    ``documents`` has one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, ``failed_rules`` and ``text_hash``.

    A null or empty text has counts of 0 and fails the base rules. A value equal to its cutoff passes.
    Null is treated as a separate stratum. Rows with a null id are evaluated but have no label. Duplicate
    rows get the same verdict, and texts are deduplicated within each stratum for calibration. Null,
    out-of-range and conflicting labels are ignored. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    stratified_df = docs.select(
        "doc_id",
        text_hash(),
        F.struct(column(stratum).alias("value")).alias("stratum"),
        "text",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    counts_df = materialize(text_counts(stratified_df)).withColumn(
        "base_failed", base_failed
    )

    labelled_df = counts_df.where(~F.col("base_failed")).join(
        resolve_quality_labels(labels).hint("merge"), "doc_id"
    )
    labelled_df = materialize(labelled_df.drop("doc_id").distinct())
    is_holdout = F.pmod("text_hash", F.lit(3)) > 0
    base_cutoffs = _propose_cutoffs(labelled_df.where(~is_holdout))
    calibrated_df = _calibrate_cutoffs(
        labelled_df.where(is_holdout & F.col("good")),
        base_cutoffs,
        max_false_rejection,
        confidence,
    )

    relaxed_cutoffs = F.struct(
        *(
            cutoff.alias(name)
            for name, cutoff in _relax_cutoffs(base_cutoffs, F.col("step")).items()
        )
    )
    stratum_sizes_df = counts_df.groupBy("stratum").agg(
        F.count("*").alias("n_documents")
    )
    strata_df = materialize(
        stratum_sizes_df.join(
            calibrated_df.withColumn("cutoffs", relaxed_cutoffs).hint("merge"),
            "stratum",
            "left",
        )
    )
    joined_df = join_group_aggregates(
        counts_df, strata_df, ["stratum"], F.col("n_documents"), stored=True
    )
    documents_df = joined_df.withColumn(
        "failed_rules", _failed_rules(F.col("cutoffs"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
        "text_hash",
    )
    return QualityRuleResults(
        documents_df, strata_df.withColumn("stratum", F.col("stratum.value"))
    )
