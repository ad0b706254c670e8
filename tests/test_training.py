"""Tests that validate fitted models against an independent Newton solver and on holdout data."""

import hashlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest

from plaudit.jobs.training import train_and_publish
from plaudit.model import experiments, features, training
from plaudit.model.classifier import SentimentModel
from plaudit.model.registry import ModelRegistry
from plaudit.plans import common_sql, scoring_sql
from plaudit.plans.catalogue import PLANS
from tests.comparing import (
    assert_consistent_batches,
    assert_rows,
    assert_tables_equal,
    records,
    rows,
    run_sql,
)
from tests.rows import TOKEN_BUCKETS, make_df, write_archive

EXAMPLES_SCHEMA = "id string, comment string, positive int"


class DenseTrainingSet:
    """An archive's training rows as a dense matrix of hash bucket counts, with tokens hashed by DuckDB."""

    def __init__(self, archive):
        self.texts, labels = zip(
            *rows(
                run_sql(
                    archive, f"SELECT comment, positive FROM {common_sql.TRAINING_ROWS}"
                )
            )
        )
        self.labels = np.array(labels)
        self.digits = np.array(
            [int(hashlib.md5(text.encode()).hexdigest()[0], 16) for text in self.texts]
        )
        hashed_tokens_sql = common_sql.explode_hashed_tokens(
            f"(SELECT DISTINCT comment FROM {common_sql.TRAINING_ROWS})"
        )
        buckets_by_text = dict(
            rows(
                run_sql(
                    archive,
                    f"SELECT comment, list(bucket) FROM {hashed_tokens_sql} GROUP BY ALL",
                )
            )
        )
        self.buckets = np.unique(np.concatenate(list(buckets_by_text.values())))
        self.counts = np.zeros((len(labels), len(self.buckets)))
        for row, text in zip(self.counts, self.texts):
            np.add.at(
                row, np.searchsorted(self.buckets, buckets_by_text.get(text, [])), 1
            )

    def features(self, train_mask):
        """Return the training rows' frequent buckets, their IDF, and all rows' TF-IDF with a leading intercept column."""
        doc_freq = (self.counts[train_mask] > 0).sum(axis=0)
        is_frequent = doc_freq >= 5
        idf = np.log((len(self.labels[train_mask]) + 1) / (doc_freq[is_frequent] + 1))
        return (
            self.buckets[is_frequent],
            idf,
            np.column_stack(
                [np.ones(len(self.labels)), self.counts[:, is_frequent] * idf]
            ),
        )

    def loss(self, margins, row_mask=slice(None)):
        return np.logaddexp(0, np.where(self.labels == 1, -margins, margins))[
            row_mask
        ].mean()

    def optimum(self, penalty, train_mask=slice(None)):
        """Return the minimum L2-regularised log loss on the training rows, and all rows' margins at that optimum."""
        _, _, design_matrix = self.features(train_mask)
        train_matrix, weights = design_matrix[train_mask], np.zeros(
            design_matrix.shape[1]
        )
        ridge = np.append(0, np.full(len(weights) - 1, penalty or 1e-9))

        def objective(candidate):
            return (
                self.loss(design_matrix @ candidate, train_mask)
                + ridge @ candidate**2 / 2
            )

        for _ in range(25):
            probs = np.exp(-np.logaddexp(0, -train_matrix @ weights))
            gradient = (
                train_matrix.T @ (probs - self.labels[train_mask]) / len(train_matrix)
                + ridge * weights
            )
            step = np.linalg.solve(
                (train_matrix.T * probs * (1 - probs))
                @ train_matrix
                / len(train_matrix)
                + np.diag(ridge),
                gradient,
            )
            weights = min(
                (weights - step / 2**halvings for halvings in range(8)), key=objective
            )
            if gradient @ step < 1e-12:
                break
        return objective(weights), design_matrix @ weights


TRAINING_PLANS = (
    "export_model_weights",
    "fit_regularised_weights",
    "holdout_predictions",
    "negation_aware_model",
    "cross_validate_penalty",
    "train_other_annotations",
    "four_way_polarity",
    "train_sentiment_model",
    "score_stream_to_store",
    "freshly_trained_shares",
    "stream_model_refresh",
)


@pytest.fixture(scope="module")
def result_of(spark, archive):
    """Look up a training plan's result by name. Plans run concurrently, as each mostly idles between iterations."""
    pool = ThreadPoolExecutor(5)
    futures = {
        name: pool.submit(PLANS[name], spark, archive) for name in TRAINING_PLANS
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def problem(archive):
    return DenseTrainingSet(archive)


def agreement(result, column, expected):
    return np.mean([row[column] == expected[row["comment"]] for row in result])


def assert_consistent_per_comment(result, column):
    assert len({(row["comment"], row[column]) for row in result}) == len(
        {row["comment"] for row in result}
    )


def test_tokens_hash_to_expected_buckets(spark):
    assert_rows(
        features.with_bucket(make_df(spark, zip(TOKEN_BUCKETS), "token string")),
        TOKEN_BUCKETS.items(),
    )


def test_zero_margin_predicts_negative_and_large_margins_do_not_overflow(spark, model):
    comments_df = make_df(
        spark,
        enumerate(["a", None, "bello " * 9000, "brutto " * 9000]),
        "id int, comment string",
    )
    result = rows(
        model.score(comments_df).select("id", "margin", "probability", "prediction")
    )
    assert result == [
        (0, 0, 0.5, 0),
        (1, -0.5, pytest.approx(0.3775407), 0),
        (2, 17999.5, 1, 1),
        (3, -18000.5, 0, 0),
    ]


@pytest.mark.parametrize(
    "table",
    [[(1, 1.0, 1.0), (1, 1.0, 2.0)], [(1, None, 1.0)], [(1, 1.0, float("inf"))]],
)
def test_rejects_invalid_weight_table(spark, table):
    with pytest.raises(ValueError, match="weight table"):
        SentimentModel.from_table(make_df(spark, table, "model_weights"), [])


def test_training_requires_both_classes(spark, tmp_path):
    labelled_df = make_df(
        spark, [("a", "bello", 1), ("b", None, 0), ("c", "brutto", 2)], EXAMPLES_SCHEMA
    )
    with pytest.raises(training.UntrainableError):
        train_and_publish(labelled_df, [], ModelRegistry(spark, str(tmp_path)))


def test_published_model_reloads_and_invalid_model_is_not_published(spark, tmp_path):
    labelled_df = make_df(
        spark,
        [("a", "non bello", 1), ("b", "non brutto", 0)] * 6 + [("c", "raro", 1)],
        EXAMPLES_SCHEMA,
    )
    examples = training.TrainingExamples.prepare(labelled_df, ["non"])
    fitted = training.fit(examples, penalty=0.1)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(
        fitted.model, lambda saved: training.verify_predictions(saved, fitted, examples)
    )
    with pytest.raises(RuntimeError, match="differs"):
        registry.publish(
            replace(fitted.model, intercept=99.0),
            lambda saved: training.verify_predictions(saved, fitted, examples),
        )

    reloaded, version = ModelRegistry(spark, str(tmp_path)).latest()
    assert (version, reloaded.stop_words, list(reloaded.buckets)) == (
        1,
        ("non",),
        [TOKEN_BUCKETS["bello"], TOKEN_BUCKETS["brutto"]],
    )
    assert rows(reloaded.score(labelled_df)) == rows(fitted.model.score(labelled_df))
    assert reloaded.score(labelled_df).where("prediction != positive").isEmpty()


@pytest.mark.parametrize(
    ("name", "penalty"),
    [("export_model_weights", 0), ("fit_regularised_weights", 0.01)],
)
def test_published_weights_converge_to_optimum(result_of, problem, name, penalty):
    buckets, idf, weights = map(np.array, zip(*rows(result_of(name))))
    expected_buckets, expected_idf, design_matrix = problem.features(slice(None))
    assert list(buckets) == [-1, *expected_buckets]
    assert idf == pytest.approx([1, *expected_idf])
    optimal_loss, _ = problem.optimum(penalty)
    actual_loss = (
        problem.loss(design_matrix @ weights) + penalty / 2 * (weights[1:] ** 2).sum()
    )
    assert actual_loss <= (optimal_loss * 1.001 if penalty else optimal_loss + 0.02)


@pytest.mark.parametrize("size", [3_000, 30_000])
def test_rare_words_do_not_slow_regularised_convergence(spark, tmp_path, size):
    # Synthetic comments with a few common words and a long tail of rare ones.
    rng = np.random.default_rng(1)
    word_freqs = np.arange(1, 401) ** -1.8
    word_ids = rng.choice(400, (size, 5), p=word_freqs / word_freqs.sum())
    labels = rng.logistic(size=size) < rng.normal(size=400)[word_ids].sum(axis=1)
    comments = [
        dict(comment=" ".join(map("w{}".format, ids)), positive=int(label))
        for ids, label in zip(word_ids, labels)
    ]

    fitted = training.fit(
        training.TrainingExamples.prepare(
            make_df(spark, comments, EXAMPLES_SCHEMA), []
        ),
        penalty=0.1,
    )
    assert fitted.stages.stages[-1].summary.totalIterations <= 20

    reference = DenseTrainingSet(write_archive(tmp_path, labelled_comments=comments))
    buckets, _, design_matrix = reference.features(slice(None))
    _, margins = reference.optimum(0.1)
    assert list(fitted.model.buckets) == list(buckets)
    assert (
        np.abs(
            design_matrix @ [fitted.model.intercept, *fitted.model.weights] - margins
        ).max()
        < 1e-4
    )


@pytest.fixture(scope="module")
def held_out_verdicts(problem):
    _, margins = problem.optimum(0, problem.digits >= 4)
    return {
        text: margin > 0
        for text, margin, digit in zip(problem.texts, margins, problem.digits)
        if digit < 4
    }


def test_training_accuracy_matches_reference_solver(spark, archive, problem):
    ((row_count, accuracy),) = rows(PLANS["training_accuracy"](spark, archive))
    _, margins = problem.optimum(1e-6)
    assert row_count == len(problem.labels)
    assert accuracy == pytest.approx(
        ((margins > 0) == problem.labels).mean(), abs=0.005
    )


def test_holdout_predictions_agree_with_reference_solver(
    result_of, problem, held_out_verdicts
):
    result = records(result_of("holdout_predictions"))
    holdout_texts = [text for text in problem.texts if text in held_out_verdicts]
    assert Counter(row["comment"] for row in result) == Counter(holdout_texts)
    assert agreement(result, "prediction", held_out_verdicts) >= 0.9
    (accuracy,) = {row["holdout_accuracy"] for row in result}
    assert accuracy == pytest.approx(
        np.mean([row["prediction"] == row["positive"] for row in result])
    )
    assert accuracy >= 0.6


def test_negation_aware_model_against_baseline(result_of, held_out_verdicts):
    comparison_df = result_of("negation_aware_model")
    result = records(comparison_df)
    accuracies = experiments.negation_accuracies(comparison_df).first()
    assert agreement(result, "baseline_prediction", held_out_verdicts) >= 0.9
    assert all(
        row["negated"] == (b"non" in row["comment"].lower().encode().split())
        for row in result
    )
    assert any(
        row["baseline_prediction"] != row["negation_prediction"] for row in result
    )
    assert min(accuracies.baseline_overall, accuracies.negation_overall) >= 0.6


def test_cross_validation_losses_match_reference_solver(result_of, problem):
    result_df = result_of("cross_validate_penalty")
    assert dict(result_df.dtypes)["penalty"] == "decimal(4,3)"
    losses = defaultdict(list)
    for row in records(result_df):
        test_mask = problem.digits % 4 == row["fold"]
        _, margins = problem.optimum(float(row["penalty"]), ~test_mask)
        assert (row["train_rows"], row["test_rows"]) == (
            (~test_mask).sum(),
            test_mask.sum(),
        )
        assert row["log_loss"] == pytest.approx(
            problem.loss(margins, test_mask), rel=0.01
        )
        losses[row["mean_log_loss"], row["chosen"]].append(row["log_loss"])
    assert [chosen for _, chosen in sorted(losses)] == [True, False, False]
    assert all(
        len(fold_losses) == 4 and mean == pytest.approx(np.mean(fold_losses))
        for (mean, _), fold_losses in losses.items()
    )


def test_cross_validation_handles_empty_folds_and_single_class(spark):
    result = records(
        experiments.cross_validate(
            make_df(spark, [("a", "bello", 1)] * 3, EXAMPLES_SCHEMA), []
        )
    )
    assert all((row["log_loss"] is None) == (row["test_rows"] == 0) for row in result)
    assert {str(row["penalty"]) for row in result if row["chosen"]} == {"0.100"}


def test_other_annotation_models_meet_minimum_holdout_auc(result_of, archive):
    result = records(result_of("train_other_annotations"))
    for name in ("subjective", "negative", "ironic"):
        annotation_rows = [row for row in result if row["annotation"] == name]
        holdout_sql = f"SELECT id, comment, {name} FROM labelled_comments WHERE {name} IN (0, 1) AND md5(comment) < '4'"
        assert_rows(
            run_sql(archive, holdout_sql),
            [(row["id"], row["comment"], row["label"]) for row in annotation_rows],
        )
        assert_consistent_per_comment(annotation_rows, "probability")
        pos_probs, neg_probs = (
            np.array(
                [row["probability"] for row in annotation_rows if row["label"] == label]
            )
            for label in (1, 0)
        )
        assert (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2 >= 0.55


def test_four_way_polarity_correlates_with_stored_predictions(result_of, archive):
    polarity_by_id = {
        row["result_id"]: row["polarity"]
        for row in records(result_of("four_way_polarity"))
    }
    preds_by_class = defaultdict(list)
    for row in records(
        run_sql(archive, "FROM scored_comments WHERE comment IS NOT NULL")
    ):
        preds_by_class[polarity_by_id.pop(row["result_id"])].append(row["prediction"])
    assert (
        not polarity_by_id
        and {"positive", "negative", "neutral"} <= preds_by_class.keys()
    )
    assert min(
        len(preds_by_class["positive"]), len(preds_by_class["negative"])
    ) >= 0.15 * sum(map(len, preds_by_class.values()))
    assert (
        np.mean(preds_by_class["positive"]) - np.mean(preds_by_class["negative"])
        >= 0.25
    )


def test_training_job_fits_usable_rows_to_near_optimal_loss(
    result_of, spark, archive, tmp_path
):
    predictions_df = result_of("train_sentiment_model")
    columns = ["file_id", "id", "comment", "positive"]
    result = records(predictions_df)
    usable_df = PLANS["load_training_csv"](spark, archive).where("usable")
    assert rows(predictions_df.select(columns)) == rows(usable_df.select(columns))
    (accuracy,) = {row["training_accuracy"] for row in result}
    assert accuracy == pytest.approx(
        np.mean([(row["probability"] > 0.5) == row["positive"] for row in result])
    )
    assert accuracy >= 0.75

    reference_archive = write_archive(
        tmp_path,
        labelled_comments=result,
        lexicon=records(run_sql(archive, "FROM lexicon")),
    )
    optimal_loss, _ = DenseTrainingSet(reference_archive).optimum(0)
    likelihoods = [
        row["probability"] if row["positive"] else 1 - row["probability"]
        for row in result
    ]
    assert -np.log(likelihoods).mean() <= optimal_loss + 0.02


def test_streaming_predictions_agree_with_batch_scoring(result_of, archive):
    stored_df = result_of("score_stream_to_store")
    expected = run_sql(archive, scoring_sql.SCORED_RECORDS).drop_columns("prediction")
    assert_tables_equal(stored_df.select(expected.column_names), expected)
    result = records(stored_df)
    assert_consistent_batches(result)
    assert_consistent_per_comment(result, "prediction")
    assert {row["batch_id"] for row in result} == {0, 1, 2}
    batch_predictions = {
        row["comment"]: row["prediction"]
        for row in records(result_of("freshly_trained_shares"))
    }
    assert (
        set(batch_predictions.values()) == {0, 1}
        and agreement(result, "prediction", batch_predictions) >= 0.97
    )


def test_stream_switches_model_version_between_batches(result_of, archive):
    result = records(result_of("stream_model_refresh"))
    baseline_predictions = {
        row[:2]: row[-1] for row in rows(run_sql(archive, scoring_sql.SCORED_RECORDS))
    }
    assert sorted(
        (row["partition_no"], row["record_offset"]) for row in result
    ) == sorted(baseline_predictions)
    assert {(row["batch_id"], row["model_version"]) for row in result} == {
        (0, 1),
        (1, 2),
    }
    differing_versions = {
        row["model_version"]
        for row in result
        if row["prediction"]
        != baseline_predictions[row["partition_no"], row["record_offset"]]
    }
    assert differing_versions == {2}
