"""Plans that validate the training labels, and train and evaluate classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.jobs.training import load_records, run_training, train_and_publish
from plaudit.model import evaluation, experiments
from plaudit.model.registry import ModelRegistry
from plaudit.plans import inputs
from plaudit.session import new_scratch_path
from plaudit.sources.archive import read_table, read_text_table


def load_training_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Load the annotated CSV files into training and quarantine tables, and return all records."""
    return load_records(
        inputs.read_csv_records(spark, archive),
        new_scratch_path(spark, "training-records"),
    ).drop("reason")


def validate_training_labels(spark: SparkSession, archive: str) -> DataFrame:
    """Report class balance, missing and invalid values, and ids with conflicting labels for each annotation."""
    return evaluation.label_quality(read_table(spark, archive, "labelled_comments"))


def train_sentiment_model(spark: SparkSession, archive: str) -> DataFrame:
    """Train a model on the CSV files, save it and return its predictions on the training set."""
    scratch_dir = new_scratch_path(spark, "training")
    registry = ModelRegistry(spark, f"{scratch_dir}/models")
    records_df = inputs.read_csv_records(spark, archive)
    stop_words = inputs.stop_words(spark, archive)
    run = run_training(records_df, stop_words, f"{scratch_dir}/records", registry)
    return run.scored.select(
        "file_id",
        "id",
        "comment",
        "positive",
        "probability",
        "prediction",
        "training_accuracy",
    )


def _train_and_publish_weights(
    spark: SparkSession, archive: str, penalty: float
) -> DataFrame:
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    training_df = inputs.training_rows(spark, archive).select("comment", "positive")
    run = train_and_publish(
        training_df, inputs.stop_words(spark, archive), registry, penalty
    )
    return registry.weights(run.release.version).withColumn(
        "bucket", F.col("bucket").cast("int")
    )


def export_model_weights(spark: SparkSession, archive: str) -> DataFrame:
    """Fit the classifier on the labelled comments and publish it as a weight table."""
    return _train_and_publish_weights(spark, archive, penalty=0.0)


def fit_regularised_weights(spark: SparkSession, archive: str) -> DataFrame:
    """Return the weight table fitted with L2 regularisation, which stabilises the weights of rare tokens."""
    return _train_and_publish_weights(spark, archive, experiments.DEFAULT_PENALTY)


def holdout_predictions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the classifier's predictions and accuracy on a 25% holdout set."""
    return experiments.evaluate_holdout(
        inputs.training_rows(spark, archive), inputs.stop_words(spark, archive)
    )


def cross_validate_penalty(spark: SparkSession, archive: str) -> DataFrame:
    """Select the best of three regularisation penalties by four-fold cross-validation."""
    return experiments.cross_validate(
        inputs.training_rows(spark, archive), inputs.stop_words(spark, archive)
    )


def train_other_annotations(spark: SparkSession, archive: str) -> DataFrame:
    """Train classifiers for the subjective, negative and ironic annotations and return their holdout predictions."""
    labelled_df = read_text_table(spark, archive, "labelled_comments")
    annotations = ("subjective", "negative", "ironic")
    return experiments.evaluate_holdout_per_annotation(
        labelled_df, inputs.stop_words(spark, archive), annotations
    )


def four_way_polarity(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each stored comment as positive, negative, mixed or neutral."""
    classified_df = experiments.with_four_way_polarity(
        inputs.read_comment_texts(spark, archive),
        inputs.training_rows(spark, archive),
        inputs.stop_words(spark, archive),
    )
    return classified_df.select("result_id", "video_id", "polarity")


def negation_aware_model(spark: SparkSession, archive: str) -> DataFrame:
    """Compare holdout predictions with and without the Italian negation "non" as a stop word."""
    return experiments.compare_negation_handling(
        inputs.training_rows(spark, archive), inputs.stop_words(spark, archive)
    )


def _score_training_rows(spark: SparkSession, archive: str) -> DataFrame:
    return inputs.load_saved_model(spark, archive).score(
        inputs.training_rows(spark, archive)
    )


def saved_model_accuracy_by_slice(spark: SparkSession, archive: str) -> DataFrame:
    """Return the saved model's confusion matrix, overall and by subjective, negative and ironic slice."""
    return evaluation.confusion_by_slice(_score_training_rows(spark, archive))


def saved_model_roc_curve(spark: SparkSession, archive: str) -> DataFrame:
    """Return the saved model's full ROC curve and AUC, for tuning the decision threshold."""
    return evaluation.roc_curve(_score_training_rows(spark, archive))


def saved_model_calibration(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the saved model's predicted probabilities with the observed positive rate."""
    return evaluation.calibration(_score_training_rows(spark, archive))
