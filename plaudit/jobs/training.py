"""Load labelled records, then train and publish a model."""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.model import evaluation, training
from plaudit.model.registry import ModelRegistry, ModelRelease
from plaudit.sinks.segments import SegmentStore, generate_label

logger = logging.getLogger(__name__)


class TrainingRun(NamedTuple):
    """The published model, its training accuracy and the scored training rows."""

    release: ModelRelease
    accuracy: float
    scored: DataFrame


def load_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Validate typed CSV records, split them into training and quarantine partitions, and read both back.

    A single pass writes the partitions ``use=training`` and ``use=quarantine`` to a new subdirectory.
    Quarantined records have a ``reason``: no_label, illegal_label or no_comment.
    """
    reason = (
        F.when(F.col("positive").isNull(), "no_label")
        .when(~F.col("positive").isin(0, 1), "illegal_label")
        .when(F.col("comment").isNull(), "no_comment")
    )
    partition_value = F.when(F.col("reason").isNull(), "training").otherwise(
        "quarantine"
    )
    validated = records.withColumn("reason", reason).withColumn("use", partition_value)
    spark = records.sparkSession
    writer = validated.write.partitionBy("use")
    segment = SegmentStore(spark, output_dir).publish(
        generate_label(), lambda path, _: writer.parquet(path)
    )
    stored = spark.read.schema(validated.schema).parquet(segment.path)
    return stored.select(
        *records.columns, (F.col("use") == "training").alias("usable"), "reason"
    )


def train_and_publish(
    labelled: DataFrame,
    stop_words: Collection[str],
    registry: ModelRegistry,
    penalty: float = 0.0,
) -> TrainingRun:
    """Fit the classifier on the ``positive`` label and publish it as the registry's next version.

    The model becomes visible only after the reloaded copy has reproduced MLlib's predictions.
    """
    examples = training.TrainingExamples.prepare(training.usable(labelled), stop_words)
    fitted = training.fit(examples, penalty=penalty)
    release = registry.publish(
        fitted.model,
        check=lambda reloaded: training.verify_predictions(reloaded, fitted, examples),
    )
    scored, accuracy = evaluation.with_accuracy(
        fitted.model.score_counts(examples.rows), "training_accuracy"
    )
    logger.info(
        "published model version %d with training accuracy %.4f",
        release.version,
        accuracy,
    )
    return TrainingRun(release, accuracy, scored.drop("term_counts"))


def run_training(
    records: DataFrame,
    stop_words: Collection[str],
    output_dir: str,
    registry: ModelRegistry,
    penalty: float = 0.0,
) -> TrainingRun:
    """Run the training job: :func:`load_records` into ``output_dir``, then :func:`train_and_publish`."""
    valid_records = (
        load_records(records, output_dir).where("usable").select(*records.columns)
    )
    return train_and_publish(valid_records, stop_words, registry, penalty)
