"""Store archived comments with their per-batch sentiment shares, and rescore them with a new model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.functions.times import iso_seconds
from plaudit.model.classifier import SentimentModel
from plaudit.operators.scaling import repartition_if_small
from plaudit.operators.shares import count_by_sentiment, with_shares
from plaudit.session import run_in_parallel, materialize
from plaudit.sinks.tables import BatchTable

_RESULTS_SCHEMA = (
    f"result_id bigint, batch_no bigint, {schemas.RESULT}, original_prediction double"
)
_GROUP_KEYS = ["batch_no", "video_id"]


def batch_counts(scored: DataFrame) -> DataFrame:
    """Return materialized sentiment counts per batch and video. Comments without a video are grouped under null."""
    return materialize(count_by_sentiment(scored, _GROUP_KEYS))


def build_batch_results(
    scored: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return each comment that has a video, with the video's per-batch shares and ``created_at`` as an ISO string."""
    return with_shares(scored, _GROUP_KEYS, counts).withColumn(
        "created_at", iso_seconds("created_at")
    )


class ResultArchive:
    """Result and reject tables for archived comments, both partitioned by ``batch_no``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.results = BatchTable(
            spark, f"{path}/results", _RESULTS_SCHEMA, ["batch_no"]
        )
        self.rejects = BatchTable(
            spark,
            f"{path}/rejects",
            f"{schemas.SCORED_COMMENTS}, reason string",
            ["batch_no"],
        )

    def store(self, scored: DataFrame) -> None:
        """Write complete batches, overwriting only their partitions in both tables. Comments without a video are rejected."""
        counts = batch_counts(scored)
        is_missing_video = F.col("video_id").isNull()
        results = build_batch_results(scored, counts).withColumn(
            "original_prediction", F.col("prediction")
        )
        rejects = scored.where(is_missing_video).withColumn("reason", F.lit("no_video"))
        batch_flags = counts.groupBy("batch_no").agg(
            F.every(is_missing_video).alias("all"),
            F.some(is_missing_video).alias("some"),
        )
        writes = [
            partial(
                self.results.write, results, emptied=batch_flags.where(F.col("all"))
            ),
            partial(
                self.rejects.write, rejects, emptied=batch_flags.where(~F.col("some"))
            ),
        ]
        run_in_parallel(scored.sparkSession, writes)

    def rescore(self, model: SentimentModel) -> None:
        """Recompute all predictions and per-batch shares. Rows with a null comment keep their prediction.

        ``original_prediction`` is never changed, so rescoring is idempotent. The new rows are
        materialized before the table is overwritten, so no task reads a replaced file.
        """
        scored = model.score(
            repartition_if_small(self.results.read()).withColumnRenamed(
                "prediction", "stored"
            )
        )
        prediction = F.when(F.col("comment").isNull(), F.col("stored")).otherwise(
            F.col("prediction")
        )
        passthrough_columns = [
            "result_id",
            *_GROUP_KEYS,
            "created_at",
            "video_title",
            "comment",
            "original_prediction",
        ]
        self.results.write(
            with_shares(
                materialize(
                    scored.select(*passthrough_columns, prediction.alias("prediction"))
                ),
                _GROUP_KEYS,
            )
        )
