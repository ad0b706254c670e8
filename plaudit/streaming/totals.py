"""Running sentiment shares, maintained in Spark's state store.

Partial aggregation before the shuffle limits skew: a popular video sends only a few rows to its
state partition. Each micro-batch upserts only the groups that changed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.functions import ratios
from plaudit.model.classifier import SentimentModel
from plaudit.operators.records import accepted, parse_topic_records
from plaudit.sinks.tables import KeyedTable
from plaudit.sources.topics import Topic
from plaudit.streaming import runner


class RunningShares:
    """Maintains per-video sentiment shares over the full history of the comment topic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"video_id string, last_appended_at timestamp, {schemas.SENTIMENT_SHARE_FIELDS}"
        self.table = KeyedTable(spark, path, schema, ["video_id"])

    def start(
        self,
        topic: Topic,
        model: SentimentModel,
        checkpoint: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Score ``topic`` from the earliest offset and update the table after every micro-batch."""
        totals_df = (
            model.score(accepted(parse_topic_records(topic.subscribe(checkpoint))))
            .groupBy("video_id")
            .agg(
                F.max("appended_at").alias("last_appended_at"),
                *ratios.count_predictions(),
            )
            .select("video_id", "last_appended_at", *ratios.share_columns())
        )
        return runner.start_aggregation(
            totals_df, self.table, checkpoint, every, state_partitions
        )
