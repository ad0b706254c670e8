"""Incrementally maintained tables.

For all three tables, loads are idempotent and can be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.functions import ratios
from plaudit.operators.collect import (
    flatten_comments,
    flatten_videos,
    filter_successful_responses,
)
from plaudit.operators.merging import add, merge_rows, prefilter_by_keys
from plaudit.operators.scaling import top_n_per_group
from plaudit.operators.shares import filter_has_video
from plaudit.session import materialize
from plaudit.sinks.tables import KeyedTable


class VideoCatalog:
    """Catalog of every video that has appeared on a chart, with its latest title and chart history."""

    _SCHEMA = """
        video_id string, charts bigint, regions bigint, best_rank int, first_seen timestamp, last_seen timestamp,
        titled struct<charted_at timestamp, chart_id bigint, height int, video_title string>"""
    _SIGHTINGS = "chart_id bigint, video_id string, region_code string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, ["video_id"])

    def read(self) -> DataFrame:
        """Return one row per video."""
        history_columns = ["charts", "regions", "best_rank", "first_seen", "last_seen"]
        return self._table.read().select(
            "video_id", "titled.video_title", *history_columns
        )

    def merge(self, charts: DataFrame) -> None:
        """Upsert videos from chart responses, using the ``sightings`` side table to detect new charts and regions."""
        existing_entries = self._table.read_side("sightings", self._SIGHTINGS)
        new_charts = filter_successful_responses(charts).join(
            prefilter_by_keys(existing_entries, charts, ["chart_id"]),
            "chart_id",
            "left_anti",
        )
        new_entries = materialize(
            flatten_videos(new_charts).where(F.col("video_id").isNotNull())
        )
        join_keys = ["video_id", "region_code"]
        existing_pairs = (
            prefilter_by_keys(existing_entries, new_entries, join_keys)
            .select(join_keys)
            .distinct()
        )
        new_pairs = (
            new_entries.select(join_keys)
            .dropna()
            .distinct()
            .join(existing_pairs, join_keys, "left_anti")
        )
        new_region_counts = new_pairs.groupBy("video_id").agg(
            F.count("*").alias("regions")
        )
        title_struct = F.struct(
            "charted_at",
            "chart_id",
            (-F.col("chart_pos")).alias("height"),
            "video_title",
        )
        videos = (
            new_entries.groupBy("video_id")
            .agg(
                F.count_distinct("chart_id").alias("charts"),
                (F.min("chart_pos") + 1).alias("best_rank"),
                F.min("charted_at").alias("first_seen"),
                F.max("charted_at").alias("last_seen"),
                F.max(F.when(F.col("video_title").isNotNull(), title_struct)).alias(
                    "titled"
                ),
            )
            .join(new_region_counts, "video_id", "left")
            .fillna({"regions": 0})
        )
        merge_rules = {
            "charts": add,
            "regions": add,
            "best_rank": F.least,
            "first_seen": F.least,
            "last_seen": F.greatest,
            "titled": F.greatest,
        }
        self._table.upsert(
            merge_rows(self._table.read(), videos, self._table.keys, merge_rules),
            sides={"sightings": new_entries.select(*existing_entries.columns)},
        )


class CommentCatalog:
    """Catalog of collected comments, deduplicated by video, publish time and text."""

    _SCHEMA = """
        video_id string, published_at string, comment string,
        responses bigint, first_response_id bigint, last_response_id bigint"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, self._SCHEMA, ["video_id", "published_at", "comment"]
        )

    def read(self) -> DataFrame:
        """Return one row per comment, with the count and id range of the responses that contained it."""
        return self._table.read()

    def merge(self, responses: DataFrame) -> None:
        """Upsert comments from thread responses, skipping response ids recorded by earlier loads.

        Partitioning by response lets each task deduplicate the comments within a response locally.
        """
        processed_ids = prefilter_by_keys(
            self._table.read_side("responses", "response_id bigint"),
            responses,
            ["response_id"],
        )
        new_responses = filter_has_video(filter_successful_responses(responses)).join(
            processed_ids, "response_id", "left_anti"
        )
        comments = (
            flatten_comments(new_responses.repartition("response_id"))
            .dropna(subset=["published_at", "comment"])
            .groupBy(self._table.keys)
            .agg(
                F.count_distinct("response_id").alias("responses"),
                F.min("response_id").alias("first_response_id"),
                F.max("response_id").alias("last_response_id"),
            )
        )
        merge_rules = {
            "responses": add,
            "first_response_id": F.least,
            "last_response_id": F.greatest,
        }
        self._table.upsert(
            merge_rows(self.read(), comments, self._table.keys, merge_rules),
            sides={"responses": new_responses.select("response_id")},
        )


class LatestShares:
    """Serving table with each video's sentiment shares from the latest batch that contains it."""

    _SCHEMA = f"video_id string, batch_no bigint, last_comment_at timestamp, {schemas.SENTIMENT_SHARE_FIELDS}"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, ["video_id"])

    def read(self) -> DataFrame:
        """Return one row per video."""
        return self._table.read()

    def merge(self, scored: DataFrame) -> None:
        """Upsert shares from complete batches of scored comments. An older batch never overwrites a newer one."""
        batch_stats = (
            filter_has_video(scored)
            .groupBy("video_id", "batch_no")
            .agg(
                F.max("created_at").alias("last_comment_at"),
                *ratios.count_predictions(),
            )
        )
        latest = materialize(
            top_n_per_group(
                batch_stats, ["video_id"], [F.desc("batch_no")], 1, "recency"
            )
        )
        existing = prefilter_by_keys(self.read(), latest, ["video_id"]).select(
            "video_id", F.col("batch_no").alias("stored_batch")
        )
        is_newer = F.col("stored_batch").isNull() | (
            F.col("batch_no") > F.col("stored_batch")
        )
        updates = latest.join(existing, "video_id", "left").where(is_newer)
        self._table.upsert(
            updates.select(
                "video_id", "batch_no", "last_comment_at", *ratios.share_columns()
            )
        )
