"""Periodically refreshed aggregates for the dashboard panels."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.functions import ratios, times
from plaudit.operators import shares, terms
from plaudit.operators.scaling import get_time_bounds
from plaudit.session import cached
from plaudit.sinks.tables import KeyedTable
from plaudit.streaming import runner

REFRESH_INTERVAL = "60 seconds"

_PANELS_SCHEMA = f"panel string, item string, caption string, {schemas.SENTIMENT_SHARE_FIELDS}, as_of timestamp"


def build_panels(recent_df: DataFrame, num_top_terms: int = 100) -> DataFrame:
    """Compute sentiment shares for four panels: ``total``, per ``video``, per ``minute`` and per top ``term``."""

    def build_panel(
        name: str, counts_df: DataFrame, item: Column, caption: Column | None = None
    ) -> DataFrame:
        caption = item if caption is None else F.coalesce(caption, item)
        return counts_df.select(
            F.lit(name).alias("panel"),
            item.alias("item"),
            caption.alias("caption"),
            *ratios.share_columns(),
        )

    minute = times.period_start("created_at", times.MINUTE).alias("minute")
    panel_dfs = [
        build_panel("total", shares.count_by_sentiment(recent_df, []), F.lit("all")),
        build_panel(
            "video",
            shares.compute_current_shares(recent_df),
            F.col("video_id"),
            F.col("video_title"),
        ),
        build_panel(
            "minute",
            shares.count_by_sentiment(recent_df, [minute]),
            times.iso_seconds("minute"),
        ),
        build_panel(
            "term", terms.get_top_terms(recent_df, num_top_terms), F.col("term")
        ),
    ]
    return reduce(DataFrame.unionByName, panel_dfs)


class Dashboard:
    """Maintains a table of all panels over the last ``minutes``. Each refresh replaces them atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        minutes: int = shares.DASHBOARD_WINDOW_MINUTES,
    ) -> None:
        self.table = KeyedTable(spark, path, _PANELS_SCHEMA, ["panel", "item"])
        self.minutes = minutes

    def refresh(self, scored_df: DataFrame, label: str | None = None) -> None:
        """Recompute the panels for the time window ending at the latest comment."""
        _, as_of = get_time_bounds(scored_df, "created_at")
        with cached(
            scored_df.where(shares.is_recent(as_of, self.minutes))
        ) as recent_df:
            self.table.replace(
                build_panels(recent_df).withColumn("as_of", as_of), label
            )

    def start(
        self,
        read_scored: Callable[[], DataFrame],
        checkpoint: str,
        every: str | None = REFRESH_INTERVAL,
    ) -> StreamingQuery:
        """Refresh from ``read_scored()`` at each trigger interval, or once if ``every`` is None."""
        trigger_df = (
            self.table.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return runner.start(
            trigger_df,
            lambda _, batch: self.refresh(read_scored(), batch.label),
            checkpoint,
            every,
        )
