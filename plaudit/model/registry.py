"""A directory-based model registry with monotonically increasing version numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plaudit.model.classifier import SentimentModel, read_weights
from plaudit.sinks.segments import SegmentStore, generate_label


class ModelRelease(NamedTuple):
    """A model and the version under which its predictions are stored."""

    model: SentimentModel
    version: int = 1


class ModelRegistry:
    """An append-only store of model versions, so every stored prediction can be traced to its model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = SegmentStore(spark, path)
        self._loaded: ModelRelease | None = None

    def publish(
        self,
        model: SentimentModel,
        check: Callable[[SentimentModel], None] | None = None,
    ) -> ModelRelease:
        """Save ``model`` as the next version. Versions start at 1.

        ``check`` validates the model after it is reloaded from storage. If it raises, nothing is published.
        """

        def save_and_validate(model_dir: str, _version: int) -> None:
            model.save(self.spark, model_dir)
            if check:
                check(SentimentModel.load(self.spark, model_dir))

        self._loaded = ModelRelease(
            model, self._folder.publish(generate_label(), save_and_validate).number
        )
        return self._loaded

    def weights(self, version: int) -> DataFrame:
        """Read the stored ``(bucket, idf, weight)`` table for ``version``."""
        path_by_version = {
            segment.number: segment.path for segment in self._folder.segments()
        }
        return read_weights(self.spark, path_by_version[version])

    def latest(self) -> ModelRelease:
        """Return the latest release. It is cached and reloaded only when the version changes."""
        segments = self._folder.segments()
        if not segments:
            raise FileNotFoundError(
                f"no model has been published in {self._folder.path}"
            )
        latest_segment = segments[-1]
        if self._loaded is None or self._loaded.version != latest_segment.number:
            self._loaded = ModelRelease(
                SentimentModel.load(self.spark, latest_segment.path),
                latest_segment.number,
            )
        return self._loaded
