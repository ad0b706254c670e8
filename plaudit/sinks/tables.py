"""Schema-enforced Parquet tables: one partitioned by batch, and one that supports upserts by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit import filesystem
from plaudit.operators.scaling import TimeRange, broadcast_if_small, top_n_per_group
from plaudit.session import run_in_parallel
from plaudit.sinks.segments import Segment, SegmentStore, generate_label, read_paths

# Optional boolean tombstone column in an upsert: true deletes the row with that key.
REMOVED = "removed"

_SNAPSHOT_PREFIX = "full-"
_DELTA_PREFIX = "changes-"
_MERGED_PREFIX = "merged-"

# Compaction rewrites the whole table only once the deltas reach this fraction of the snapshot's size in bytes.
_REWRITE_THRESHOLD = 0.25


class SchemaMismatchError(ValueError):
    """Raised when a directory or DataFrame does not match the table's declared schema."""


class _BaseTable:
    """A table directory that stores its schema and keys, and is created if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._create()

    def _create(self) -> None:
        schema_path = f"{self.path}/_schema.txt"
        if not filesystem.exists(self.spark, schema_path) and filesystem.list_names(
            self.spark, self.path
        ):
            raise SchemaMismatchError(
                f"{self.path} already holds files that are not this table"
            )
        expected_schema = "".join(
            f"{name} {dtype}\n" for name, dtype in self.types.items()
        )
        expected_schema += f"by {', '.join(self.keys)}\n"
        stored_schema = filesystem.get_or_create_text_file(
            self.spark, schema_path, expected_schema
        )
        if stored_schema != expected_schema:
            raise SchemaMismatchError(
                f"{self.path} was created with another schema:\n{stored_schema}"
            )

    def _conform(self, df: DataFrame, omit: Sequence[str] = ()) -> list[str]:
        """Validate ``df`` against the table schema and return the column names in order, excluding ``omit``."""
        actual_types = dict(df.dtypes)
        columns = [name for name in self.types if name not in omit]
        mismatched = [
            f"{name} {self.types[name]}"
            for name in columns
            if actual_types.get(name) != self.types[name]
        ]
        if mismatched:
            raise SchemaMismatchError(
                f"rows for {self.path} lack the columns: {', '.join(mismatched)}"
            )
        return columns


class BatchTable(_BaseTable):
    """A table partitioned by ``keys``, with one partition per batch. Writing a batch leaves the others unchanged."""

    def write(self, df: DataFrame, emptied: DataFrame | None = None) -> None:
        """Overwrite every batch partition present in ``df``.

        ``emptied`` contains the keys of the partitions to truncate.
        Rebalancing writes a small batch as one file and splits a large one across many tasks.
        """
        rebalanced_df = df.select(self._conform(df)).hint("rebalance", *self.keys)
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        existing_partitions = set(filesystem.list_names(self.spark, self.path))
        writer.partitionBy(*self.keys).parquet(self.path)
        if emptied is not None and existing_partitions:
            for batch_key in emptied.select(self.keys).toLocalIterator():
                if f"{self.keys[0]}={batch_key[0]}" in existing_partitions:
                    self.write_batch(df.limit(0), batch_key)

    def _folder(self, batch_key: Sequence[object]) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{key}={value}"
                    for key, value in zip(self.keys, batch_key, strict=True)
                ),
            ]
        )

    def write_batch(self, df: DataFrame, batch_key: Sequence[object]) -> None:
        """Overwrite the partition for ``batch_key`` with ``df``, without a shuffle."""
        df.select(self._conform(df, omit=self.keys)).write.mode("overwrite").parquet(
            self._folder(batch_key)
        )

    def holds_batch(self, batch_key: Sequence[object]) -> bool:
        """Return whether :meth:`write_batch` has completed for this batch."""
        return filesystem.exists(self.spark, f"{self._folder(batch_key)}/_SUCCESS")

    def read_batch(self, *batch_keys: Sequence[object]) -> DataFrame:
        """Read the given existing batches without listing the other partitions."""
        if not batch_keys:
            return read_paths(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_keys)).select(*self.types)

    def read(self) -> DataFrame:
        """Read the whole table. Filters on the key columns use partition pruning."""
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.types)
        )


class KeyedTable(_BaseTable):
    """A merge-on-read table with primary key ``keys``, updated through atomic, labelled versions.

    An upsert writes only the changed rows as a delta, and reads return the latest row per key.
    After ``compact_after`` upserts, the next one compacts the deltas to bound the read cost;
    it rewrites the whole table only if they have reached a quarter of the snapshot's size. A version
    can include *side tables*: append-only rows committed atomically with it. Writes with an
    already committed label are skipped, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self.compact_after = compact_after
        self._versions = SegmentStore(spark, path)

    def holds(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(
            version.label.partition("-")[2] == label
            for version in self._versions.segments()
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._current(self._live_versions())

    def read_side(
        self, name: str, schema: str, time_range: TimeRange | None = None
    ) -> DataFrame:
        """Read a side table from all versions, or those that may overlap ``time_range``. Each must include it."""
        return read_paths(
            self.spark,
            [
                f"{version.path}/{name}"
                for version in self._versions.segments(time_range)
            ],
            schema,
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(_SNAPSHOT_PREFIX, label, {"rows": df.select(self._conform(df))})

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        sides: Mapping[str, DataFrame] | None = None,
        period: TimeRange | None = None,
    ) -> None:
        """Insert or update one row per key, or delete it where the ``removed`` column is true.

        ``period`` is the time range covered by the side tables in ``sides``.
        """
        is_removed = (
            F.col(REMOVED).eqNullSafe(True) if REMOVED in df.columns else F.lit(False)
        )
        changes_df = df.select(*self._conform(df), is_removed.alias(REMOVED))
        live_versions = self._live_versions()
        if not live_versions:
            prefix = _SNAPSHOT_PREFIX
            output_df = changes_df.where(~F.col(REMOVED)).drop(REMOVED)
        elif len(live_versions) <= self.compact_after:
            prefix, output_df = _DELTA_PREFIX, changes_df
        elif self._bytes(live_versions[1:]) < _REWRITE_THRESHOLD * self._bytes(
            live_versions[:1]
        ):
            prefix = _MERGED_PREFIX
            output_df = self._newest_changes(live_versions, changes_df)
        else:
            prefix = _SNAPSHOT_PREFIX
            output_df = self._current(live_versions, changes_df)
        self._commit(prefix, label, {"rows": output_df, **(sides or {})}, period)

    def _bytes(self, versions: Sequence[Segment]) -> int:
        return sum(
            filesystem.size(self.spark, f"{version.path}/rows") for version in versions
        )

    def _commit(
        self,
        prefix: str,
        label: str | None,
        outputs: Mapping[str, DataFrame],
        period: TimeRange | None = None,
    ) -> None:
        def write_outputs(staging_dir: str, _segment_number: int) -> None:
            run_in_parallel(
                self.spark,
                [
                    partial(df.write.parquet, f"{staging_dir}/{name}")
                    for name, df in outputs.items()
                ],
            )

        if label is None or not self.holds(label):
            self._versions.publish(
                prefix + (label or generate_label()), write_outputs, period
            )

    def _live_versions(self) -> list[Segment]:
        """Return the latest snapshot and subsequent deltas, excluding deltas superseded by compaction."""
        live_versions: list[Segment] = []
        for version in self._versions.segments():
            num_retained = (
                0
                if version.label.startswith(_SNAPSHOT_PREFIX)
                else (
                    1
                    if version.label.startswith(_MERGED_PREFIX)
                    else len(live_versions)
                )
            )
            live_versions[num_retained:] = [version]
        return live_versions

    def _layers(
        self, live_versions: Sequence[Segment], *pending_dfs: DataFrame
    ) -> DataFrame:
        """Union all deltas since the snapshot, adding a ``_layer`` sequence number that is higher for newer deltas."""
        delta_schema = f"{self.schema}, {REMOVED} boolean"
        delta_dfs = [
            *(
                read_paths(self.spark, [f"{version.path}/rows"], delta_schema)
                for version in live_versions[1:]
            ),
            *pending_dfs,
        ]
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)),
        )

    def _newest_changes(
        self, live_versions: Sequence[Segment], *pending_dfs: DataFrame
    ) -> DataFrame:
        changes_df = self._layers(live_versions, *pending_dfs)
        if len(live_versions) + len(pending_dfs) > 2:
            changes_df = top_n_per_group(
                changes_df, self.keys, [F.desc("_layer")], 1, "_age"
            )
        return changes_df.select(*self.types, REMOVED)

    def _current(
        self, live_versions: Sequence[Segment], *pending_dfs: DataFrame
    ) -> DataFrame:
        """Merge the snapshot with the latest change for each key, dropping deleted rows.

        When the deltas are small, their keys are broadcast to avoid shuffling the snapshot.
        """
        snapshot_df = read_paths(
            self.spark,
            [f"{version.path}/rows" for version in live_versions[:1]],
            self.schema,
        )
        if len(live_versions) + len(pending_dfs) < 2:
            return snapshot_df
        changed_keys_df = self._layers(live_versions, *pending_dfs).select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        unchanged_df = snapshot_df.join(
            broadcast_if_small(changed_keys_df), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(
            self._newest_changes(live_versions, *pending_dfs)
            .where(~F.col(REMOVED))
            .drop(REMOVED)
        )
