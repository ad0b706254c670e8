"""Merge an incremental batch into stored aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.scaling import broadcast_if_small
from plaudit.session import materialize

MergeRule = Callable[[Column, Column], Column]


def add(stored: Column, new: Column) -> Column:
    """Merge counts by adding them, treating a null stored value as zero."""
    return F.zeroifnull(stored) + new


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key hash appears in ``batch``, which must be cheap to re-read.

    For a typical batch the key hashes are broadcast, so the stored rows are filtered map-side and
    only candidate matches reach a later shuffle. Hash collisions can cause false positives.
    """
    key_hashes = broadcast_if_small(batch.select(F.xxhash64(*keys).alias("_touched")))
    return stored.join(key_hashes, F.xxhash64(*keys) == F.col("_touched"), "left_semi")


def merge_rows(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, MergeRule],
) -> DataFrame:
    """Return the rows of ``new``, merging each column with its stored value using ``rule(stored, new)``.

    Both sides have one row per key, so the join cannot be skewed. The stored side keeps growing, so
    it is reduced with :func:`prefilter_by_keys` and never broadcast. For a new key the stored value
    is null, which :func:`add`, ``least`` and ``greatest`` all ignore.
    """
    new = materialize(new)
    existing = prefilter_by_keys(stored, new, keys).select(
        *keys, *(F.col(name).alias(f"_{name}") for name in rules)
    )
    merged_cols = (
        rule(F.col(f"_{name}"), F.col(name)).alias(name) for name, rule in rules.items()
    )
    return new.join(existing.hint("merge"), list(keys), "left").select(
        *keys, *merged_cols
    )
