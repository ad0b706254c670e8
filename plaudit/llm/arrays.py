"""SQL array expressions shared by several operators.

An expression inside a lambda is evaluated once per element, so pass columns, not expensive expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def slice_array(items: Column, start: Column, length: Column | int) -> Column:
    """Return up to ``length`` items from index ``start``. Inside a lambda, ``slice`` would copy the whole array each time."""
    return F.transform(
        index_range(F.least(F.lit(length), F.size(items) - start)),
        lambda i: items[start + i],
    )


def window_hashes(items: Column, width: int) -> Column:
    """Return the ``xxhash64`` of each sliding window of ``width`` items, in order; equal to hashing it as an array."""
    num_windows = F.greatest(F.size(items) - width + 1, F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(items, offset + 1, num_windows) for offset in range(width))
    )
    return F.transform(windows, lambda window: F.xxhash64(window))


def total(values: Column) -> Column:
    """Return the sum of an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
