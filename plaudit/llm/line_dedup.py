"""Deduplicate runs of consecutive lines using winnowing (Schleimer et al., 2003).

1. Hash every line. Each window is the shortest sequence from a given line that meets the run
   threshold, and its minimum hash is a fingerprint. Every duplicate run contains a full window, so
   all its occurrences are guaranteed to share a fingerprint.
2. Join positions on fingerprint, dropping those whose fingerprint is unique.
3. Extend each match left and right, then regroup by the hash of each extension. Pairwise comparison
   would be quadratic for common lines, and comparing only with the first occurrence would miss runs
   shared by later documents.
4. Remove all but the first occurrence of each extension. Extensions overlap, so together they cover
   the entire duplicate run.

Only 64-bit hashes and line numbers are shuffled until the deletions are joined back to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.arrays import WORD_PATTERN, index_range, slice_array, total
from plaudit.llm.corpus import document_key, unique_column_name
from plaudit.operators.scaling import materialize_lookup, join_group_aggregates
from plaudit.session import materialize


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a run: at least ``lines`` lines or at least ``words`` words.

    The defaults catch a single boilerplate line but ignore short headings or replies that recur by chance.
    """

    lines: int = 3
    words: int = 5

    def __post_init__(self) -> None:
        if self.lines < 1 or self.words < 1:
            raise ValueError("a run needs at least one line and one word")

    @property
    def extension(self) -> int:
        """Maximum lines per extension. At least two, so that blank lines inside a run are covered."""
        return max(self.lines, 2)

    def reached_by(self, segment: Column) -> Column:
        """Check whether an array of hashed lines meets the threshold."""
        return (F.size(segment) >= self.lines) | (total(segment["words"]) >= self.words)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and ``lines``: the hash, line number and word count of each line containing a word."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r"))
        word_count = F.regexp_count(line, F.lit(WORD_PATTERN))
        return F.struct(
            F.xxhash64(trimmed).alias("hash"),
            line_number.alias("number"),
            word_count.alias("words"),
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), hash_line), lambda line: line["words"] > 0
    )
    valid_docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return valid_docs.select(document_key().alias("doc"), lines.alias("lines"))


def _winnow(hashed_docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return one row per window minimum, with its context lines (``around``) and its index in them (``centre``)."""
    lines = F.col("lines")

    def find_shortest_run(lookahead: Column) -> Column:
        prefixes = (
            F.slice(lookahead, 1, length) for length in range(1, threshold.lines + 1)
        )
        return F.coalesce(
            *(
                F.when(threshold.reached_by(prefix), prefix["hash"])
                for prefix in prefixes
            )
        )

    def find_min_index(window: Column, start: Column) -> Column:
        return (start + F.array_position(window, F.array_min(window)) - 1).cast("int")

    def build_fingerprint(idx: Column) -> Column:
        centre = F.least(idx, F.lit(threshold.extension - 1))
        context = slice_array(lines, idx - centre, centre + threshold.extension)
        return F.struct(
            lines[idx]["hash"].alias("fingerprint"),
            context.alias("around"),
            centre.alias("centre"),
        )

    windows = F.transform(
        F.transform(lines, lambda _, start: slice_array(lines, start, threshold.lines)),
        find_shortest_run,
    )
    min_indices = F.array_distinct(
        F.array_compact(F.transform(windows, find_min_index))
    )
    return hashed_docs.select(
        "doc", F.inline(F.transform(min_indices, build_fingerprint))
    )


def _extend_matches(matches: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return every run of up to ``threshold.extension`` lines that contains a matched line.

    ``span`` packs the run's extent and first line number into one long, as set operations on structs are quadratic.
    """
    context, centre = F.col("around"), F.col("centre")

    def slice_context(left: int, right: int) -> Column:
        in_bounds = (centre >= left) & (centre + right < F.size(context))
        return F.when(in_bounds, F.slice(context, centre - left + 1, left + right + 1))

    segments = [
        slice_context(left, right)
        for left in range(threshold.extension)
        for right in range(threshold.extension - left)
    ]
    segment = F.col("stretch")
    extended = matches.select(
        "doc", F.explode(F.array(*segments)).alias("stretch")
    ).where(threshold.reached_by(segment))
    first_line = F.array_min(segment["number"])
    last_line = F.array_max(segment["number"])
    span = F.shiftleft((last_line - first_line).cast("long"), 32) + first_line
    return extended.select(
        F.xxhash64(segment["hash"]).alias("content"), "doc", span.alias("span")
    )


def find_repeated_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc`` (ID and text hash) and ``numbers``, the zero-based line numbers of runs seen earlier."""
    positions = _winnow(materialize(_hash_lines(docs)), threshold)
    shared_fingerprints = (
        positions.groupBy("fingerprint").count().where(F.col("count") > 1)
    )
    runs = _extend_matches(
        join_group_aggregates(
            positions, shared_fingerprints, ["fingerprint"], F.col("count")
        ),
        threshold,
    )

    # Subtract first occurrences from all occurrences to avoid a skewed join on very common runs.
    first_occurrences = runs.groupBy("content").agg(
        F.min(F.struct("doc", "span")).alias("place")
    )
    combined = runs.select("doc", "span").unionByName(
        first_occurrences.select("place.doc", F.col("place.span").alias("original")),
        allowMissingColumns=True,
    )
    duplicates = combined.groupBy("doc").agg(
        F.array_except(F.collect_set("span"), F.collect_set("original")).alias("spans")
    )
    line_ranges = F.transform(
        "spans",
        lambda span: F.sequence(span % 2**32, span % 2**32 + F.shiftright(span, 32)),
    )
    line_numbers = F.flatten(line_ranges).cast("array<int>")
    return duplicates.where(F.size("spans") > 0).select(
        "doc", F.sort_array(F.array_distinct(line_numbers)).alias("numbers")
    )


def delete_repeated_runs(
    docs: DataFrame,
    threshold: RunThreshold = RunThreshold(),
    removed: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate runs from ``text``, keeping the first occurrence of each. No rows are dropped.

    Occurrences are ordered by ``doc_id``, then by position in the text. Lines are trimmed before
    comparison. Lines without words are ignored when matching and removed only from inside a run. The
    column named by ``removed`` lists the deleted line numbers and overwrites any existing column of
    that name; all other columns pass through.

    Rows with null or empty text or a null ID are unchanged. Fully duplicated text becomes empty.
    Duplicate rows are treated as one document and get identical results; different texts sharing an
    ID are ordered by hash. Input text is never truncated, and empty input produces empty output.
    """
    temp_col = unique_column_name(docs, "deletion")
    deletions = materialize_lookup(
        find_repeated_lines(docs, threshold).select(
            F.struct("doc", "numbers").alias(temp_col)
        )
    )
    line_numbers = F.col(temp_col)["numbers"]

    def drop_duplicate_lines(lines: Column) -> Column:
        return F.concat_ws(
            "\n",
            F.transform(
                F.array_except(index_range(F.size(lines)), line_numbers),
                lambda idx: lines[idx],
            ),
        )

    deduplicated_text = F.transform(
        F.array(F.split("text", "\n")), drop_duplicate_lines
    )[0]
    updated_cols = {
        "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        removed: F.coalesce(line_numbers, F.array().cast("array<int>")),
    }
    return (
        docs.join(deletions, document_key() == F.col(temp_col)["doc"], "left")
        .withColumns(updated_cols)
        .drop(temp_col)
    )
