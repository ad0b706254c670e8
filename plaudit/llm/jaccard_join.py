"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Deduplicate documents with identical shingle sets, keeping the smallest ID of each equivalence class.
2. Shuffle packed postings once to compute each shingle's document frequency and leader (the smallest
   ID of a document containing it). This defines a global shingle order, rarest first.
3. Apply prefix filtering: similar sets must share a shingle early in that order, so each document joins
   the neighbourhood (candidate group) of each leader in its prefix. Most documents have only unique
   shingles in their prefix and join none. Every matching pair falls within some neighbourhood.
4. Split neighbourhoods into blocks of bounded size. Each task builds a block's inverted lists and
   runs DivideSkip to find the documents that meet the overlap threshold.
5. For connected components, skip pairs that are already connected. Cross-block search covers only
   pairs with a document outside the neighbourhood's largest component, so a large cluster of
   near-duplicates takes roughly linear rather than quadratic time.

Shingles are compared by 64-bit hashes. Postings use shorter hashes, whose collisions can only add candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.arrays import index_range
from plaudit.llm.batches import limit_arrow_batch_size, offsets, find_run_starts
from plaudit.llm.components import find_connected_components
from plaudit.llm.divide_skip import UNREACHABLE, InvertedLists
from plaudit.llm.shingles import iter_shingled_chunks
from plaudit.operators.scaling import (
    materialize_lookup,
    join_group_aggregates,
    broadcast_if_small,
)
from plaudit.session import materialize

# Shingles in at least this many distinct sets of a chunk are hot-key candidates. Up to _HOT_SHINGLES of them
# are broadcast, and their postings are partitioned by document. All other postings are partitioned by shingle.
_FREQUENT_SHINGLE_THRESHOLD = 4
_HOT_SHINGLES = 500_000

# Posting keys at or above this value index the hot shingles; lower keys are the high bits of a shingle hash.
_FIRST_HOT_KEY = 2**31

# Each bucket of postings is sorted in memory. Using many buckets keeps tasks balanced.
_POSTINGS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 512

# Per-document overhead added to the shingle count when sizing blocks.
_DOCUMENT_WEIGHT = 100

_CELL_KEYS = ("leader", "left", "right")

_SET_SUMMARY_SCHEMA = """
    doc_id long, n_shingles long, digest binary, crowded array<struct<shingle long, frequency long, leader long>>"""
_POSTINGS_SCHEMA = "bucket long, keys binary, owners binary"
_SHARED_COUNTS_SCHEMA = "doc_id long, frequency long, leader long, shared long"


def _lookup_sorted(
    values: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in the sorted ``table``, and their indices in that table."""
    table_idx = np.searchsorted(table, values)
    value_idx = (
        np.flatnonzero(table.take(table_idx, mode="clip") == values)
        if len(table)
        else table_idx[:0]
    )
    return value_idx, table_idx[value_idx]


def _find_frequent_shingles(
    shingle_sets: list[np.ndarray], doc_ids: np.ndarray
) -> pa.StructArray:
    """Return the shingles that meet the frequency threshold, each with its count and smallest document ID."""
    shingles = np.concatenate(shingle_sets)
    distinct, counts = np.unique(shingles, return_counts=True)
    distinct = distinct[counts >= _FREQUENT_SHINGLE_THRESHOLD]
    counts = counts[counts >= _FREQUENT_SHINGLE_THRESHOLD]
    shingle_idx, frequent_idx = _lookup_sorted(shingles, distinct)
    leaders = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(
        leaders,
        frequent_idx,
        np.repeat(doc_ids, [len(s) for s in shingle_sets])[shingle_idx],
    )
    return pa.StructArray.from_arrays(
        [distinct, counts, leaders], ["shingle", "frequency", "leader"]
    )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size and digest. A chunk's frequent shingles are attached to its first row."""
    for rows, shingle_sets in iter_shingled_chunks(batches, width):
        digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets]
        distinct_idx = list({digest: i for i, digest in enumerate(digests)}.values())
        frequent = _find_frequent_shingles(
            [shingle_sets[i] for i in distinct_idx],
            rows["doc_id"].fill_null(0).to_numpy()[distinct_idx],
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": [len(s) for s in shingle_sets],
                "digest": digests,
                "crowded": pa.ListArray.from_arrays(
                    [0] + [len(frequent)] * len(shingle_sets), frequent
                ),
            }
        )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per slice delimited by ``bounds``."""
    byte_offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed postings per chunk and bucket."""
    for rows, shingle_sets in iter_shingled_chunks(batches, width):
        shingles = np.concatenate(shingle_sets)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), [len(s) for s in shingle_sets])
        keys = (shingles.view(np.uint64) >> np.uint64(33)).astype(np.uint32)
        bucket_ids = (shingles & (2**33 - 1)) % buckets
        shingle_idx, hot_idx = _lookup_sorted(shingles, hot.value["shingle"])
        keys[shingle_idx], bucket_ids[shingle_idx] = (
            _FIRST_HOT_KEY + hot_idx,
            doc_ids[shingle_idx] % (2**31 - 1) % buckets,
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        packed = {
            "keys": _pack(keys[order], offsets(sizes)),
            "owners": _pack(doc_ids[order], offsets(sizes)),
        }
        yield pa.record_batch({"bucket": used_buckets, **packed})


def _count_shared_shingles(postings: pa.Table, hot: dict[str, np.ndarray]) -> pa.Table:
    """Count a bucket's shared shingles, grouped by document, frequency and leader."""
    keys = np.frombuffer(b"".join(postings["keys"].to_numpy()), np.uint32)
    order = np.argsort(keys)
    keys = keys[order]
    doc_ids = np.frombuffer(b"".join(postings["owners"].to_numpy()), np.int64)[order]
    starts = find_run_starts(keys)
    lengths = np.diff(starts, append=len(keys))
    frequencies = lengths.copy()
    leaders = np.minimum.reduceat(doc_ids, starts)
    is_hot = keys[starts] >= _FIRST_HOT_KEY
    hot_idx = keys[starts][is_hot] - _FIRST_HOT_KEY
    frequencies[is_hot], leaders[is_hot] = (
        hot["frequency"][hot_idx],
        hot["leader"][hot_idx],
    )

    is_shared = frequencies > 1
    columns = {
        "doc_id": doc_ids[np.repeat(is_shared, lengths)],
        "frequency": np.repeat(frequencies[is_shared], lengths[is_shared]),
        "leader": np.repeat(leaders[is_shared], lengths[is_shared]),
    }
    counts = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "shared"})


@dataclass
class _Cell:
    """Documents from one block or a pair of blocks. Pairs with the same ``label`` are skipped."""

    ids: np.ndarray
    labels: np.ndarray
    reach: np.ndarray
    sizes: np.ndarray
    sets: tuple[np.ndarray, ...]
    percent: int
    index: InvertedLists | None = None

    def _search(self, query: int, unvisited: np.ndarray) -> Iterator[tuple[int, int]]:
        """Find unvisited documents matching ``query``. The index is rebuilt once half of it has been visited."""
        min_overlap = -(
            -self.percent * (self.sizes + self.sizes[query]) // (100 + self.percent)
        )
        is_candidate = (
            unvisited
            & (np.minimum(self.reach, self.reach[query]) >= min_overlap)
            & (self.labels != self.labels[query])
        )
        if not is_candidate.any():
            return iter(())
        if self.index is None or 2 * unvisited.sum() <= self.index.size:
            self.index = InvertedLists(self.sets, np.flatnonzero(unvisited))
        return zip(
            *self.index.search(
                self.sets[query], np.where(is_candidate, min_overlap, UNREACHABLE)
            )
        )

    def all_links(self) -> Iterator[tuple[int, ...]]:
        """Yield both IDs, the overlap and the union size for each matching pair."""
        unvisited = np.ones(len(self.ids), bool)
        for query in range(len(self.ids)):
            unvisited[query] = False
            for match, overlap in self._search(query, unvisited):
                yield *sorted(self.ids[[query, match]]), overlap, self.sizes[
                    query
                ] + self.sizes[match] - overlap

    def spanning_links(self) -> Iterator[tuple[int, ...]]:
        """Yield edges from each label to the smallest in its component, skipping visited documents (BFS)."""
        unvisited = np.ones(len(self.ids), bool)
        labels, counts = np.unique(self.labels, return_counts=True)
        for start_label in labels[np.argsort(-counts, kind="stable")]:
            queue = np.flatnonzero(unvisited & (self.labels == start_label)).tolist()
            unvisited[queue] = False
            for query in queue:
                for match, _ in self._search(query, unvisited):
                    discovered = np.flatnonzero(
                        unvisited & (self.labels == self.labels[match])
                    )
                    unvisited[discovered] = False
                    queue.extend(discovered.tolist())
            component_labels = sorted(set(self.labels[queue].tolist()))
            yield from ((label, component_labels[0]) for label in component_labels[1:])


def _iter_cells(
    batches: Iterator[pa.RecordBatch], width: int, threshold_pct: int
) -> Iterator[_Cell]:
    """Yield one cell at a time. Input rows must be sorted by cell key."""

    def iter_members() -> Iterator[tuple]:
        for rows, shingle_sets in iter_shingled_chunks(batches, width):
            columns = (
                rows[name].to_numpy().tolist()
                for name in (*_CELL_KEYS, "doc_id", "label", "reach")
            )
            yield from (
                member for member in zip(*columns, shingle_sets) if len(member[-1])
            )

    for _, group in groupby(iter_members(), itemgetter(0, 1, 2)):
        distinct_members = {
            (member[3], xxhash.xxh3_128_digest(member[-1])): member[3:]
            for member in group
        }
        doc_ids, labels, reach, shingle_sets = zip(*distinct_members.values())
        sizes = np.array([len(s) for s in shingle_sets])
        yield _Cell(
            np.array(doc_ids),
            np.array(labels),
            np.minimum(reach, sizes),
            sizes,
            shingle_sets,
            threshold_pct,
        )


class JaccardJoin:
    """Match documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each set contains the text's distinct
    ``width``-word shingles, or the whole word sequence if it is shorter. Each task searches at most
    roughly twice ``block_shingles`` shingles at a time; this setting does not affect the results.

    Null or blank text has an empty set and matches nothing. The threshold is inclusive. Rows with a
    null ID get a shingle count but match nothing. Rows sharing an ID form a single node with the
    matches of all its texts. Text is never truncated, extra columns are ignored, and empty input
    produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        block_shingles: int = 100_000,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")
        limit_arrow_batch_size(docs.sparkSession)
        self._width = width
        self._percent = percent
        self._block_shingles = block_shingles
        self._texts = docs.select(F.col("doc_id").cast("long"), "text")
        self._described = materialize(
            self._texts.mapInArrow(
                partial(_summarize_shingle_sets, width=width), _SET_SUMMARY_SCHEMA
            )
        )
        summaries = self._described.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        ).drop("crowded")
        classes = summaries.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("rows")
        )
        duplicates = join_group_aggregates(
            summaries, classes.where(F.col("rows") > 1), ["digest"], F.col("rows")
        )
        self._copies = materialize(
            duplicates.where(F.col("doc_id") != F.col("class_id")).drop("rows")
        )
        self._members = self._neighbourhoods(summaries)

    def _hot_shingles(self) -> Broadcast:
        """Broadcast the most frequent shingles, taking as many whole log2 frequency bins as fit in ``_HOT_SHINGLES``."""
        frequent = self._described.select(F.inline("crowded"))
        shingle_stats = frequent.groupBy("shingle").agg(
            F.sum("frequency").alias("frequency"), F.min("leader").alias("leader")
        )
        shingle_stats = materialize(shingle_stats)
        frequency_bin = F.floor(F.log2("frequency"))
        histogram = sorted(
            shingle_stats.groupBy(frequency_bin).count().collect(), reverse=True
        )
        running_totals = accumulate(count for _, count in histogram)
        cutoff_bin = next(
            (
                row[0]
                for row, total in zip(histogram, running_totals)
                if total > _HOT_SHINGLES
            ),
            0,
        )
        hot = (
            shingle_stats.where(frequency_bin > cutoff_bin).toArrow().sort_by("shingle")
        )
        return frequent.sparkSession.sparkContext.broadcast(
            {name: hot[name].to_numpy() for name in hot.column_names}
        )

    def _neighbourhoods(self, summaries: DataFrame) -> DataFrame:
        """Assign documents to neighbourhoods, returning ``leader``, ``doc_id``, ``n_shingles`` and ``reach``.

        ``reach`` is the length of the document's suffix starting at the leader's first shingle. If the first
        shingle two sets share belongs to that leader, their overlap is bounded by the smaller ``reach``.
        """
        signed = summaries.withColumn("sign", F.lit(1)).unionByName(
            self._copies.withColumn("sign", F.lit(-1)), True
        )
        is_duplicate = (F.sum("sign") == 0).alias("is_copy")
        doc_stats = materialize(
            signed.groupBy("doc_id").agg(
                F.min("n_shingles").alias("n_shingles"), is_duplicate
            )
        )
        (total_shingles,) = (
            doc_stats.where(~F.col("is_copy"))
            .agg(F.zeroifnull(F.sum("n_shingles")))
            .first()
        )
        duplicate_ids = broadcast_if_small(doc_stats.where("is_copy").select("doc_id"))
        deduplicated = self._texts.where(F.col("doc_id").isNotNull()).join(
            duplicate_ids, "doc_id", "left_anti"
        )

        hot = self._hot_shingles()
        buckets = max(_MIN_BUCKETS, total_shingles // _POSTINGS_PER_BUCKET)
        build_postings = partial(
            _build_postings, width=self._width, buckets=buckets, hot=hot
        )
        partial_counts = (
            deduplicated.mapInArrow(build_postings, _POSTINGS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(
                lambda postings: _count_shared_shingles(postings, hot.value),
                _SHARED_COUNTS_SCHEMA,
            )
        )
        by_document = partial_counts.repartition("doc_id")
        shared_counts = by_document.groupBy("doc_id", "frequency", "leader").agg(
            F.sum("shared").alias("shared")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("frequency"), F.desc("leader")
        )
        suffix_length = F.sum("shared").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_sizes = shared_counts.withColumn("reach", suffix_length).join(
            doc_stats.hint("merge"), "doc_id"
        )
        prefixes = with_sizes.where(
            100 * F.col("reach") >= self._percent * F.col("n_shingles")
        )
        members = materialize(
            prefixes.groupBy("doc_id", "leader", "n_shingles").agg(
                F.max("reach").alias("reach")
            )
        )

        central_doc_id = F.max_by(
            "doc_id",
            F.struct(F.col("reach") / F.col("n_shingles"), F.bitwise_not("doc_id")),
        )
        group_stats = members.groupBy("leader").agg(
            F.count("*").alias("size"),
            F.bool_or(self._can_be_smaller()).alias("can_link"),
            self._blocks_for(F.lit(True)).alias("blocks"),
            F.array(central_doc_id, F.min_by("doc_id", F.xxhash64("doc_id"))).alias(
                "pivots"
            ),
        )
        candidate_groups = group_stats.where(
            (F.col("size") > 1) & F.col("can_link")
        ).drop("can_link")
        return join_group_aggregates(
            members, candidate_groups, ["leader"], F.col("size")
        )

    def _can_be_smaller(self) -> Column:
        """Check whether a member can be the smaller set in a match, which requires a stricter overlap bound."""
        return (100 + self._percent) * F.col("reach") >= 2 * self._percent * F.col(
            "n_shingles"
        )

    def _blocks_for(self, condition: Column) -> Column:
        """Build a block count aggregate for members matching ``condition``. Each block fits at least four."""
        weight = F.sum(
            F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT).otherwise(0)
        )
        return F.least(
            F.ceil(weight / self._block_shingles), F.ceil(F.count_if(condition) / 4)
        )

    def _search(
        self,
        assignments: DataFrame,
        find_edges: Callable[[_Cell], Iterator],
        output_cols: tuple[str, ...],
    ) -> DataFrame:
        """Join texts to their cell assignments, repartition by cell and run ``find_edges`` on each cell."""
        width, threshold_pct = self._width, self._percent

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batched(
                (
                    edge
                    for cell in _iter_cells(batches, width, threshold_pct)
                    for edge in find_edges(cell)
                ),
                10_000,
            ):
                yield pa.record_batch(list(np.array(rows, np.int64).T), output_cols)

        cell_lookup = materialize_lookup(
            assignments.select("doc_id", "leader", "label", "reach", "cells").where(
                F.size("cells") > 0
            )
        )
        cell_docs = (
            self._texts.join(cell_lookup, "doc_id")
            .select("*", F.inline("cells"))
            .drop("cells")
        )
        sorted_docs = cell_docs.repartition(*_CELL_KEYS).sortWithinPartitions(
            *_CELL_KEYS
        )
        return sorted_docs.mapInArrow(
            search_cells, ", ".join(f"{name} long" for name in output_cols)
        )

    def _connect_within_blocks(self) -> DataFrame:
        """Find edges within blocks. Two pivots are replicated to all of a neighbourhood's blocks to connect large clusters."""
        assigned_block = F.array(_assign_block(F.col("blocks")))
        pivot_blocks = F.when(
            F.array_contains("pivots", F.col("doc_id")),
            F.sequence(F.lit(0), F.col("blocks") - 1),
        )
        cells = F.transform(
            pivot_blocks.otherwise(assigned_block),
            lambda block: _cell_key(block, block),
        )
        assignments = self._members.withColumns(
            {"label": F.col("doc_id"), "cells": cells}
        )
        return self._search(assignments, _Cell.spanning_links, ("node", "root"))

    def _connect_across_blocks(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Search the block pairs that may still contain an edge between two components.

        Such an edge needs an endpoint outside the neighbourhood's largest component and an endpoint that
        can be the smaller set. Blocking on these two flags avoids comparisons among already connected
        near-duplicates, and among documents that only share a long passage.
        """
        labelled = members.join(
            roots.hint("merge"), F.col("doc_id") == F.col("node"), "left"
        )
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("root", "doc_id"))
        )
        largest_components = (
            labelled.groupBy("leader", "label")
            .count()
            .groupBy("leader")
            .agg(
                F.max_by("label", F.struct("count", "label")).alias("largest"),
                F.sum("count").alias("rows"),
            )
        )
        labelled = join_group_aggregates(
            labelled, largest_components, ["leader"], F.col("rows")
        ).drop("rows")
        is_outside = F.col("label") != F.col("largest")
        labelled = labelled.withColumn(
            "traits", 2 * is_outside.cast("int") + self._can_be_smaller().cast("int")
        )
        flags = F.col("traits")
        block_counts = F.col("counts")
        block_counts_agg = F.array(
            *(self._blocks_for(flags == value) for value in range(4))
        ).alias("counts")
        block_stats = labelled.groupBy("leader").agg(
            block_counts_agg, F.count("*").alias("rows")
        )

        def get_candidate_blocks(other_flags: int) -> Column:
            n_blocks = F.when(
                flags.bitwiseOR(other_flags) == 3, block_counts[other_flags]
            ).cast("int")
            return F.transform(
                index_range(n_blocks), lambda idx: 4 * idx.cast("long") + other_flags
            )

        block = 4 * _assign_block(block_counts[flags]) + flags
        cells = F.transform(
            F.concat(*map(get_candidate_blocks, range(4))),
            lambda other_block: _cell_key(block, other_block),
        )
        assignments = join_group_aggregates(
            labelled, block_stats, ["leader"], F.col("rows")
        ).withColumn("cells", cells)
        return self._search(assignments, _Cell.spanning_links, ("node", "root"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest ID) for each input row."""
        roots = find_connected_components(
            self._connect_within_blocks().union(
                self._copies.select("doc_id", "class_id")
            )
        )
        multi_block_members = self._members.where(F.col("blocks") > 1)
        if multi_block_members.count():
            roots = find_connected_components(
                roots.union(self._connect_across_blocks(multi_block_members, roots))
            )
        labelled = self._described.join(
            roots.hint("merge"), F.col("doc_id") == F.col("node"), "left"
        )
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` (the smallest ID with the same non-empty set) for each input row."""
        duplicates = (
            self._copies.select("doc_id", "digest", "class_id").distinct().hint("merge")
        )
        with_classes = self._described.join(duplicates, ["doc_id", "digest"], "left")
        return with_classes.select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching class pairs: ``class_id``, the larger ``other_class_id``, ``overlap`` and ``union``.

        Output is quadratic in the size of a near-duplicate cluster; prefer :meth:`components` for large ones.
        """
        block = _assign_block(F.col("blocks"))
        cells = F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other_block: _cell_key(block, other_block),
        )
        assignments = self._members.withColumns(
            {"label": F.col("doc_id"), "cells": cells}
        )
        return self._search(
            assignments,
            _Cell.all_links,
            ("class_id", "other_class_id", "overlap", "union"),
        ).distinct()


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id"), n_blocks)


def _cell_key(block: Column, other_block: Column) -> Column:
    return F.struct(
        F.least(block, other_block).alias("left"),
        F.greatest(block, other_block).alias("right"),
    )
