"""T-occurrence search within one block of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from plaudit.llm.batches import find_run_starts

# Sentinel overlap threshold that excludes a set from the search results.
UNREACHABLE = 2**62

# Cost of a probe relative to a merge step. It is low because probes are vectorized.
_PROBE_COST = 0.001

# Number of long lists probed per batch. Candidates that cannot reach their threshold are pruned between batches.
_LISTS_PER_PROBE = 32


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(entry, weight)`` for entries whose total weight across the sorted lists is at least ``threshold``."""
    heap = [
        (entries[0], list_index, 0) for list_index, entries in enumerate(posting_lists)
    ]
    heapq.heapify(heap)
    while heap:
        entry, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == entry:
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= threshold:
            yield entry, weight
            target = entry + 1
        else:
            # Lists whose combined weight is below the threshold cannot match before the next list's entry, so skip to it.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(heapq.heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                return
            target = heap[0][0]
        for _, list_index, position in popped:
            position = bisect_left(posting_lists[list_index], target, position)
            if position < len(posting_lists[list_index]):
                heapq.heappush(
                    heap, (posting_lists[list_index][position], list_index, position)
                )


class InvertedLists:
    """Inverted index from each shingle to the sets containing it, built over ``set_ids``, which must be ascending.

    Near-duplicates produce many identical posting lists. A search reads each distinct list once, with a weight.
    """

    def __init__(self, sets: Sequence[np.ndarray], set_ids: np.ndarray) -> None:
        self.size, self._span = len(set_ids), len(sets)
        shingles = np.concatenate([sets[set_id] for set_id in set_ids])
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        self._entries = np.repeat(set_ids, [len(sets[set_id]) for set_id in set_ids])[
            order
        ]
        self._starts = find_run_starts(shingles)
        self._shingles = shingles[self._starts]
        self._lengths = np.diff(self._starts, append=len(shingles))
        self._addresses = (
            np.repeat(np.arange(len(self._starts)) * self._span, self._lengths)
            + self._entries
        )
        set_hashes = np.random.default_rng(0).integers(0, 2**64, self._span, np.uint64)
        _, first_indices, inverse = np.unique(
            np.add.reduceat(set_hashes[self._entries], self._starts), True, True
        )
        self._same_as = first_indices[inverse]

    def _list(self, list_id: int) -> list[int]:
        return self._entries[
            self._starts[list_id] : self._starts[list_id] + self._lengths[list_id]
        ].tolist()

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check whether each posting list contains each candidate, using binary search."""
        addresses = list_ids[:, None] * self._span + candidates
        return (
            self._addresses.take(
                np.searchsorted(self._addresses, addresses), mode="clip"
            )
            == addresses
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets whose overlap with ``query`` meets their ``min_overlaps`` entry."""
        positions = np.searchsorted(self._shingles, query)
        list_ids, weights = np.unique(
            self._same_as[
                positions[self._shingles.take(positions, mode="clip") == query]
            ],
            return_counts=True,
        )
        threshold = int(min_overlaps.min())
        if weights.sum() < threshold:
            return list_ids[:0], weights[:0]
        length_order = np.argsort(self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[length_order], weights[length_order]

        # The total weight of the long lists is below the threshold, so every match appears in a short list.
        max_long_weight = min(
            threshold - 1,
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1),
        )
        n_short = len(list_ids) - int(
            np.searchsorted(np.cumsum(weights[::-1]), max_long_weight, side="right")
        )
        short_lists = [self._list(list_id) for list_id in list_ids[:n_short]]
        merged = merge_skip(
            short_lists,
            weights[:n_short].tolist(),
            threshold - int(weights[n_short:].sum()),
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
        for start in range(n_short, len(list_ids), _LISTS_PER_PROBE):
            can_match = overlaps + weights[start:].sum() >= min_overlaps[candidates]
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if not len(candidates):
                break
            batch = slice(start, start + _LISTS_PER_PROBE)
            overlaps += weights[batch] @ self._probe(list_ids[batch], candidates)
        is_match = overlaps >= min_overlaps[candidates]
        return candidates[is_match], overlaps[is_match]
