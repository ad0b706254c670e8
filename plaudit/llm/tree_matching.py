"""Simple tree matching (Yang, 1991) of two full pages, with optimisations that preserve the optimal score.

1. Subtrees that differ only in texts absent from the other page share a canonical subtree and are scored once.
2. The common prefix and suffix of two child lists are matched directly, since no better match exists for them.
3. The remaining children are aligned by divide and conquer (Hirschberg, 1975) in linear space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Generator, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from plaudit.llm.dom import TEXT_TAG, Node

# Maximum number of cached scores. Evicted scores are recomputed on demand.
_MAX_CACHE_SIZE = 2**18

# Up to this many subtrees, pairwise scoring is faster than building an inverted index of their texts.
_SMALL_INPUT_THRESHOLD = 8


@dataclass(eq=False, slots=True)
class _CanonicalSubtree:
    """A subtree with unmatchable texts removed. ``full_score`` is its score against itself."""

    label: str
    digest: int | None
    children: tuple[_CanonicalSubtree, ...]
    full_score: int


def _traverse_top_down(
    roots: Iterable[Node | _CanonicalSubtree],
) -> list[Node | _CanonicalSubtree]:
    nodes = list(roots)
    for node in nodes:
        nodes += node.children
    return nodes


def _texts(root: Node | _CanonicalSubtree) -> set[int]:
    return {
        node.digest for node in _traverse_top_down([root]) if node.label == TEXT_TAG
    } - {None}


def _canonicalize_subtrees(
    roots: Iterable[Node | _CanonicalSubtree], text_digests: set[int]
) -> dict[Node | _CanonicalSubtree, _CanonicalSubtree]:
    """Map each node to its canonical subtree, keeping only ``text_digests``. Equal subtrees are interned."""
    interned, canonical = {}, {}
    for node in reversed(_traverse_top_down(roots)):
        digest = (
            node.digest
            if node.label == TEXT_TAG and node.digest in text_digests
            else None
        )
        children = tuple(map(canonical.get, node.children))
        if (key := (node.label, digest, children)) not in interned:
            interned[key] = _CanonicalSubtree(
                *key,
                1 + (digest is not None) + sum(child.full_score for child in children),
            )
        canonical[node] = interned[key]
    return canonical


def _find_common_prefix_suffix(
    left: Sequence[_CanonicalSubtree], right: Sequence[_CanonicalSubtree]
) -> tuple[range, slice]:
    """Return the indexes of the common prefix and suffix, and the slice between them."""
    min_len = min(len(left), len(right))
    prefix_len = next((i for i in range(min_len) if left[i] is not right[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if left[~i] is not right[~i]),
        min_len - prefix_len,
    )
    return range(-suffix_len, prefix_len), slice(prefix_len, -suffix_len or None)


def _assign_subtree_ids(
    subtrees: Iterable[_CanonicalSubtree],
) -> tuple[dict[_CanonicalSubtree, int], np.ndarray]:
    """Return a mapping from each distinct subtree to an ID, and the input encoded as those IDs."""
    ids: dict[_CanonicalSubtree, int] = {}
    return ids, np.array(
        [ids.setdefault(subtree, len(ids)) for subtree in subtrees], int
    )


def _best_prefix_scores(
    left: Sequence[_CanonicalSubtree], right: Sequence[_CanonicalSubtree]
) -> Generator[tuple[_CanonicalSubtree, _CanonicalSubtree], int, np.ndarray]:
    """Return the best score of ``left`` against each prefix of ``right``. Yields subtree pairs and receives their scores."""
    id_by_subtree, right_ids = _assign_subtree_ids(right)
    subtrees_by_text, frequent_texts, template_by_subtree = defaultdict(list), set(), {}

    # Dropping rare texts reduces a long list to a few templates. Only pairs sharing a rare text outscore their templates.
    if min(len(left), len(id_by_subtree)) > _SMALL_INPUT_THRESHOLD:
        for subtree in id_by_subtree:
            for text in _texts(subtree):
                subtrees_by_text[text].append(subtree)
        frequent_texts = {
            text
            for text, subtrees in subtrees_by_text.items()
            if len(subtrees) > _SMALL_INPUT_THRESHOLD
        }
        template_by_subtree = _canonicalize_subtrees(
            {*left, *id_by_subtree}, frequent_texts
        )
    id_by_template, template_ids = _assign_subtree_ids(
        template_by_subtree.get(subtree, subtree) for subtree in id_by_subtree
    )

    dp_row = np.zeros(len(right) + 1, int)
    for subtree in left:
        scores = np.zeros(len(id_by_template), int)
        for template, template_id in id_by_template.items():
            if template.label == subtree.label:
                scores[template_id] = (
                    yield template_by_subtree.get(subtree, subtree),
                    template,
                )
        scores = scores[template_ids]
        if subtrees_by_text:
            for candidate in {
                candidate
                for text in _texts(subtree) - frequent_texts
                for candidate in subtrees_by_text[text]
            }:
                scores[id_by_subtree[candidate]] = yield subtree, candidate
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + scores[right_ids])
        )
    return dp_row


def _score(
    left: _CanonicalSubtree, right: _CanonicalSubtree
) -> Generator[tuple[_CanonicalSubtree, _CanonicalSubtree], int, int]:
    if left is right:
        return left.full_score
    if left.label != right.label:
        return 0
    common_indexes, middle = _find_common_prefix_suffix(left.children, right.children)
    score = 1 + sum(left.children[i].full_score for i in common_indexes)
    if (left_children := left.children[middle]) and (
        right_children := right.children[middle]
    ):
        score += int(
            (yield from _best_prefix_scores(left_children, right_children))[-1]
        )
    return score


def _evaluate_iteratively(
    generator: Generator, cache: dict[tuple[_CanonicalSubtree, _CanonicalSubtree], int]
) -> np.ndarray:
    """Run :func:`_best_prefix_scores` and its nested scoring on an explicit stack to avoid the recursion limit."""
    stack, score = [(None, generator)], None
    while True:
        try:
            pair = stack[-1][1].send(score)
        except StopIteration as stop:
            pair, _ = stack.pop()
            if not stack:
                return stop.value
            if len(cache) >= _MAX_CACHE_SIZE:
                cache.clear()
            score = cache[pair] = stop.value
        else:
            if (score := cache.get(pair)) is None:
                stack.append((pair, _score(*pair)))


def match_trees(
    left_root: Node, right_root: Node
) -> tuple[int, list[tuple[Node, Node]]]:
    """Return the score and node pairs of the maximum top-down, order-preserving matching of same-label nodes.

    Leaves with the same text count double to break ties.
    """
    canonical = _canonicalize_subtrees(
        [left_root, right_root], _texts(left_root) & _texts(right_root)
    )
    cache = {}

    def score_prefixes(left: list[Node], right: list[Node]) -> np.ndarray:
        return _evaluate_iteratively(
            _best_prefix_scores(
                [*map(canonical.get, left)], [*map(canonical.get, right)]
            ),
            cache,
        )

    pairs, stack = [], [([left_root], [right_root])]
    while stack:
        left, right = stack.pop()
        common_indexes, middle = _find_common_prefix_suffix(
            [*map(canonical.get, left)], [*map(canonical.get, right)]
        )
        for i in common_indexes:
            pairs += zip(left[i].walk(), right[i].walk())
        left, right = left[middle], right[middle]
        if len(left) > 1 and right:
            first_half = left[: len(left) // 2]
            second_half = left[len(left) // 2 :]
            prefix_scores = score_prefixes(first_half, right)
            suffix_scores = score_prefixes(second_half[::-1], right[::-1])[::-1]
            split_index = np.lexsort((-prefix_scores, -prefix_scores - suffix_scores))[
                0
            ]
            stack += [
                (first_half, right[:split_index]),
                (second_half, right[split_index:]),
            ]
        elif left and (
            candidates := [node for node in right if node.label == left[0].label]
        ):
            best_match = candidates[
                (
                    score_prefixes(left, candidates).argmax() - 1
                    if len(candidates) > 1
                    else 0
                )
            ]
            pairs.append((left[0], best_match))
            stack.append((left[0].children, best_match.children))
    return (
        sum(
            1 + (left.label == TEXT_TAG and left.digest == right.digest)
            for left, right in pairs
        ),
        pairs,
    )
