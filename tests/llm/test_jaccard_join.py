import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm.components import find_connected_components
from plaudit.llm.divide_skip import InvertedLists, merge_skip
from plaudit.llm.jaccard_join import JaccardJoin
from plaudit.llm.queries import near_duplicate_components
from plaudit.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpora import run_corpus_sql, documents, prose, with_conflicting_columns
from tests.rows import make_df

SETS_STRATEGY = st.lists(
    st.sets(st.integers(-20, 40), min_size=1), min_size=1, max_size=12
)


@given(SETS_STRATEGY, st.integers(1, 12))
def test_merge_skip_finds_all_entries_with_min_weight(sets, min_weight):
    weights = [1 + i % 3 for i in range(len(sets))]
    totals = {
        entry: sum(w for w, s in zip(weights, sets) if entry in s)
        for entry in set().union(*sets)
    }
    actual = merge_skip([sorted(s) for s in sets], weights, min_weight)
    assert list(actual) == sorted(
        item for item in totals.items() if item[1] >= min_weight
    )


@settings(deadline=None)
@given(SETS_STRATEGY, st.sets(st.integers(-30, 50), min_size=1), st.integers(1, 8))
def test_divide_skip_finds_all_sets_with_required_overlap(sets, query, min_overlap):
    required = min_overlap + np.arange(len(sets)) % 2
    index = InvertedLists([np.array(sorted(s)) for s in sets], np.arange(len(sets)))
    expected = [
        (i, len(s & query)) for i, s in enumerate(sets) if len(s & query) >= required[i]
    ]
    assert list(zip(*index.search(np.array(sorted(query)), required))) == expected


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, node) for node in range(100, 110)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 110), 200)
    ]
    assert_rows(
        find_connected_components(make_df(spark, edges, "a long, b long")), expected
    )


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def generate_near_duplicates(seed):
    """Generate texts by repeatedly applying small edits, so many similarities fall near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(6):
        variants = [
            f"{prose('shared', 12)} {prose(cluster_id, rng.randint(5, 70))}".split()
        ]
        for _ in range(rng.choice([3, 30, 90])):
            words, pos = list(rng.choice(variants)), rng.randrange(70)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "y", "Z", "z"], k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(5, 75, 500_000), (5, 85, 1500), (2, 90, 1)],
)
def test_pairs_and_components_match_brute_force(spark, width, percent, block_shingles):
    texts = generate_near_duplicates(percent)
    sets = [shingle_set(text, width) for text in texts]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    edges = [pair for pair in pairs if 100 * pair[2] >= percent * pair[3]]
    roots, classes = list(range(len(sets))), [sets.index(s) for s in sets]
    for a, b, _, _ in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]

    join = JaccardJoin(
        documents(spark, texts).repartition(3), width, percent, block_shingles
    )
    assert_rows(join.components(), [(i, len(s), roots[i]) for i, s in enumerate(sets)])
    assert_rows(join.classes(), list(enumerate(classes)))
    assert_rows(
        join.pairs(),
        [edge for edge in edges if (classes[edge[0]], classes[edge[1]]) == edge[:2]],
    )


def test_large_groups_avoid_pairwise_block_search(spark, monkeypatch):
    """Near-duplicates all match, while texts that share a passage fall just below the threshold."""
    near_duplicates = [f"{prose('copied', 40)} {i}" for i in range(600)]
    near_misses = [f"{prose('passage', 84)} {prose(i, 20)}" for i in range(600)]
    near_misses.append(f"{prose('passage', 84)} {prose('short', 9)}")
    original_search = JaccardJoin._search
    cell_counts = []

    def spy_search(self, assigned_df, *args):
        cell_counts.append(assigned_df.selectExpr("explode(cells)").count())
        return original_search(self, assigned_df, *args)

    monkeypatch.setattr(JaccardJoin, "_search", spy_search)
    components = JaccardJoin(
        documents(spark, near_duplicates + near_misses), block_shingles=4000
    ).components()
    assert_rows(
        components.drop("n_shingles"), [(i, 0 if i < 600 else i) for i in range(1201)]
    )
    assert sum(cell_counts) < 2 * 1201


def test_corpus_components_match_sql(spark, archive):
    assert_tables_equal(
        near_duplicate_components(spark, archive),
        run_corpus_sql(archive, NEAR_DUPLICATE_COMPONENTS_SQL),
    )


def test_edge_case_rows(spark, broadcast_up_to):
    broadcast_up_to(1)
    long_text = " ".join(f"w{i}" for i in range(700_000))
    cases = [
        (0, None, 0, 0),
        (1, "", 0, 1),
        (2, " \n\x0b", 0, 2),
        (3, "One two", 1, -4),
        (-4, "\tone\x0cTWO ", 1, -4),
        (None, "one two", 1, None),
        (5, "one two three", 1, 5),
        (6, "É\xa0\x1cb", 1, 6),
        (7, "é\xa0\x1cb", 1, 7),
        (8, "a b c d e f g", 3, 8),
        (9, "a b c d e f g h", 4, 8),
        (9, "a b c d e f g h", 4, 8),
        (10, long_text, 699_996, 10),
        (2**62, f"{long_text} more", 699_997, 10),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    assert_rows(
        JaccardJoin(docs).components(), [(case[0], *case[2:]) for case in cases]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, texts):
    assert_rows(
        JaccardJoin(documents(spark, texts)).components(),
        [(i, 0, i) for i in range(len(texts))],
    )
