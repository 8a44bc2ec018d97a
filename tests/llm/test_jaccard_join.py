"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from draftlens.llm import jaccard_join, prefix_tree
from draftlens.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    group_documents,
    link_documents,
)
from tests.builders import rows_of
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    components_and_degrees,
    prose,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def meets_jaccard_threshold(left, right, percent):
    return bool(left and right) and 100 * len(left & right) >= percent * len(
        left | right
    )


def make_corpus():
    rng = random.Random(3)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    long_text = prose(rng, 20_000)
    texts = (
        [base] * 25
        + [base.upper()]
        + [replace_random_words(rng, base, rng.randrange(1, 5)) for _ in range(70)]
    )
    texts += [f"{passage} {prose(rng, rng.randrange(25))}" for _ in range(50)] + [
        long_text,
        replace_random_words(rng, long_text, 90),
    ]
    texts += (
        [prose(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(60)]
        + EDGE_CASE_TEXTS * 2
        + ["É", "é"]
    )
    words = prose(rng, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [" ".join(words[:length]) for length in (10, 11, 12, 14)] + [
        prose(rng, 80) for _ in range(20)
    ]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))


def brute_force(rows, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    summary = components_and_degrees(
        sets,
        [
            (a, b)
            for a, b in combinations(sets, 2)
            if meets_jaccard_threshold(sets[a], sets[b], percent)
        ],
    )
    return sorted((doc_id, len(sets[doc_id]), *summary[doc_id]) for doc_id in sets)


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 90, 1 << 18), (5, 80, 2_000), (1, 30, 9_000)]
)
def test_components_and_degrees_match_brute_force(
    spark, as_if_large, width, percent, block
):
    result_df = link_documents(
        documents(spark, make_corpus()), Similarity(width, percent), block
    )
    assert rows_of(result_df) == brute_force(make_corpus(), width, percent)


def test_grouping_is_exact_without_self_joining_large_group(spark, monkeypatch):
    rng = random.Random(4)
    row_counts = []
    original_cells = jaccard_join._cells
    monkeypatch.setattr(
        jaccard_join,
        "_cells",
        lambda *args: row_counts.append(args[1].count()) or original_cells(*args),
    )
    template = prose(rng, 60)
    rows = make_corpus() + [
        (doc_id, f"{template} signed{doc_id}") for doc_id in range(1_000, 1_600)
    ]
    result_df = group_documents(documents(spark, rows), block_shingles=5_000)
    assert rows_of(result_df) == [row[:3] for row in brute_force(rows, 5, 80)]
    assert sum(row_counts) < 4 * len(rows)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (5, "A  b c"),
        (None, "x"),
        (7, None),
        (8, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(0) for name in ("id", "component_id", "digest")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "component_id") == [
        (3, 0),
        (7, 0),
        (8, 0),
    ]


def test_handles_empty_table(spark):
    assert link_documents(documents(spark, [])).collect() == []


def tree_pairs(indexed, probes, percent):
    sets = [sorted(elements) for elements in (*indexed, *probes)]
    set_ids = np.arange(len(sets))
    sizes = np.array([len(elements) for elements in sets])
    pairs = prefix_tree.find_similar_pairs(
        np.concatenate(sets), sizes, *np.split(set_ids, [len(indexed)]), percent
    )
    return sorted(
        zip(pairs[0].tolist(), (pairs[1] - len(indexed)).tolist(), strict=True)
    )


SETS = st.lists(st.sets(st.integers(-4, 5), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, database=None, derandomize=True)
@given(SETS, SETS, st.integers(1, 100))
def test_prefix_tree_pairs_match_brute_force(indexed, probes, percent):
    all_pairs = product(range(len(indexed)), range(len(probes)))
    assert tree_pairs(indexed, probes, percent) == [
        (a, b)
        for a, b in all_pairs
        if meets_jaccard_threshold(indexed[a], probes[b], percent)
    ]


def test_prunes_subtree_below_threshold_after_shared_edge(monkeypatch):
    edge_lengths = []
    original_overlaps = prefix_tree._RankedSets.overlaps
    monkeypatch.setattr(
        prefix_tree._RankedSets,
        "overlaps",
        lambda *args: edge_lengths.append(len(args[2])) or original_overlaps(*args),
    )
    indexed = [{*range(10), *range(100 + start, 110 + start)} for start in range(11)]
    assert tree_pairs(indexed, [set(range(100, 120))], 90) == []
    assert edge_lengths == [10]
