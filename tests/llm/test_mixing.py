"""Check targets against hand-computed values, the knapsack against brute force, and the mix against its plan."""

import math
import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from draftlens.llm.mixing import MixConfig, bounded_knapsack, fit_budget, mix, plan_mix
from tests.builders import rows_of
from tests.llm.builders import documents

RECIPE = MixConfig((3, 1, 2), budget=1.5, max_epochs=2)


def make_sized_documents(*sources):
    pairs = [(source, size) for source, sizes in sources for size in sizes]
    return [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(pairs)
    ]


def test_caps_targets_and_redistributes_excess(spark):
    """Of 1,500 words, "B" (weight 3) is capped at 200, "b" (2) at 300, then null (3) at 700; "a" (1) gets 300."""
    rows = make_sized_documents(
        ("a", [10] * 40), ("B", [10] * 10), (None, [10] * 35), ("b", [10] * 15)
    )
    plan_df = plan_mix(documents(spark, rows), RECIPE)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [
        (None, 350, 700, 700),
        ("B", 100, 200, 200),
        ("a", 400, 300, 300),
        ("b", 150, 300, 300),
    ]
    assert rows_of(totals_df) == expected


def test_plan_meets_budgets_exactly_and_is_deterministic(spark, as_if_large):
    rng = random.Random(1)
    rows = make_sized_documents(
        ("hot", [7] * 900 + [1, 2, 3, 0]),
        *((name, rng.choices(range(400), k=300)) for name in "xyz"),
    )
    plan_rows = plan_mix(documents(spark, rows), RECIPE).collect()
    sampled_words = Counter()
    for row in plan_rows:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken == row["size"] * row.copies <= 2 * row["size"]
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in plan_rows)
    )
    assert sorted(
        plan_mix(documents(spark, rows[::-1], partitions=1), RECIPE).collect()
    ) == sorted(plan_rows)


def test_mix_upsamples_by_named_weights_with_edge_case_rows(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c", None, "x"),
        (2, None, None, "x"),
    ]
    rows += [
        (3, "d e f g", None, "unlisted"),
        (4, "", None, "empty"),
        (5, "h " * 50_000, None, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("size", "copies", "doc")}
    )
    mixed_df = mix(
        docs_df, MixConfig({"x": 1, None: 1, "empty": 5}, budget=9, max_epochs=3)
    )
    assert mixed_df.columns == [*docs_df.columns, "mix_copy"]
    assert rows_of(mixed_df, "doc_id", "mix_copy", "copies") == list(
        product((1, 5), (1, 2, 3), ["mine"])
    )


def test_plan_matches_python_reference(spark):
    rng = random.Random(2)
    doc_counts = {"a": 9, "b": 120, "c": 40, "d": 60, None: 70}
    rows = make_sized_documents(
        *(
            (source, rng.choices((0, 3, 10, 11, 40), k=count))
            for source, count in doc_counts.items()
        )
    )
    sizes = {doc_id: len(text) // 2 for doc_id, text, *_ in rows}
    totals = {
        source: sum(sizes[row[0]] for row in rows if row[3] == source)
        for source in doc_counts
    }
    weights, targets, capped = dict(zip(doc_counts, cycle(RECIPE.weights))), {}, set()
    while not targets or any(
        targets[source] > 2 * totals[source] for source in doc_counts
    ):
        capped |= {source for source in targets if targets[source] > 2 * totals[source]}
        remaining_budget = 1.5 * sum(totals.values()) - sum(
            2 * totals[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in doc_counts if source not in capped
        )
        targets = {
            source: 2 * totals[source] if source in capped else scale * weights[source]
            for source in doc_counts
        }

    docs_df, copies = documents(spark, rows), {}
    hashes = dict(
        docs_df.select("doc_id", xxhash64(lit(RECIPE.seed), "doc_id")).collect()
    )
    for source_index, source in enumerate(doc_counts):
        epochs, remainder = divmod(targets[source], totals[source])
        doc_ids = [doc_id for doc_id, *_, doc_source in rows if doc_source == source]
        lengths, counts = np.unique(
            [sizes[doc_id] for doc_id in doc_ids], return_counts=True
        )
        quotas = fit_budget(
            lengths,
            counts,
            round(remainder),
            np.random.default_rng([RECIPE.seed, source_index]),
        )
        for length, count, quota in zip(lengths, counts, quotas, strict=True):
            ranked = sorted(
                (hashes[doc_id] % math.isqrt(count), hashes[doc_id], doc_id)
                for doc_id in doc_ids
                if sizes[doc_id] == length
            )
            copies |= {
                doc_id: (epochs + (rank < quota)) * (length > 0)
                for rank, (*_, doc_id) in enumerate(ranked)
            }
    expected = [
        (doc_id, pytest.approx(targets[source]), copies[doc_id])
        for doc_id, *_, source in rows
    ]
    assert rows_of(plan_mix(docs_df, RECIPE), "doc_id", "target", "copies") == expected


def test_handles_empty_table(spark):
    assert plan_mix(documents(spark, []), RECIPE).collect() == []


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected = bounded_knapsack(lengths, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert abs(lengths @ selected - budget) == min_error
    assert ((selected >= 0) & (selected <= counts)).all()


def test_fits_large_budget_without_length_bias():
    lengths = np.arange(1, 3_000)
    counts = np.full(2_999, 10**6)
    budget = int(lengths @ counts * 0.3) + 1
    quotas = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ quotas == budget
    assert np.allclose(quotas / counts, 0.3, atol=0.01)
