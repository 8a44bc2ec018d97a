"""Tests for periodic runs against a brute-force search of every period at every word. All texts are synthetic."""

import os
import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from draftlens.llm import periodic_runs, queries, tandem_repeats
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose
from tests.llm.plain_runs import find_maximal_runs, run_digest

SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 5)), max_size=8
).map(
    lambda runs: [
        -1,
        *(symbol for unit, repeats in runs for symbol in unit * repeats),
        -2,
    ]
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(SEQUENCES)
def test_enhanced_suffix_array_and_runs_match_brute_force(symbols):
    suffix_array, rank, lcp = tandem_repeats.EnhancedSuffixArray.of(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert (suffixes, rank[suffix_array].tolist()) == (
        sorted(suffixes),
        list(range(len(symbols))),
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]
    assert list(
        zip(*tandem_repeats.find_runs(np.array(symbols)), strict=True)
    ) == find_maximal_runs(symbols)


def test_finds_runs_in_fibonacci_word_with_small_step_size(monkeypatch):
    monkeypatch.setattr(tandem_repeats, "_STEP", 50)
    previous, word = [0], [0, 1]
    while len(word) < 900:
        previous, word = word, word + previous
    runs = tandem_repeats.find_runs(np.array([-1, *word, -2]))
    assert list(zip(*runs, strict=True)) == find_maximal_runs([-1, *word, -2])


def test_run_digests_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a\t" * 6,
        "a " * 3,
        "a b " * 3 + "a",
        "a b\n" * 4,
        "x " + ("é " * 6 + "b ") * 4,
    ]
    for _ in range(200):
        runs = (
            f"{prose(rng, rng.randrange(1, 7), 3)} " * rng.randrange(1, 8)
            for _ in range(5)
        )
        texts.append("".join(runs) * rng.choice((1, 1, 4)))
    expected = [(doc_id, *run_digest(text)) for doc_id, text in enumerate(texts)]
    assert rows_of(queries.run_digests(documents(spark, enumerate(texts)))) == expected


def test_handles_long_texts_null_and_duplicate_ids_and_column_collisions(spark):
    unit = prose(random.Random(2), 50_000, 10**9)
    rows = [
        (None, "start " + "go " * 300_000),
        (1, f"{unit} " * 4),
        (2, None),
        (2, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("runs", "collapsed", "start")}
    )
    assert rows_of(
        periodic_runs.collapse_runs(docs_df), "doc_id", "runs", "collapsed", "start"
    ) == [
        (None, [(1, 300_000, 1)], "start go", "mine"),
        (1, [(0, 200_000, 50_000)], unit, "mine"),
        *[(2, [], "", "mine")] * 2,
    ]


def test_handles_empty_table(spark):
    assert queries.run_digests(documents(spark, [])).collect() == []
