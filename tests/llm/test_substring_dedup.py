"""Tests for substring deduplication against a brute-force scan that tracks all previously seen windows."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from draftlens.llm import batches, parcels, substring_dedup
from tests.builders import rows_of
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    split_words,
)


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (key := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(key)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for index, word in enumerate(words) if index not in removed],
        )
    return results


def make_corpus():
    rng = random.Random(1)
    passage, base = prose(rng, 60), prose(rng, 150)
    texts = [
        f"{prose(rng, rng.randrange(40))} {passage}\n{prose(rng, 25)}"
        for _ in range(60)
    ]
    texts += (
        [base] * 30
        + [replace_random_words(rng, base, 3) for _ in range(10)]
        + [base.upper(), "la " * 500, "a b c " * 40]
    )
    texts += (
        [prose(rng, 200, vocabulary=2) for _ in range(5)]
        + [prose(rng, 30_000) + " " + base]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [" ".join(passage.split()[:length]) for length in (19, 20, 21)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 1 << 20), (20, 3_000), (7, 500), (1, 2_000)]
)
def test_retained_words_match_brute_force_across_bucket_sizes(
    spark, as_if_large, window, bucket_bytes
):
    rows = make_corpus()
    results = substring_dedup.remove_repeats(
        documents(spark, rows, partitions=4), window, bucket_bytes
    ).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in results
    } == brute_force(rows, window)
    assert all(
        row.text == dict(rows)[row.doc_id] for row in results if row.n_removed == 0
    )


def test_multi_stage_shuffle_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "Route", partial(parcels.Route, fan_out=5))
    results = substring_dedup.remove_repeats(
        documents(spark, make_corpus()), 20, bucket_bytes=3_000
    ).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in results
    } == brute_force(make_corpus(), 20)


def test_preserves_surrounding_whitespace_and_reports_removed_spans(spark):
    docs_df = documents(spark, [(2, "Title\n\nx y z then\tmore x y z"), (1, "x y z")])
    assert rows_of(substring_dedup.remove_repeats(docs_df, 3), "text") == [
        ("Title\n\nthen\tmore",),
        ("x y z",),
    ]
    assert rows_of(substring_dedup.find_repeated_spans(docs_df, 3)) == [
        (2, 1, 4),
        (2, 6, 9),
    ]


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a a"), (2, "a b c")]
    )
    docs_df = docs_df.withColumns(
        {
            name: lit("mine")
            for name in ("spans", "doc", "cut", "start", "n_words", "a.b")
        }
    )
    deduplicated_df = substring_dedup.remove_repeats(docs_df, 2)
    assert rows_of(deduplicated_df, "doc_id", "text", "n_words", "spans", "`a.b`") == [
        (1, "a b", 2, "mine", "mine"),
        (2, "c", 3, "mine", "mine"),
    ]


def test_filtering_on_counts_does_not_reevaluate_udf(spark):
    modified_df = substring_dedup.remove_repeats(
        documents(spark, [(1, "a a")]), 1
    ).filter("n_removed > 0")
    assert (
        modified_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_handles_empty_table(spark):
    assert substring_dedup.remove_repeats(documents(spark, [])).collect() == []


def test_distinguishes_windows_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        batches.HashedWords,
        "span_hashes",
        lambda _, starts, __: np.zeros(len(starts), np.int64),
    )
    windows = substring_dedup._Windows(
        pa.record_batch({"doc_id": [2, 1], "text": ["a b c d", "c d a b"]}), 2
    )
    assert windows.repeated().tolist() == [True, False, True, False, False, False]


def test_distributes_windows_from_skewed_slots_across_buckets():
    rng = random.Random(2)
    batch = pa.record_batch({"doc_id": [0], "text": [prose(rng, 4_000)]})
    default_routing = substring_dedup._Routing(20, parcels.Route(buckets=8))
    skew_routing = substring_dedup._Routing(
        20, parcels.Route(buckets=8), crowded_slots=tuple(range(0, 128, 8))
    )

    def get_window_counts(routing):
        unpacked = parcels.unpack(
            substring_dedup._deduplicate_and_route(routing, [batch]),
            substring_dedup._RUN_SCHEMA,
        )
        return [rows["windows"].to_numpy() for rows in unpacked]

    assert 8 < np.concatenate(get_window_counts(default_routing)).mean() < 11
    assert (
        get_window_counts(skew_routing)[0].sum()
        < get_window_counts(default_routing)[0].sum() / 4
    )
    assert np.concatenate(get_window_counts(skew_routing)).sum() == 3_981


def test_shuffle_stage_size_is_similar_for_200_and_300_000_buckets():
    rng = random.Random(3)
    batch = pa.record_batch(
        {"doc_id": range(600), "text": [prose(rng, 1_000) for _ in range(600)]}
    )
    routings = (
        substring_dedup._Routing(20, parcels.Route(n_buckets))
        for n_buckets in (200, 300_000)
    )
    few_buckets_table, many_buckets_table = (
        pa.Table.from_batches(substring_dedup._deduplicate_and_route(routing, [batch]))
        for routing in routings
    )
    assert len(many_buckets_table) < 600
    assert many_buckets_table.nbytes < 1.25 * few_buckets_table.nbytes
