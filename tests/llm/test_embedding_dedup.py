"""Test the vector index against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, lit

from draftlens.llm import embedding_dedup, queries
from draftlens.llm.embedding_dedup import IndexSettings, link_vectors
from draftlens.llm.quantiser import Quantiser
from tests.builders import rows_of
from tests.llm.builders import components_and_degrees


def table(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def turned(rng, vectors, cosines):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def actual_and_expected_summaries(spark, vectors, labels, index_settings):
    vectors = vectors.astype(np.float32)
    unit_vectors = l2_normalize(vectors.astype(float))
    pairs = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
        )
    )
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
    result_df = link_vectors(table(spark, rows), 0.93, index_settings)
    summary = {
        row.vec_id: (row.component_id, row.n_links) for row in result_df.collect()
    }
    return summary, components_and_degrees(range(len(labels)), pairs.tolist())


def test_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2_000, 64)))
    labels = rng.integers(2, size=2_000)
    neighbors = turned(rng, originals, rng.uniform(0.92, 0.945, 2_000)) * rng.uniform(
        0.1, 9, (2_000, 1)
    )
    actual, expected = actual_and_expected_summaries(
        spark,
        np.vstack((originals, neighbors)),
        np.tile(labels, 2),
        IndexSettings(sample=1_000),
    )
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in expected)
    assert (
        sum(degree for _, degree in actual.values())
        >= 0.95 * sum(degree for _, degree in expected.values())
        > 2_000
    )


def test_recall_on_clustered_vectors_across_regions_in_approximate_and_exact_modes(
    spark,
):
    rng = np.random.default_rng(4)
    centres = np.repeat(l2_normalize(rng.normal(size=(30, 64))), 100, axis=0)
    vectors = turned(rng, centres, rng.uniform(0.9, 0.98, 3_000))
    labels = np.zeros(3_000, int)
    actual, expected = actual_and_expected_summaries(
        spark, vectors, labels, IndexSettings(sample=1_000, block=600)
    )
    assert (
        sum(degree for _, degree in actual.values())
        >= 0.9 * sum(degree for _, degree in expected.values())
        > 10_000
    )
    assert (
        actual_and_expected_summaries(
            spark, vectors, labels, IndexSettings(sample=1_000, block=600, recall=1)
        )[0]
        == expected
    )


def test_embedding_components_query(spark, tmp_path):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [0.94, 0.34], 0),
        (3, [0.77, 0.64], 0),
        (4, [1.0, 0.0], 1),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (4, 0, 4, True)]
    assert rows_of(queries.embedding_components(spark, str(tmp_path))) == expected


def test_splits_skewed_inverted_list_without_dropping_or_duplicating_links(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    centre = np.repeat(l2_normalize(rng.normal(size=(1, 30))), 300, axis=0)
    dense_cluster = turned(rng, centre, rng.uniform(0.93, 1, 300))
    vectors = np.vstack((dense_cluster, centre[:60], rng.normal(size=(300, 30))))
    actual, expected = actual_and_expected_summaries(
        spark,
        vectors,
        rng.integers(2, size=660),
        IndexSettings(sample=40, recall=1, block=16),
    )
    assert actual == expected


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    rows += [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (31, [1e30, 2e30], 0)]
    rows += [(32, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)]
    df = table(spark, rows).withColumns(
        {name: lit("mine") for name in ("id", "kept", "list")}
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23)]
    assert rows_of(link_vectors(df)) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(table(spark, [])).collect() == []


def test_lookup_distances_are_within_quantisation_error_and_prune_most_pairs():
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(3_000, 64)))
    quantiser = Quantiser.fit(
        vectors[:1_000], lists=50, cosine=0.93, recall=0.99, seed=0
    )
    lists, codes, errors = quantiser.encode(vectors)
    mask = lists[:, 0] == 0
    estimates = quantiser.distances(vectors, 0, codes[mask])
    assert (
        abs(estimates - np.linalg.norm(vectors[mask, None] - vectors, axis=2))
        <= errors[mask, None] + 1e-3
    ).all()
    assert (estimates <= math.sqrt(0.14) + errors[mask, None]).mean() < 0.01
    assert quantiser.probes < 25


def test_maintains_recall_with_more_lists_than_sampled_vectors(spark):
    rng = np.random.default_rng(5)
    originals = l2_normalize(rng.normal(size=(1_500, 32)))
    vectors = np.vstack(
        (originals, turned(rng, originals, rng.uniform(0.925, 0.95, 1_500)))
    )
    actual, expected = actual_and_expected_summaries(
        spark,
        vectors,
        np.zeros(3_000, int),
        IndexSettings(sample=400, list_size=5, block=100),
    )
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in expected)
    assert (
        sum(degree for _, degree in actual.values())
        >= 0.95 * sum(degree for _, degree in expected.values())
        > 2_000
    )


def test_two_level_list_ranking_matches_brute_force():
    vectors = l2_normalize(np.random.default_rng(6).normal(size=(600, 16))).astype(
        np.float32
    )
    quantiser = Quantiser.fit(vectors[:480], lists=900, cosine=0.93, recall=1, seed=0)
    all_list_ids = np.arange(900)
    assert quantiser.probes == len(quantiser.coarse) == 900
    distances = np.linalg.norm(
        vectors[:, None] - quantiser.coarse.middles(all_list_ids), axis=2
    )
    lists, codes, errors = quantiser.encode(vectors)
    assert (np.sort(lists) == all_list_ids).all()
    assert np.allclose(
        np.take_along_axis(distances, lists, 1), np.sort(distances), atol=1e-4
    )
    estimates = quantiser.distances(vectors, lists[:, 0], codes)
    assert (
        abs(estimates - np.linalg.norm(vectors[:, None] - vectors, axis=2))
        <= errors[:, None] + 1e-3
    ).all()
    _, region_sizes = np.unique(
        quantiser.coarse.regions(120)[all_list_ids], return_counts=True
    )
    assert (len(region_sizes), region_sizes.min(), region_sizes.max()) == (120, 7, 8)


def test_full_vectors_are_shuffled_once_and_fetched_only_for_candidate_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    originals = l2_normalize(rng.normal(size=(3_000, 64)))
    vectors = np.vstack((originals, turned(rng, originals[:20], np.full(20, 0.99))))
    shuffle_counts = []
    original_by_cell = embedding_dedup._by_cell

    def count_shuffled_rows(df):
        shuffle_counts.append(df.agg(count("*"), count("embedding")).first())
        return original_by_cell(df)

    monkeypatch.setattr(embedding_dedup, "_by_cell", count_shuffled_rows)
    actual, expected = actual_and_expected_summaries(
        spark, vectors, np.zeros(3_020, int), IndexSettings(block=400)
    )
    (num_rows, num_full_vectors), (_, num_fetched) = shuffle_counts
    assert actual == expected
    assert num_rows > 3 * num_full_vectors == 3 * len(vectors)
    assert 40 <= num_fetched < 60


@pytest.mark.parametrize(
    "setting",
    [{"sample": 0}, {"block": 0}, {"list_size": 0}, {"recall": 0}, {"recall": 1.1}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match="index"):
        IndexSettings(**setting)
