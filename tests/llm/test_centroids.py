"""Test that k-means with distance pruning exactly matches standard k-means. All vectors are synthetic."""

import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from draftlens.llm import queries
from draftlens.llm.centroids import (
    KMeansConfig,
    Rotation,
    cluster_vectors,
    compute_pruned_distances,
)
from tests.builders import rows_of

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_k_means(
    embeddings: dict[int, list], config: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    """Run standard k-means and return the (vec_id, cluster, squared distance) assignments and the centroids."""
    vectors = {
        key: [math.floor(config.scale * x) for x in vector]
        for key, vector in sorted(embeddings.items())
    }
    shuffled_ids = sorted(
        vectors, key=lambda key: sha256(f"{config.seed}:{key}".encode()).hexdigest()
    )
    centroids = [vectors[key] for key in shuffled_ids[: config.clusters]]

    def assign_clusters() -> list[tuple]:
        distances = {
            key: np.square(np.subtract(centroids, vector)).sum(axis=1)
            for key, vector in vectors.items()
        }
        return [(key, row.argmin(), row.min()) for key, row in distances.items()]

    for _ in range(config.iterations):
        assignments = assign_clusters()
        for cluster_id in range(len(centroids)):
            if members := [
                vectors[key] for key, cluster, _ in assignments if cluster == cluster_id
            ]:
                centroids[cluster_id] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
    return assign_clusters(), centroids


@pytest.mark.parametrize("leading", [0, 2, 4])
def test_matches_reference_with_ties_and_duplicate_vectors(spark, leading):
    points = np.random.default_rng(leading).integers(-2, 2, (400, 4)) / 2 + 1_000
    points[::2] = points[0]
    embeddings = dict(enumerate(points.tolist(), start=-9))
    config = KMeansConfig(9, 3, 4, scale=2, leading=leading)
    clustering = cluster_vectors(
        spark.createDataFrame(embeddings.items(), SCHEMA), config
    )
    assert (
        rows_of(clustering.assignments),
        clustering.centroids.tolist(),
    ) == reference_k_means(embeddings, config)


def test_lower_bound_prunes_most_centroids_and_keeps_nearest():
    rng = np.random.default_rng(1)
    centroids = (rng.normal(size=(32, 8)) @ rng.normal(size=(8, 64)) * 10).astype(
        np.int64
    )
    vectors = centroids[rng.integers(32, size=2_000)] + rng.integers(
        -12, 12, (2_000, 64)
    )
    augmented = np.column_stack((vectors, np.ones(len(vectors))))
    rotation = Rotation.from_moments(augmented.T @ augmented, leading=8)
    pruned = compute_pruned_distances(
        vectors, rotation.sketch(vectors), centroids, rotation.sketch(centroids)
    )
    exact = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert (pruned.argmin(axis=1) == exact.argmin(axis=1)).all()
    assert (pruned == exact).mean() < 0.1


def test_handles_invalid_rows_duplicate_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 100_000,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        (1, [0.0, 0.0]),
        (1, [-0.5, 0.0]),
        (2, [-0.01, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"vector": lit(1), "cluster": lit("mine")}
    )
    clustering = cluster_vectors(embeddings_df, KMeansConfig(dimensions=2))
    assert rows_of(clustering.assignments, "vec_id", "distance") == [(1, 0), (2, 0)]
    assert rows_of(clustering.clusters(), "centroid", "size", "inertia") == [
        ([-1, 0], 1, 0),
        ([0, 0], 1, 0),
    ]


def test_handles_empty_input_and_raises_on_overflow(spark):
    assert (
        cluster_vectors(spark.createDataFrame([], SCHEMA), KMeansConfig())
        .clusters()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(
            spark.createDataFrame([(1, [-1e30])], SCHEMA), KMeansConfig(dimensions=1)
        )


def test_centroid_clusters_query_matches_reference(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pydict()
    assignments, centroids = reference_k_means(
        dict(zip(table["vec_id"], table["embedding"], strict=True)), KMeansConfig()
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert (
        rows_of(queries.centroid_clusters(spark, str(data_root / "sf0.1"))) == expected
    )
