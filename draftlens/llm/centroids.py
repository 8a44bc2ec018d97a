"""Exact integer k-means that uses lower bounds to prune most distance computations.

Rotating vectors onto their principal axes (PCA) preserves distances and concentrates variance in the leading
coordinates. A vector's *sketch* is those coordinates plus the norm of the rest. By the triangle inequality, the
distance between two sketches is a lower bound on the distance between their vectors. Exact integer distances are
therefore computed only for centroids whose bound is within the best distance so far. Floating point is used only for
pruning, so results are reproducible across machines.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    count,
    floor,
    forall,
    from_json,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_sum,
)

from draftlens.llm import corpus
from draftlens.llm.batches import Batches, lists
from draftlens.sources.storage import (
    empty_frame,
    scratch_folder,
    scratch_scope,
    materialize_table,
)

_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_PAIRS_PER_STEP = 1 << 15
_MAX_DISTANCE = np.iinfo(np.int64).max
# Lower bounds are reduced by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings. Each component x is quantised to floor(`scale` * x); sketches keep `leading` coordinates."""

    clusters: int = 16
    iterations: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1
    leading: int = 16

    def __post_init__(self):
        if (
            min(self.clusters, self.dimensions) < 1
            or min(self.iterations, self.leading) < 0
        ):
            raise ValueError(
                "Clustering needs a cluster and a dimension, and no count may be negative."
            )


@dataclass(frozen=True)
class Clustering:
    """Materialised `assignments` (vec_id, cluster, distance) and the final `centroids`, one row per cluster."""

    assignments: DataFrame
    centroids: np.ndarray

    def clusters(self) -> DataFrame:
        """Return (cluster, size, inertia, centroid) for each non-empty cluster. Inertia is null on 64-bit overflow."""
        centroids = from_json(lit(str(self.centroids.tolist())), "array<array<bigint>>")
        aggregates = count("*").alias("size"), try_sum("distance").alias("inertia")
        return (
            self.assignments.groupBy("cluster")
            .agg(*aggregates)
            .withColumn("centroid", centroids[col("cluster")])
        )


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the `mean`, the principal `axes` as columns, and the number of `leading` axes in a sketch."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def from_moments(cls, moments: np.ndarray, leading: int) -> "Rotation":
        """Fit the rotation from the summed outer products of all vectors, each augmented with a trailing 1."""
        mean = moments[-1, :-1] / moments[-1, -1]
        _, axes = np.linalg.eigh(
            moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean)
        )
        return cls(mean, axes[:, ::-1].copy(), leading)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's leading rotated coordinates, followed by the norm of the remaining ones."""
        rotated = (vectors - self.mean) @ self.axes
        return np.column_stack(
            (
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            )
        )


def cluster_vectors(embeddings: DataFrame, config: KMeansConfig) -> Clustering:
    """Cluster (vec_id, embedding) rows with Lloyd's algorithm, shuffling only per-task partial sums for each cluster.

    The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<vec_id>`, or all vectors if there are
    fewer vectors than clusters. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and updates each non-empty cluster's centroid to the floor of its mean. A final assignment pass produces
    the result, with squared distances.

    Vectors that are null, have the wrong dimension (however large), or contain a null or non-finite component are
    dropped; if none remain, the result is empty. Identical vectors are all counted. Extra columns are ignored, and ids
    are handled as in `deduplicate_by_id`. Raises ValueError if a component is large enough that a squared distance
    could overflow 64 bits.
    """
    spark = embeddings.sparkSession
    output_dir = scratch_folder(spark, "assignments")
    with scratch_scope():
        points = materialize_table(_quantise_embeddings(embeddings, config))
        sample_key = sha2(concat_ws(":", lit(config.seed), "vec_id"), 256)
        initial_rows = (
            points.withColumn("draw", sample_key).orderBy("draw").take(config.clusters)
        )
        centroids = np.array([row.vector for row in initial_rows], np.int64)
        if not initial_rows:
            return Clustering(empty_frame(spark, _ASSIGNMENT_SCHEMA), centroids)
        _check_distance_overflow(points, config)
        moments = _merge_partial_sums(
            points.select("vector").mapInArrow(_compute_moments, "sums array<double>"),
            "double",
        )
        rotation = Rotation.from_moments(
            np.reshape(moments, (config.dimensions + 1, -1)), config.leading
        )
        schema = "vec_id bigint, vector array<bigint>, sketch array<double>"
        sketched = materialize_table(
            points.mapInArrow(partial(_with_sketches, rotation), schema)
        )
        for _ in range(config.iterations):
            centroids = _update_centroids(centroids, sketched.drop("vec_id"), rotation)
        assignments = sketched.mapInArrow(
            partial(_assign_clusters, rotation, centroids), _ASSIGNMENT_SCHEMA
        )
        return Clustering(materialize_table(assignments, output_dir), centroids)


def compute_pruned_distances(
    vectors: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> np.ndarray:
    """Return squared vector-to-centroid distances, with the int64 maximum for pruned pairs that can't be nearest."""
    squared_norms = np.square(sketches).sum(axis=1)[:, None] + np.square(
        centroid_sketches
    ).sum(axis=1)
    lower_bounds = (1 - _TOLERANCE) * squared_norms - 2 * sketches @ centroid_sketches.T
    distances = np.full(lower_bounds.shape, _MAX_DISTANCE)

    def fill_distances(rows: np.ndarray, columns: np.ndarray) -> None:
        differences = vectors[rows] - centroids[columns]
        distances[rows, columns] = np.einsum("ij,ij->i", differences, differences)

    fill_distances(np.arange(len(vectors)), lower_bounds.argmin(axis=1))
    fill_distances(
        *np.nonzero(
            (lower_bounds <= distances.min(axis=1, keepdims=True))
            & (distances == _MAX_DISTANCE)
        )
    )
    return distances


def _quantise_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    vectors = corpus.deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    quantised = transform(
        "embedding", lambda component: floor(component.cast("double") * config.scale)
    )
    return vectors.filter((size("embedding") == config.dimensions) & is_finite).select(
        "vec_id", quantised.alias("vector")
    )


def _check_distance_overflow(points: DataFrame, config: KMeansConfig) -> None:
    min_value, max_value = points.agg(
        F.min(array_min("vector")), F.max(array_max("vector"))
    ).first()
    if config.dimensions * (2 * max(-min_value, max_value)) ** 2 >= _MAX_DISTANCE:
        raise ValueError(
            f"With components from {min_value} to {max_value}, distances may exceed 64 bits; lower the scale."
        )


def _update_centroids(
    centroids: np.ndarray, sketched: DataFrame, rotation: Rotation
) -> np.ndarray:
    partial_sums = sketched.mapInArrow(
        partial(_compute_cluster_sums, rotation, centroids), "sums array<bigint>"
    )
    totals = np.array(
        list(map(int, _merge_partial_sums(partial_sums, "decimal(28)"))), object
    ).reshape(len(centroids), -1)
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _merge_partial_sums(partial_sums: DataFrame, sum_type: str) -> list:
    """Sum the per-task `sums` arrays element-wise."""
    totals = (
        partial_sums.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast(sum_type)))
    )
    return [total for _, total in sorted(totals.collect())]


def _compute_moments(batches: Batches) -> Batches:
    moments = None
    for batch in filter(len, batches):
        augmented = _append_ones_column(_to_matrix(batch["vector"])).astype(float)
        moments = augmented.T @ augmented + (0 if moments is None else moments)
    if moments is not None:
        yield pa.record_batch({"sums": [moments.ravel()]})


def _with_sketches(rotation: Rotation, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        sketches = rotation.sketch(_to_matrix(batch["vector"]))
        yield batch.append_column(
            "sketch",
            lists(np.arange(0, sketches.size + 1, sketches.shape[1]), sketches.ravel()),
        )


def _compute_cluster_sums(
    rotation: Rotation, centroids: np.ndarray, batches: Batches
) -> Batches:
    sums = np.zeros_like(_append_ones_column(centroids))
    for _, vectors, distances in _iter_distances(rotation, centroids, batches):
        np.add.at(sums, distances.argmin(axis=1), _append_ones_column(vectors))
    yield pa.record_batch({"sums": [sums.ravel()]})


def _assign_clusters(
    rotation: Rotation, centroids: np.ndarray, batches: Batches
) -> Batches:
    for rows, _, distances in _iter_distances(rotation, centroids, batches):
        cluster = distances.argmin(axis=1).astype(np.int32)
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "cluster": cluster,
                "distance": distances.min(axis=1),
            }
        )


def _iter_distances(
    rotation: Rotation, centroids: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    centroid_sketches = rotation.sketch(centroids)
    step = max(_PAIRS_PER_STEP // len(centroids), 1)
    for rows in (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        vectors = _to_matrix(rows["vector"])
        yield rows, vectors, compute_pruned_distances(
            vectors, _to_matrix(rows["sketch"]), centroids, centroid_sketches
        )


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _append_ones_column(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, 1)), constant_values=1)
