"""An inverted file index with product-quantised residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011).

The coarse quantiser has two levels, so millions of lists can be trained from a bounded sample (Babenko and Lempitsky,
"Efficient indexing of billion-scale datasets of deep descriptors", 2016).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_SAMPLE_PER_CENTRE = 16
_SUBSPACE_WIDTH = 4
_CODEWORDS = 64
_VECTORS_PER_CODEWORD = 64
_LLOYD_STEPS = 8
_CALIBRATION_PAIRS = 2048
_ELEMENTS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class Regions:
    """A mapping from inverted list ids to region ids, where a region is a group of neighbouring lists."""

    of_centres: np.ndarray
    of_offsets: np.ndarray

    def __getitem__(self, lists: np.ndarray) -> np.ndarray:
        centre_ids, offset_ids = np.divmod(lists, len(self.of_offsets))
        return (
            self.of_centres[centre_ids] * len(self.of_offsets)
            + self.of_offsets[offset_ids]
        )


@dataclass(frozen=True)
class Coarse:
    """A two-level coarse quantiser with one inverted list centred on each sum of a centre and an offset.

    A search only considers the lists of a vector's `beam` nearest centres.
    """

    centres: np.ndarray
    offsets: np.ndarray
    beam: int

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rng: np.random.Generator) -> "Coarse":
        """Train approximately `lists` inverted lists, with the beam covering all centres.

        Each level is capped at one centroid per 16 sample vectors.
        """
        max_centroids = max(len(sample) // _SAMPLE_PER_CENTRE, 1)
        offset_count = min(math.ceil(lists / max_centroids), max_centroids)
        centres = _k_means(
            sample, min(math.ceil(lists / offset_count), max_centroids), rng
        )
        return cls(
            centres,
            _k_means(
                sample - centres[_find_nearest_centres(sample, centres)],
                offset_count,
                rng,
            ),
            len(centres),
        )

    def __len__(self) -> int:
        return len(self.centres) * len(self.offsets)

    def middles(self, lists: np.ndarray) -> np.ndarray:
        """Return the centroid of each given list."""
        centre_ids, offset_ids = np.divmod(lists, len(self.offsets))
        return self.centres[centre_ids] + self.offsets[offset_ids]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's `k` nearest lists, sorted by distance."""
        nearest_lists = (
            np.take_along_axis(lists, _smallest_k_indices(sq_distances, k), 1)
            for _, lists, sq_distances in self._in_beam(vectors)
        )
        return np.concatenate(list(nearest_lists))

    def ranks(self, vectors: np.ndarray, target_lists: np.ndarray) -> np.ndarray:
        """Return the probe count each vector needs to reach its target list, or infinity if it is outside the beam."""
        ranks = np.empty(len(vectors))
        for rows, lists, sq_distances in self._in_beam(vectors):
            target_sq_distances = np.where(
                lists == target_lists[rows, None], sq_distances, np.inf
            ).min(axis=1)
            ranks[rows] = np.where(
                target_sq_distances < np.inf,
                (sq_distances <= target_sq_distances[:, None]).sum(axis=1),
                np.inf,
            )
        return ranks

    def regions(self, num_regions: int) -> Regions:
        """Partition the lists into about `num_regions` regions by centre, and by offset if there are too few centres."""
        return Regions(
            _bisect_points(self.centres, num_regions),
            _bisect_points(self.offsets, math.ceil(num_regions / len(self.centres))),
        )

    def _in_beam(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, candidate list ids, squared distances) for each batch of vectors."""
        batch_size = max(
            _ELEMENTS_PER_STEP
            // (len(self.centres) + self.beam * max(self.offsets.shape)),
            1,
        )
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(vectors), batch_size)
        ):
            centre_ids = _smallest_k_indices(
                _squared_distances(vectors[rows], self.centres), self.beam
            )
            residuals = (vectors[rows, None] - self.centres[centre_ids]).reshape(
                centre_ids.size, -1
            )
            lists = centre_ids[:, :, None] * len(self.offsets) + np.arange(
                len(self.offsets)
            )
            yield rows, lists.reshape(len(centre_ids), -1), _squared_distances(
                residuals, self.offsets
            ).reshape(len(centre_ids), -1)


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: the coarse quantiser, one codebook per subspace, and the number of lists to probe per vector."""

    coarse: Coarse
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float, seed: int
    ) -> "Quantiser":
        """Train on unit vectors, with enough probes to reach `recall` for pairs whose similarity is exactly `cosine`.

        A `recall` of 1 probes every list. The codebooks are trained on the first 4,096 sample vectors, 64 per codeword;
        they only affect how many pairs the table lookups prune, never whether a match is found.
        """
        rng = np.random.default_rng(seed)
        sample = resize_vectors(
            sample, math.ceil(sample.shape[1] / _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        )
        coarse = Coarse.fit(sample, lists, rng)
        probes = len(coarse)
        if recall < 1:
            coarse, probes = _calibrate_probes(
                coarse, *_make_threshold_pairs(sample, cosine, rng), recall
            )
        codebook_sample = sample[: _CODEWORDS * _VECTORS_PER_CODEWORD]
        residuals = _split_subspaces(
            codebook_sample - coarse.middles(coarse.nearest(codebook_sample, 1)[:, 0])
        )
        return cls(
            coarse,
            np.stack(
                [
                    _k_means(subvectors, min(_CODEWORDS, len(codebook_sample)), rng)
                    for subvectors in residuals
                ]
            ),
            probes,
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (assigned list first), PQ codes and reconstruction error."""
        unit_vectors = self._fitted(unit_vectors)
        lists = self.coarse.nearest(unit_vectors, self.probes)
        distance_tables = _squared_distances(
            self.codebooks,
            _split_subspaces(unit_vectors - self.coarse.middles(lists[:, 0])),
        )
        return (
            lists,
            distance_tables.argmin(axis=1).T.astype(np.uint8),
            np.sqrt(np.maximum(distance_tables.min(axis=1).sum(axis=0), 0)),
        )

    def distances(
        self,
        unit_vectors: np.ndarray,
        assigned_lists: np.ndarray | int,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Compute asymmetric distances from vectors encoded in `assigned_lists` (rows) to exact vectors (columns).

        The lookup tables hold inner products, which are independent of the list, so one set serves codes from all lists.
        """
        unit_vectors = self._fitted(unit_vectors)
        lists, inverse = np.unique(
            np.broadcast_to(assigned_lists, len(codes)), return_inverse=True
        )
        centroids = self.coarse.middles(lists)
        inner_products = (centroids @ unit_vectors.T)[inverse]
        for table, subspace_codes in zip(
            self.codebooks @ _split_subspaces(unit_vectors).mT, codes.T, strict=True
        ):
            inner_products += table[subspace_codes]
        decoded = centroids[inverse] + self.codebooks[
            np.arange(codes.shape[1]), codes
        ].reshape(len(codes), -1)
        return np.sqrt(
            np.maximum(
                (decoded**2).sum(axis=1)[:, None]
                - 2 * inner_products
                + (unit_vectors**2).sum(axis=1),
                0,
            )
        )

    def _fitted(self, unit_vectors: np.ndarray) -> np.ndarray:
        return resize_vectors(unit_vectors, len(self.codebooks) * _SUBSPACE_WIDTH)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Cast vectors to float32 and truncate or zero-pad them to `dimensions`. Resizing never increases a distance."""
    result = np.zeros((len(vectors), dimensions), np.float32)
    result[:, : vectors.shape[1]] = vectors[:, :dimensions]
    return result


def _make_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with a similarity of exactly `cosine` by rotating each sampled vector towards another one."""
    queries, others = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    orthogonal = others - queries * (queries * others).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    return queries, cosine * queries + math.sqrt(1 - cosine**2) * orthogonal


def _calibrate_probes(
    coarse: Coarse, queries: np.ndarray, neighbours: np.ndarray, recall: float
) -> tuple[Coarse, int]:
    """Double the beam until it causes at most half of the allowed misses, then find the probe count for `recall`."""
    for doublings in range(len(coarse.centres).bit_length() + 1):
        coarse = replace(coarse, beam=min(1 << doublings, len(coarse.centres)))
        ranks = coarse.ranks(queries, coarse.nearest(neighbours, 1)[:, 0])
        if np.isinf(ranks).mean() <= (1 - recall) / 2:
            break
    return coarse, int(np.quantile(ranks, recall, method="inverted_cdf"))


def _bisect_points(points: np.ndarray, max_groups: int) -> np.ndarray:
    """Assign points to at most `max_groups` groups by repeatedly bisecting the largest along its principal axis."""
    groups = [np.arange(len(points))]
    while len(groups) < min(max_groups, len(points)):
        largest = groups.pop(max(range(len(groups)), key=lambda i: len(groups[i])))
        principal_axis = np.linalg.svd(
            points[largest] - points[largest].mean(axis=0), full_matrices=False
        ).Vh[0]
        groups += np.array_split(
            largest[np.argsort(points[largest] @ principal_axis)], 2
        )
    return np.repeat(np.arange(len(groups)), list(map(len, groups)))[
        np.argsort(np.concatenate(groups))
    ]


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit `k` centres with a fixed number of Lloyd iterations.

    Convergence is not required, because probe counts and error bounds are measured on the resulting centres.
    """
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centres(points, centres)
        sizes = np.bincount(assignments, minlength=k)
        sums = np.stack(
            [np.bincount(assignments, column, k) for column in points.T], axis=1
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, math.ceil(len(points) / _CALIBRATION_PAIRS))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` smallest values, sorted by value."""
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.lexsort((indices, np.take_along_axis(values, indices, 1))), 1
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=-1)[..., None]
        - 2 * left @ right.mT
        + (right**2).sum(axis=-1)[..., None, :]
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2)
    )
