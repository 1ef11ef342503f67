"""An inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011. Each
vector is assigned to the inverted list of its nearest centroid. Its residual from that centroid is
split into subvectors, each stored as the one-byte index of its nearest codeword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 8
NUM_CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_MAX_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Quantizer:
    """Coarse ``centroids`` indexed by (list, dim) and ``codebooks`` by (subspace, codeword, dim)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Quantizer:
        """Fit the coarse centroids and the codebooks with k-means.

        ``sample`` must be shuffled, and its dimension must be a multiple of ``SUBSPACE_DIMENSIONS``.
        """
        centroids = _k_means(sample, n_lists)
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)[:, 0]]
        return cls(
            centroids,
            np.stack(
                [_k_means(x, NUM_CODEWORDS) for x in _split_into_subspaces(residuals)]
            ),
        )

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest inverted lists, starting with its assigned list."""
        return _find_nearest_centroids(vectors, self.centroids, count)

    def list_ranks(self, vectors: np.ndarray) -> np.ndarray:
        """Return the number of probes each vector (rows) needs to reach each list (columns)."""
        order = self.nearest_lists(vectors, len(self.centroids))
        ranks = np.empty(order.shape, np.min_scalar_type(order.shape[1]))
        np.put_along_axis(ranks, order, np.arange(1, order.shape[1] + 1), axis=1)
        return ranks

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate the probes needed to reach ``recall`` for neighbours at the cosine threshold.

        Each sample vector gets a synthetic neighbour with similarity exactly ``cosine``, in a random
        direction. Real neighbours along correlated dimensions need more probes, so this is only a
        lower bound.
        """
        noise = np.random.default_rng(0).standard_normal(sample.shape, np.float32)
        noise -= sample * (noise * sample).sum(axis=1, keepdims=True)
        noise *= np.sqrt(1 - cosine**2) / np.linalg.norm(noise, axis=1, keepdims=True)
        neighbour_lists = self.nearest_lists(cosine * sample + noise, 1)
        distances = _squared_distances(sample, self.centroids)
        ranks = (
            distances <= np.take_along_axis(distances, neighbour_lists, axis=1)
        ).sum(axis=1)
        return int(np.quantile(ranks, recall, method="higher"))

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes within its list, and its L2 reconstruction error."""
        subvectors = _split_into_subspaces(vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                _find_nearest_centroids(*pair)[:, 0]
                for pair in zip(subvectors, self.codebooks)
            ]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def asymmetric_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Return distances from a list's encoded vectors (rows) to unquantised queries (columns).

        Distances are computed from one lookup table per subspace.
        """
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = _split_into_subspaces(queries - self.centroids[list_id])
        for codebook, subspace_queries, subspace_codes in zip(
            self.codebooks, subvectors, codes.T
        ):
            squared_distances += _squared_distances(codebook, subspace_queries)[
                subspace_codes
            ]
        return np.sqrt(np.maximum(squared_distances, 0))


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    shape = len(vectors), vectors.shape[1] // SUBSPACE_DIMENSIONS, SUBSPACE_DIMENSIONS
    return vectors.reshape(shape).swapaxes(0, 1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    def search_batch(batch: np.ndarray) -> np.ndarray:
        distances = _squared_distances(batch, centroids)
        if count == 1:
            return distances.argmin(axis=1, keepdims=True)
        return distances.argsort(axis=1, kind="stable")[:, :count].copy()

    batches = np.array_split(
        points, len(points) * len(centroids) // _MAX_DISTANCES_PER_BATCH + 1
    )
    return np.concatenate([search_batch(batch) for batch in batches])


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids, initialised from the first points.

    An empty cluster keeps its previous centroid.
    """
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
