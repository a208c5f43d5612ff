"""Product quantisation with coarse inverted lists, or IVF-PQ (Jégou, Douze and Schmid, TPAMI 2011).

Each unit vector is assigned to its nearest centroid. Its residual is split into subspaces and encoded
as the nearest of up to 256 codewords in each.
"""

import math
from typing import NamedTuple

import numpy as np

_CODEWORDS = 256
_MAX_SUBSPACES = 32
_MIN_SUBSPACE_WIDTH = 4
_ROWS_PER_CODEWORD, _ITERATIONS = 32, 6
_BLOCK_ROWS = 2_048

# Allows for float32 rounding error in distances between unit vectors.
ROUNDING_TOLERANCE = 2e-3


class Quantizer(NamedTuple):
    """Coarse centroids, one codebook per subspace, and the effective dimensionality of the residuals (``spread``)."""

    centroids: np.ndarray
    codebooks: np.ndarray
    spread: float

    def fit_width(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the centroid dimension. This never increases pairwise distances."""
        return _resize_vectors(vectors, self.centroids.shape[1])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        list_ids = _find_nearest_centroids(vectors, self.centroids)
        residuals = self._subspaces(vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                _find_nearest_centroids(part, codebook)
                for part, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.square(errors).sum(axis=(0, 2))),
        )

    def lists_in_reach(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float, sigmas: float
    ) -> np.ndarray:
        """Return a mask of the inverted lists that could plausibly hold a neighbour within ``radius`` of each vector.

        A neighbour in another list lies across the boundary between the two lists. A displacement of length
        ``radius`` projects to about ``radius / sqrt(spread)`` in any one direction, so boundaries more than
        ``sigmas`` times that far away are pruned. With infinite ``sigmas``, only boundaries beyond the radius
        are pruned, so no neighbour is missed.
        """
        margin = radius * min(sigmas / math.sqrt(self.spread), 1)
        distances = _squared_distances(vectors, self.centroids)
        excess_distances = (
            distances - distances[np.arange(len(vectors)), list_ids, None]
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return (
            excess_distances <= 2 * margin * centroid_distances + ROUNDING_TOLERANCE**2
        )

    def hub_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance from each unit vector, in its original dimension, to each L2-normalised centroid."""
        unit_centroids = self.centroids / np.linalg.norm(
            self.centroids, axis=1, keepdims=True
        ).clip(min=1e-9)
        return np.sqrt((2 - 2 * vectors @ unit_centroids.T).clip(min=0))

    def may_be_within(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of the encoded vectors in one list that may lie within ``radius`` of each query.

        The distance from an exact query to an encoded vector is the sum of one table lookup per subspace.
        It is off by at most that vector's reconstruction error, so the mask has no false negatives.
        """
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for part, codebook, part_codes in zip(
            self._subspaces(queries - self.centroids[list_id]), self.codebooks, codes.T
        ):
            squared += _squared_distances(codebook, part)[part_codes]
        return squared.T <= np.square(radius + errors + ROUNDING_TOLERANCE)

    def _subspaces(self, residuals: np.ndarray) -> np.ndarray:
        return residuals.reshape(len(residuals), len(self.codebooks), -1).swapaxes(0, 1)


def fit_quantizer(sample: np.ndarray, n_lists: int, spacing: float = 0.0) -> Quantizer:
    """Fit centroids and codebooks with k-means. The sample of unit vectors must be non-empty and in random order.

    Initial centroids are at least ``spacing`` apart, so a cluster of near-duplicates gets only one.
    """
    subspace_width = max(-(-sample.shape[1] // _MAX_SUBSPACES), _MIN_SUBSPACE_WIDTH)
    n_subspaces = -(-sample.shape[1] // subspace_width)
    sample = _resize_vectors(sample, n_subspaces * subspace_width)
    seeds = sample[:n_lists]
    is_too_close = np.tril(_squared_distances(seeds, seeds) < spacing**2, -1).any(
        axis=1
    )
    centroids = _k_means(sample, seeds[~is_too_close])
    sample = sample[-_CODEWORDS * _ROWS_PER_CODEWORD :]
    residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
    codebooks = np.stack(
        [
            _k_means(part, part[:_CODEWORDS])
            for part in np.hsplit(residuals, n_subspaces)
        ]
    )
    # Estimate the effective dimensionality as the participation ratio of the residuals' variances.
    scatter = (residuals.T @ residuals).astype(np.float64)
    effective_dim = (
        np.trace(scatter) ** 2 / np.square(scatter).sum() if scatter.any() else 1
    )
    return Quantizer(centroids, codebooks, float(effective_dim))


def _k_means(points: np.ndarray, initial_centroids: np.ndarray) -> np.ndarray:
    centroids = initial_centroids.copy()
    for _ in range(_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [
                np.bincount(assignments, component, len(centroids))
                for component in points.T
            ]
        )
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    blocks = (
        points[start : start + _BLOCK_ROWS]
        for start in range(0, len(points), _BLOCK_ROWS)
    )
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    ).clip(min=0)


def _resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    resized = np.zeros((len(vectors), width), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :width]
    return resized
