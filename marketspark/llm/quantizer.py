"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
CODEBOOK_SIZE = 256

_KMEANS_PASSES = 8
_CODEBOOK_SAMPLE_SIZE = 8192
_ASSIGNMENT_BATCH_SIZE = 1024
# Tolerance well above float32 rounding error, so the distance bounds below hold as they would in exact arithmetic.
_SLACK = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """Assigns each vector to its nearest centroid's inverted list and encodes the residual as one code per subspace.

    Vectors are truncated or zero-padded to the centroids' dimension. This never increases a distance, so the bounds
    used by ``probes`` and ``may_lie_within`` still hold.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Quantizer:
        """Fit the centroids and codebooks on a randomly ordered sample of unit vectors."""
        points = _pad_or_truncate(
            sample, math.ceil(sample.shape[1] / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
        )
        centroids = _kmeans(points, n_lists)
        points = points[:_CODEBOOK_SAMPLE_SIZE]
        residuals = _split_into_subspaces(
            points - centroids[_nearest(points, centroids)]
        )
        return cls(
            centroids,
            np.stack([_kmeans(subvectors, CODEBOOK_SIZE) for subvectors in residuals]),
        )

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad or truncate unit vectors to the dimension that the other methods expect."""
        return _pad_or_truncate(unit_vectors, self.centroids.shape[1])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ codes and reconstruction error."""
        list_ids = _nearest(points, self.centroids)
        residuals = _split_into_subspaces(points - self.centroids[list_ids])
        codes = np.stack(
            [
                _nearest(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.einsum("ijk,ijk->j", errors, errors)),
        )

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a boolean mask of the inverted lists that each point must probe.

        For any two points within ``radius``, at least one probes the other's list: the segment between them crosses
        the hyperplane bisecting their centroids, so one of them lies within half the radius of that hyperplane.
        """
        squared_norms = np.square(self.centroids).sum(axis=1)
        distances = squared_norms - 2 * points @ self.centroids.T
        excess = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        centroid_sq_distances = (
            squared_norms
            + squared_norms[list_ids, None]
            - 2 * self.centroids[list_ids] @ self.centroids.T
        )
        return (
            excess
            <= radius * np.sqrt(np.maximum(centroid_sq_distances, 0) + _SLACK) + _SLACK
        )

    def may_lie_within(
        self,
        points: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of which encoded vectors in a list (rows) may be within ``radius`` of each point (columns).

        Asymmetric distance computation needs one table lookup per subspace. Its error is bounded by the encoded
        vector's reconstruction error.
        """
        residuals = points - self.centroids[list_id]
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        thresholds = np.square(errors + np.float32(radius)) + _SLACK
        for subvectors, codebook, subspace_codes in zip(
            _split_into_subspaces(-2 * residuals), self.codebooks, codes.T
        ):
            lookup_table = codebook @ subvectors.T
            distances += lookup_table.take(subspace_codes, axis=0)
            thresholds -= np.square(codebook[subspace_codes]).sum(axis=1)
        return distances <= thresholds[:, None]


def _pad_or_truncate(vectors: np.ndarray, dimension: int) -> np.ndarray:
    points = np.zeros((len(vectors), dimension), np.float32)
    points[:, : vectors.shape[1]] = vectors[:, :dimension]
    return points


def _split_into_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    starts = range(0, len(points), _ASSIGNMENT_BATCH_SIZE)
    return np.concatenate(
        [
            (
                points[start : start + _ASSIGNMENT_BATCH_SIZE] @ centroids.T
                - half_squared_norms
            ).argmax(axis=1)
            for start in starts
        ]
    )


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_PASSES):
        assignments = _nearest(points, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids
