"""Vector index geometry, and an adaptive scan that prunes candidates by partial distance.

Maximum inner product search is reduced to nearest neighbor search on the unit sphere: candidates
are divided by the maximum norm and augmented with one coordinate to give them unit norm, and
queries are normalized. After a random rotation, the fraction of a squared distance in the first d
of D dimensions follows Beta(d / 2, (D - d) / 2). A partial distance can therefore reject, at a
chosen significance level, the hypothesis that a candidate is as close as the current k-th best
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations", 2023).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_NO_ID = np.iinfo(np.int64).max
# Allows for float32 rounding error in distances between unit vectors.
_TOLERANCE = 1e-4
_KMEANS_ITERATIONS = 12
_QUADRATURE_POINTS = 1 << 14
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class Geometry:
    """Index parameters shared by all tasks: the scale, rotation and inverted list centroids."""

    largest_norm: float
    rotation: np.ndarray
    centres: np.ndarray
    block_ends: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        largest_norm: float,
        n_lists: int,
        block_dims: int,
        seed: int = 0,
    ) -> "Geometry":
        """Generate a random rotation and cluster the sample with spherical k-means."""
        rng = np.random.default_rng(seed)
        dims = sample.shape[1] + 1
        q, r = np.linalg.qr(rng.standard_normal((dims, dims)))
        n_blocks = max(round(dims / block_dims), 1)
        block_ends = tuple(dims * (block + 1) // n_blocks for block in range(n_blocks))
        geometry = cls(largest_norm, q * np.sign(np.diag(r)), np.empty(0), block_ends)
        points = geometry.place_candidates(sample)
        unique_points = np.unique(points, axis=0)
        geometry = replace(geometry, centres=rng.permutation(unique_points)[:n_lists])
        for _ in range(_KMEANS_ITERATIONS):
            sums = 1e-6 * geometry.centres
            np.add.at(sums, geometry.list_of(points), points)
            geometry = replace(
                geometry, centres=sums / np.linalg.norm(sums, axis=1, keepdims=True)
            )
        return geometry

    @property
    def dims(self) -> int:
        """The dimensionality of the original vectors."""
        return len(self.rotation) - 1

    def place_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Scale and augment candidate vectors to unit norm, then apply the rotation."""
        scaled = vectors / self.largest_norm
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return (np.column_stack([scaled, extra_coord]) @ self.rotation).astype(
            np.float32
        )

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize query vectors to unit norm, then apply the rotation."""
        return (vectors / norms(vectors)[:, None] @ self.rotation[:-1]).astype(
            np.float32
        )

    def list_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the inverted list with the nearest centroid."""
        batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
        return np.concatenate(
            [(batch @ self.centres.T).argmax(axis=1) for batch in batches]
        )

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Rank all inverted lists for each query by descending centroid similarity."""
        return np.argsort(
            -self.place_queries(queries) @ self.centres.T, axis=1, kind="stable"
        )

    def column_blocks(self, points: np.ndarray) -> list[np.ndarray]:
        """Split the points into blocks of dimensions, each contiguous in memory."""
        return [
            np.ascontiguousarray(block)
            for block in np.hsplit(points, self.block_ends[:-1])
        ]

    def critical_shares(self, significance: float) -> list[float]:
        """Return each block's critical value for the cumulative fraction of squared distance."""
        dims = self.block_ends[-1]
        # Substituting fraction = sin(angle) ** 2 makes the beta density smooth at both endpoints.
        angles = np.linspace(0, np.pi / 2, _QUADRATURE_POINTS + 1)
        midpoints = (angles[1:] + angles[:-1]) / 2
        log_sines = np.log(np.sin(midpoints))
        log_cosines = np.log(np.cos(midpoints))
        critical_values = []
        for block_end in self.block_ends[:-1]:
            log_density = (block_end - 1) * log_sines + (
                dims - block_end - 1
            ) * log_cosines
            cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
            quantile_idx = np.searchsorted(
                cumulative_mass, (1 - significance) * cumulative_mass[-1], side="right"
            )
            critical_values.append(
                float(np.sin(angles[min(quantile_idx + 1, _QUADRATURE_POINTS)]) ** 2)
            )
        return [*critical_values, 1.0]


class Scan:
    """Running top-k candidates for a batch of queries, updated as each inverted list is scanned."""

    def __init__(
        self,
        geometry: Geometry,
        critical_values: Sequence[float],
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self._shares = critical_values
        self._own_ids = ids
        self._vectors = vectors
        self._blocks = geometry.column_blocks(geometry.place_queries(vectors))
        self._scales = norms(vectors) * geometry.largest_norm
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), _NO_ID)
        self.dimensions_read = 0

    def visit(
        self,
        probing_query_idx: np.ndarray,
        ids: np.ndarray,
        blocks: Sequence[np.ndarray],
        vectors: np.ndarray,
    ) -> None:
        """Scan one inverted list and update the top-k results of the queries that probe it."""
        query_idx, candidate_idx = np.nonzero(
            self._own_ids[probing_query_idx, None] != ids
        )
        query_idx = probing_query_idx[query_idx]
        sq_radii = (2 - 2 * self.scores[:, -1] / self._scales + _TOLERANCE).astype(
            np.float32
        )
        partial_sq_dists = np.zeros(len(query_idx), np.float32)
        for query_block, candidate_block, critical_value in zip(
            self._blocks, blocks, self._shares
        ):
            diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
                candidate_idx, axis=0
            )
            self.dimensions_read += diffs.size
            partial_sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            keep_idx = np.flatnonzero(
                partial_sq_dists <= (sq_radii * critical_value)[query_idx]
            )
            query_idx = query_idx[keep_idx]
            candidate_idx = candidate_idx[keep_idx]
            partial_sq_dists = partial_sq_dists[keep_idx]
        # Accumulate in dimension order so that identical vectors get exactly equal scores.
        scores = np.zeros(len(query_idx))
        for query_coords, candidate_coords in zip(self._vectors.T, vectors.T):
            scores += query_coords[query_idx] * candidate_coords[candidate_idx]
        self._merge(query_idx, ids[candidate_idx], scores)

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_idx = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate((query_idx, np.repeat(affected_idx, k)))
        ids = np.concatenate((ids, self.ids[affected_idx].ravel()))
        scores = np.concatenate((scores, self.scores[affected_idx].ravel()))
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected_idx)[:, None] + np.arange(k)
        ]
        self.ids[affected_idx], self.scores[affected_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, computed without overflow and clamped above zero."""
    return np.maximum(
        np.hypot.reduce(np.abs(vectors), axis=1), np.finfo(np.float64).tiny
    )
