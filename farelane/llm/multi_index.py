"""An inverted multi-index: one codebook for each half of a vector, and a cell for every pair of codes."""

from collections.abc import Iterator
from itertools import islice

import numpy as np

_K_MEANS_ITERATIONS = 10
_TRIAL_PAIRS = 8192


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite rows without overflow or underflow. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)


class MultiIndex:
    """A grid of ``codes`` by ``codes`` cells, fitted by k-means on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, codes: int, seed: int = 0):
        self.codes = min(codes, len(sample))
        self._seed = seed
        rng = np.random.default_rng(seed)
        self._codebooks = [
            _fit_k_means(half, self.codes, rng)
            for half in np.array_split(sample, 2, axis=1)
        ]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each unit vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell in some row
        of the grid. Only that frontier is tracked, so the cost doesn't scale with the number of cells.
        """
        distances = list(
            map(
                _relative_squared_distances,
                np.array_split(vectors, 2, axis=1),
                self._codebooks,
            )
        )
        row_codes, column_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_dists, column_dists = (np.sort(half, axis=1) for half in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        indices = np.arange(len(vectors))
        next_column = np.zeros(row_dists.shape, np.intp)
        frontier = row_dists + column_dists[:, :1]
        for _ in range(self.codes**2):
            row = frontier.argmin(axis=1)
            yield row_codes[indices, row] * self.codes + column_codes[
                indices, next_column[indices, row]
            ]
            next_column[indices, row] += 1
            frontier[indices, row] = (
                row_dists[indices, row]
                + column_dists[indices, next_column[indices, row]]
            )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return a row of the ``num_cells`` nearest cells per unit vector. The first is its assigned cell."""
        return np.column_stack(list(islice(self.traverse(vectors), num_cells)))

    def visits_for_recall(
        self, sample: np.ndarray, threshold: float, recall: float
    ) -> int:
        """Estimate how many cells each vector must probe to reach the target ``recall``.

        The estimate uses worst-case pairs: each sample vector is rotated towards another until its cosine similarity
        to the original is exactly ``threshold``. As in the search, the vector with the lower cell id is the query.
        """
        rng = np.random.default_rng(self._seed)
        anchors, directions = rng.choice(sample, (2, _TRIAL_PAIRS))
        directions = directions + rng.normal(scale=1e-6, size=directions.shape)
        orthogonal = unit_vectors(
            directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = unit_vectors(
            threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal
        )
        anchor_cells = self.nearest_cells(anchors, 1)
        neighbour_cells = self.nearest_cells(neighbours, 1)
        target_cells = np.maximum(anchor_cells, neighbour_cells)[:, 0]
        num_hits = 0
        num_probes = 0
        cells = self.traverse(
            np.where(anchor_cells <= neighbour_cells, anchors, neighbours)
        )
        while num_hits < recall * _TRIAL_PAIRS:
            num_hits = num_hits + np.count_nonzero(next(cells) == target_cells)
            num_probes = num_probes + 1
        return num_probes


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect the ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _fit_k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_K_MEANS_ITERATIONS):
        chunks = np.array_split(points, len(points) // 4096 + 1)
        labels = np.concatenate(
            [
                _relative_squared_distances(chunk, centres).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(centres)
        cluster_sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        np.add.at(sums, labels, points)
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        )
    return centres
