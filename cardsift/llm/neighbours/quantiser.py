"""Product quantiser with one codebook per vector half. Each cell is a pair of centroids."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Quantiser:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Quantiser":
        """Fit a k-means codebook to each vector half. The sample must already be shuffled."""
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending sum of squared distances (the multi-sequence algorithm)."""
        first_dists, second_dists = (dists[0] for dists in self._distances(query[None]))
        rows = np.argsort(first_dists).tolist()
        columns = np.argsort(second_dists).tolist()
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def steps_to(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of `traverse` steps needed to reach each of the given cells."""
        first_dists, second_dists = (dists[0] for dists in self._distances(query[None]))
        row, column = np.divmod(cells, len(self.second))
        max_second_dists = (first_dists[row, None] - first_dists) + second_dists[
            column, None
        ]
        return np.searchsorted(
            np.sort(second_dists), max_second_dists, side="right"
        ).sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = _split_subvectors(vectors)
        return squared_distances(first, self.first), squared_distances(
            second, self.second
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, minus a per-point constant that doesn't affect ranking."""
    return np.einsum("ij,ij->i", targets, targets) - 2 * points @ targets.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[-n_centroids:].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
