"""Cell assignment and traversal for the inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook. A cell is a pair of centroids, so two
codebooks of K centroids define K * K cells.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lanelog.llm.arrays import lengths_to_offsets

KMEANS_PASSES = 15

# Number of centroids from each codebook that are paired in one traversal step.
_BLOCK_SIDE = 64


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the `first` and `second` halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means separately on the first and second halves of the sample vectors."""
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(*(_kmeans(half, num_centroids) for half in halves))

    @property
    def cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ID, which encodes the nearest centroid for each half."""
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def traverse(
        self,
        query: np.ndarray,
        weights: np.ndarray | None = None,
        target_weight: int = 0,
    ) -> np.ndarray:
        """Return cell IDs sorted by the summed distance from the query's halves to the centroids.

        Distance is the negated inner product, as required for maximum inner product search.
        If cell `weights` are given, traversal stops once their cumulative sum reaches
        `target_weight`, which avoids sorting distant cells.
        """
        split_index = self.first.shape[1]
        left = -(self.first @ query[:split_index])
        right = -(self.second @ query[split_index:])
        rows = np.argsort(left, kind="stable")
        columns = np.argsort(right, kind="stable")
        visited = []
        for i, j in _pairs_by_sum(left[rows], right[columns]):
            cells = rows[i] * len(columns) + columns[j]
            if weights is not None:
                cumulative_weights = lengths_to_offsets(weights[cells])
                if cumulative_weights[-1] >= target_weight:
                    return np.concatenate(
                        [*visited, cells[cumulative_weights[:-1] < target_weight]]
                    )
                target_weight -= cumulative_weights[-1]
            visited.append(cells)
        return np.concatenate(visited)


def _pairs_by_sum(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs of two ascending arrays in batches, ordered by value sum, then index.

    Runs the multi-sequence algorithm on square blocks of pairs. The heap holds the next block of
    each block row reached so far. A pair is emitted once no remaining block can hold an earlier one.
    """
    frontier = [(left[0] + right[0], 0, 0)]
    pairs, sums = np.empty(0, np.intp), np.empty(0)
    while frontier:
        _, i, j = heapq.heappop(frontier)
        next_i = min(i + _BLOCK_SIDE, len(left))
        next_j = min(j + _BLOCK_SIDE, len(right))
        if next_j < len(right):
            heapq.heappush(frontier, (left[i] + right[next_j], i, next_j))
        if j == 0 and next_i < len(left):
            heapq.heappush(frontier, (left[next_i] + right[0], next_i, 0))
        pairs = np.append(
            pairs, np.arange(i, next_i)[:, None] * len(right) + np.arange(j, next_j)
        )
        sums = np.append(sums, left[i:next_i, None] + right[j:next_j])
        bound, i, j = frontier[0] if frontier else (np.inf, len(left), 0)
        is_deferred = (sums > bound) | (sums == bound) & (pairs > i * len(right) + j)
        ready_pairs = pairs[~is_deferred]
        yield np.divmod(
            ready_pairs[np.lexsort([ready_pairs, sums[~is_deferred]])], len(right)
        )
        pairs = pairs[is_deferred]
        sums = sums[is_deferred]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:count]
    for _ in range(KMEANS_PASSES):
        labels = np.concatenate(
            [
                _nearest_centroids(chunk, centroids)
                for chunk in np.array_split(points, 16)
            ]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
