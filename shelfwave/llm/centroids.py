"""Balanced k-means on a sample of points, and a graph index for nearest-centroid search."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfwave.llm.batches import rank_in_run

_GRAPH_DEGREE = 24
_NUM_ENTRY_POINTS = 16
_ITERATIONS = 6
_BLOCK_CELLS = 2**21


class Nearby(NamedTuple):
    """Point-centroid pairs, sorted by point and then by squared distance."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def ratio(self) -> np.ndarray:
        """Return each distance divided by the minimum distance for the same point."""
        min_distance = self.distance[
            np.arange(len(self.point)) - rank_in_run(self.point)
        ]
        return (self.distance + 1e-12) / (min_distance + 1e-12)

    def where(self, indexer: np.ndarray) -> "Nearby":
        return Nearby(*(values[indexer] for values in self))


def fit_balanced_centroids(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit up to ``k`` centroids whose clusters have roughly equal numbers of distinct points.

    Centroids are initialized by recursive 2-means bisection with fixed split sizes, then refined
    by Lloyd's algorithm with a penalty on large clusters.
    """
    points = np.unique(points, axis=0)
    rng = np.random.default_rng(seed)
    centroids = np.array(_bisect(points, min(k, len(points)), rng))
    penalty = np.zeros(len(centroids))
    for _ in range(_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids, 1, penalty)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids
        )
        mean_sq_distance = ((points - centroids[assignments]) ** 2).sum(axis=1).mean()
        penalty = 0.02 * mean_sq_distance * sizes / sizes.mean()
    return centroids


def _bisect(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    if k == 1:
        return [points.mean(axis=0)]
    left_k = k // 2
    split_index = len(points) * left_k // k
    direction = rng.normal(size=points.shape[1])
    for _ in range(_ITERATIONS):
        left, right = np.split(points[np.argsort(points @ direction)], [split_index])
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, left_k, rng) + _bisect(right, k - left_k, rng)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int, penalty: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, using brute-force search."""
    offsets = (centroids**2).sum(axis=1) + penalty
    blocks = np.array_split(points, -(-len(points) * len(centroids) // _BLOCK_CELLS))
    ranked = (
        np.argpartition(offsets - 2 * block @ centroids.T, k - 1) for block in blocks
    )
    return np.concatenate([order[:, :k].copy() for order in ranked])


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with shortcut edges at ring offsets 1, 2, 4, ...

    Bisection gives similar centroids adjacent indices, so the ring has shortcuts at every scale.
    """

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        n_centroids = len(centroids)
        neighbours = _find_nearest_centroids(
            centroids, centroids, min(_GRAPH_DEGREE, n_centroids)
        )
        shortcuts = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        return cls(centroids, np.column_stack([neighbours, shortcuts]))

    def search(self, points: np.ndarray, beam: int) -> Nearby:
        """Return the approximate ``beam`` nearest centroids of each point."""
        block_size = max(_BLOCK_CELLS // (len(self.centroids) * points.shape[1]), 16)
        results = []
        for start in range(0, len(points), block_size):
            block = self._search_block(points[start : start + block_size], beam)
            results.append(block._replace(point=block.point + start))
        return Nearby(*map(np.concatenate, zip(*results)))

    def _search_block(self, points: np.ndarray, beam: int) -> Nearby:
        """Run a vectorized beam search. Centroids added to a beam are expanded in the next step."""
        n_centroids = len(self.centroids)
        entry_points = np.arange(0, n_centroids, -(-n_centroids // _NUM_ENTRY_POINTS))
        frontier = (
            np.arange(len(points))[:, None] * n_centroids + entry_points
        ).ravel()
        visited = np.zeros(len(points) * n_centroids, bool)
        best = Nearby(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        while len(frontier):
            visited[frontier] = True
            point, centroid = np.divmod(frontier, n_centroids)
            diffs = points[point] - self.centroids[centroid]
            candidates = Nearby(point, centroid, np.einsum("ij,ij->i", diffs, diffs))
            merged = Nearby(*map(np.concatenate, zip(best, candidates)))
            order = np.lexsort((merged.distance, merged.point))
            order = order[rank_in_run(merged.point[order]) < beam]
            added = merged.where(order[order >= len(best.point)])
            best = merged.where(order)
            frontier = (
                added.point[:, None] * n_centroids + self.edges[added.centroid]
            ).ravel()
            frontier = np.unique(frontier[~visited[frontier]])
        return best
