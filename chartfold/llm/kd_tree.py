"""A k-d tree with incremental nearest-neighbour search (Hjaltason and Samet, 1999)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits at the median of the widest dimension until leaves have at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int = 256):
        self._leaves = {}
        self._first_child = {}
        bounding_boxes = []
        nodes = [np.arange(len(points))]
        for node, indices in enumerate(nodes):
            node_points = points[indices]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            bounding_boxes.append((low, high))
            if len(indices) <= leaf_size:
                self._leaves[node] = indices, node_points
            else:
                mid = len(indices) // 2
                order = np.argpartition(node_points[:, np.argmax(high - low)], mid)
                self._first_child[node] = len(nodes)
                nodes += np.split(indices[order], [mid])
        self._low, self._high = map(np.array, zip(*bounding_boxes))

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all point indices and squared distances to ``query`` in batches, nearest first.

        A node is expanded only when it could contain the next point, so stopping early saves work.
        """
        lower_bounds = squared_norms(
            np.clip(query, self._low, self._high) - query
        ).tolist()
        node_heap = [(lower_bounds[0], 0)]
        candidates = []
        min_distance = math.inf
        while node_heap:
            _, node = heapq.heappop(node_heap)
            if node in self._leaves:
                leaf_indices, leaf_points = self._leaves[node]
                candidates.append((leaf_indices, squared_norms(leaf_points - query)))
                min_distance = min(min_distance, candidates[-1][1].min())
            else:
                for child in (self._first_child[node], self._first_child[node] + 1):
                    heapq.heappush(node_heap, (lower_bounds[child], child))

            next_bound = node_heap[0][0] if node_heap else math.inf
            if candidates and min_distance <= next_bound:
                indices, distances = map(np.concatenate, zip(*candidates))
                is_deferred = distances > next_bound
                order = np.argsort(distances[~is_deferred])
                yield indices[~is_deferred][order], distances[~is_deferred][order]
                candidates = [(indices[is_deferred], distances[is_deferred])]
                min_distance = distances[is_deferred].min(initial=math.inf)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
