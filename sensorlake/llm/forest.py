"""A random projection forest for approximate nearest neighbour search, with one priority queue across all trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TILT = 0.01


class Forest(NamedTuple):
    """Random projection trees stored as flat arrays.

    Internal node ``n`` routes a vector to ``children[n, 1]`` if it is above the hyperplane, else ``children[n, 0]``.
    Leaf ``l`` is encoded as node ``~l``. Leaves are numbered tree by tree, and adjacent leaves have consecutive ids.
    """

    roots: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    tree_of_leaf: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        nodes = np.repeat(self.roots[:, None], len(vectors), axis=1)
        for tree_nodes in nodes:
            while len(active := np.flatnonzero(tree_nodes >= 0)):
                node_ids = tree_nodes[active]
                is_above = (
                    np.einsum("ij,ij->i", self.normals[node_ids], vectors[active])
                    > self.offsets[node_ids]
                )
                tree_nodes[active] = self.children[node_ids, is_above.astype(np.int64)]
        return ~nodes.T

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by the sum of squared distances to the hyperplanes crossed."""
        queue = sorted((0.0, root) for root in self.roots.tolist())
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node] @ query - self.offsets[node])
                below, above = self.children[node].tolist()
                node, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield ~node


def build_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int) -> Forest:
    """Build trees by recursively splitting the sample at the median along the line through two random points.

    Splitting stops when a node has at most ``leaf_rows`` points or all of its points are equal.
    """
    rng = np.random.default_rng(seed)
    normals = []
    offsets = []
    children = []
    tree_of_leaf = []

    def build_subtree(points: np.ndarray, tree_id: int) -> int:
        hyperplane = (
            _find_median_hyperplane(points, rng) if len(points) > leaf_rows else None
        )
        if hyperplane is None:
            tree_of_leaf.append(tree_id)
            return ~(len(tree_of_leaf) - 1)
        normal, offset, is_above = hyperplane
        children.append(
            (
                build_subtree(points[~is_above], tree_id),
                build_subtree(points[is_above], tree_id),
            )
        )
        normals.append(normal)
        offsets.append(offset)
        return len(offsets) - 1

    roots = np.array([build_subtree(sample, tree_id) for tree_id in range(trees)])
    return Forest(
        roots,
        np.array(normals),
        np.array(offsets),
        np.array(children, np.int64),
        np.array(tree_of_leaf),
    )


def estimate_leaf_visits(
    forest: Forest, sample: np.ndarray, k: int, recall: float, num_queries: int = 256
) -> int:
    """Estimate from the sample how many leaves a search must visit to reach the target ``recall`` at ``k``."""
    leaves, visit_counts = forest.leaves(sample), []
    for query_index, query in enumerate(sample[:num_queries]):
        nearest = np.argsort(euclidean_distances(sample, query))[: k + 1]
        pending = [
            set(leaf_ids)
            for leaf_ids in leaves[nearest[nearest != query_index][:k]].tolist()
        ]
        for num_visited, leaf in enumerate(forest.search(query), 1):
            remaining = [leaf_ids for leaf_ids in pending if leaf not in leaf_ids]
            visit_counts += [num_visited] * (len(pending) - len(remaining))
            if not (pending := remaining):
                break
    return max(
        len(forest.roots),
        int(np.quantile(visit_counts or [0], recall, method="higher")),
    )


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _find_median_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    first, second = points[rng.choice(len(points), 2, replace=False)]
    # Jitter the normal to separate sparse points, most of which would otherwise lie on the hyperplane.
    normal = _unit_vector(
        _unit_vector(first - second)
        + _TILT * _unit_vector(rng.standard_normal(len(first)))
    )
    projections = np.einsum("ij,j->i", points, normal)
    sorted_projections = np.sort(projections)
    split_candidates = np.flatnonzero(sorted_projections[1:] > sorted_projections[:-1])
    if not len(split_candidates):
        return None
    split = split_candidates[np.abs(split_candidates + 1 - len(points) / 2).argmin()]
    return (
        normal,
        sorted_projections[split : split + 2].mean(),
        projections > sorted_projections[split],
    )


def _unit_vector(direction: np.ndarray) -> np.ndarray:
    if not direction.any():
        return direction
    scaled = direction / np.abs(direction).max()
    return scaled / np.linalg.norm(scaled)
