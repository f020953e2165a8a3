"""A hierarchical spherical k-means tree with best-bin-first search (Muja and Lowe, TPAMI 2014)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa

from wattledger.llm.vectors import spherical_kmeans, l2_normalize

ROOT = 0
TREE_SCHEMA = "centres array<double>, children array<long>, leaf array<long>"


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored as per-node arrays: centroid, `children` index range and `leaf` id (-1 if internal).

    Leaves are numbered depth-first, so leaves with nearby ids are close in vector space.
    """

    centres: np.ndarray
    children: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_leaf_size: int, branching: int, seed: int
    ) -> "KMeansTree":
        """Cluster the distinct sample rows until each node has at most `max_leaf_size` points or cannot be split."""
        rng = np.random.default_rng(seed)
        points = l2_normalize(np.unique(sample, axis=0))
        centroids = [np.zeros(sample.shape[1])]
        children = {}
        leaves = []
        stack = [(ROOT, points)]
        while stack:
            node, node_points = stack.pop()
            n_clusters = min(branching, -(-len(node_points) // max_leaf_size))
            child_centroids = (
                spherical_kmeans(node_points, n_clusters, rng) if n_clusters > 1 else []
            )
            if (
                len(child_centroids) < 2
                or np.ptp(nearest := (node_points @ child_centroids.T).argmax(axis=1))
                == 0
            ):
                leaves.append(node)
                continue
            children[node] = (len(centroids), len(centroids) + len(child_centroids))
            stack += [
                (len(centroids) + child, node_points[nearest == child])
                for child in range(len(child_centroids))
            ]
            centroids.extend(child_centroids)
        leaf_ids = np.full(len(centroids), -1)
        leaf_ids[leaves] = range(len(leaves))
        return cls(
            np.array(centroids),
            np.array([children.get(node, (0, 0)) for node in range(len(centroids))]),
            leaf_ids,
        )

    @classmethod
    def from_row(cls, table: pa.Table) -> "KMeansTree":
        """Deserialize a tree from the `TREE_SCHEMA` columns of a table's first row."""
        centroids, children, leaf_ids = (
            table[name][0].values.to_numpy() for name in ("centres", "children", "leaf")
        )
        return cls(
            centroids.reshape(len(leaf_ids), -1),
            children.reshape(len(leaf_ids), 2),
            leaf_ids,
        )

    def as_row(self) -> dict[str, list]:
        """Serialize the tree to the columns of a single-row table matching `TREE_SCHEMA`."""
        return {name: [values.ravel()] for name, values in vars(self).items()}

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return int(self.leaf.max()) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(ROOT, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.children[node]
            if start == end:
                leaf_ids[indices] = self.leaf[node]
            else:
                nearest = (vectors[indices] @ self.centres[start:end].T).argmax(axis=1)
                stack += [
                    (start + child, indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids in best-bin-first order.

        A single priority queue holds the unexplored branches from all levels, nearest centroid first.
        """
        heap = [(0.0, ROOT)]
        while heap:
            node = heappop(heap)[1]
            start, end = self.children[node]
            if start == end:
                yield int(self.leaf[node])
            else:
                for branch in zip(
                    (-self.centres[start:end] @ query).tolist(), range(start, end)
                ):
                    heappush(heap, branch)
