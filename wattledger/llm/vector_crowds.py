"""Exact angular bounds for dense vector clusters that skew hash buckets, so that each cluster is compared only once.

Let t be the maximum angle between two matching vectors. By the triangle inequality:

- members of a dense cluster (`crowd`) lie within t of its centroid, so they can only match vectors within 2t of it.
  Those are the cluster's neighbours (`guest_of`). Once members have been compared with each other and with the
  neighbours, they can be left out of the hash tables;
- members of a `ball` lie within t / 2 of its centroid, so they all match each other and need no pairwise comparison.

Centroids are found from a sample. The choice of centroids affects only performance, not the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wattledger.llm.arrays import list_array, lengths_to_offsets
from wattledger.llm.vectors import (
    Vectors,
    group_by_dimension,
    cosine_similarities,
    l2_normalize,
)
from wattledger.scratch import materialize

CENTRE_SAMPLE = 2048
MIN_SAMPLED_MEMBERS = 3
# Keeps the bounds conservative under floating-point rounding.
_TOLERANCE = 1e-9
_ASSIGNMENT_COLUMNS = {"crowd": "long", "ball": "long", "guest_of": "array<long>"}


def _find_dense_centroids(sample: np.ndarray, angle: float, least: float) -> np.ndarray:
    """Greedily find the centroids of groups of `least` or more sampled vectors within `angle` of a seed vector."""
    adjacency = cosine_similarities(sample, sample) >= math.cos(angle)
    covered = np.zeros(len(sample), bool)
    centroids = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if not covered[row] and (members := adjacency[row] & ~covered).sum() >= max(
            least, MIN_SAMPLED_MEMBERS
        ):
            centroids.append(l2_normalize(sample[members]).sum(axis=0))
            covered |= members | (
                cosine_similarities(sample, centroids[-1][None])[:, 0]
                >= math.cos(angle)
            )
    return np.reshape(centroids, (-1, sample.shape[1]))


def _first_within_radius(similarities: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return each row's first column index that reaches `min_similarity`, or the number of columns if none does."""
    return np.column_stack(
        [similarities >= min_similarity, np.ones(len(similarities), bool)]
    ).argmax(axis=1)


def _assign_clusters(
    rows: np.ndarray,
    cluster_centroids: np.ndarray,
    ball_centroids: np.ndarray,
    angle: float,
) -> list[pa.Array]:
    """Compute `_ASSIGNMENT_COLUMNS` for vectors of one dimension. Cluster and ball ids are unique across dimensions."""
    similarities = cosine_similarities(rows, cluster_centroids)
    id_offset = rows.shape[1] * CENTRE_SAMPLE
    cluster_idx = _first_within_radius(similarities, math.cos(angle) + _TOLERANCE)
    ball_idx = _first_within_radius(
        cosine_similarities(rows, ball_centroids), math.cos(angle / 2) + _TOLERANCE
    )
    # Members of two different clusters are compared only in the cluster with the lower index.
    is_neighbour = (similarities >= math.cos(min(2 * angle, math.pi)) - _TOLERANCE) & (
        np.arange(len(cluster_centroids)) < cluster_idx[:, None]
    )
    is_unassigned = cluster_idx == len(cluster_centroids)
    return [
        pa.array(id_offset + cluster_idx, mask=is_unassigned),
        pa.array(
            (id_offset + cluster_idx) * CENTRE_SAMPLE + ball_idx,
            mask=is_unassigned | (ball_idx == len(ball_centroids)),
        ),
        list_array(
            id_offset + np.nonzero(is_neighbour)[1],
            lengths_to_offsets(is_neighbour.sum(axis=1)),
        ),
    ]


def with_dense_clusters(
    rows: DataFrame, candidates: Vectors, threshold: float, min_size: int
) -> DataFrame:
    """Add the dense cluster (`crowd`) and `ball` of each `embedding`, if any, and its nearby clusters (`guest_of`).

    Searches `candidates` for clusters of roughly `min_size` or more vectors, and finds fewer than `CENTRE_SAMPLE`.
    """
    angle = math.acos(threshold)
    sample = candidates.sample(CENTRE_SAMPLE)
    min_sampled_size = min_size * len(sample) / max(candidates.count, 1)
    centroids_by_dim = {
        points.shape[1]: (
            _find_dense_centroids(points, angle, min_sampled_size),
            _find_dense_centroids(points, angle / 2, min_sampled_size),
        )
        for _, points in group_by_dimension(sample)
    }
    if not any(
        len(cluster_centroids) for cluster_centroids, _ in centroids_by_dim.values()
    ):
        return rows.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in _ASSIGNMENT_COLUMNS.items()}
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim_batch, points in group_by_dimension(batch):
                assignments = _assign_clusters(
                    points,
                    *centroids_by_dim.get(points.shape[1], [points[:0]] * 2),
                    angle,
                )
                yield pa.record_batch(
                    [*dim_batch.columns, *assignments],
                    [*dim_batch.column_names, *_ASSIGNMENT_COLUMNS],
                )

    return materialize(
        rows.mapInArrow(
            assign_partition,
            ", ".join(map(" ".join, [*rows.dtypes, *_ASSIGNMENT_COLUMNS.items()])),
        )
    )
