"""Shared helpers for embedding operators: vector validation, cosine similarity and spherical k-means."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, size

from wattledger.llm.sampling import sample_up_to
from wattledger.scratch import materialize_observed

# Caps the total number of values in a sample, regardless of the vector dimension.
MAX_SAMPLE_VALUES = 8_000_000


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix. Rows are scaled by a power of two, which is exact and keeps norms in range."""
    matrix = pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows for each `embedding` dimension, in their original order, with their vectors as a matrix."""
    widths = pc.list_value_length(table["embedding"]).to_numpy()
    for width in np.unique(widths).tolist():
        group = table.filter(widths == width)
        yield group, as_matrix(group["embedding"], width)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm. Zero rows stay zero."""
    return matrix / np.maximum(row_norms(matrix), np.finfo(matrix.dtype).tiny)[:, None]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of `left` and `right`."""
    similarities = left @ right.T
    similarities /= np.outer(row_norms(left), row_norms(right))
    return similarities


def spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator, n_iter: int = 12
) -> np.ndarray:
    """Return up to `k` unit-norm centroids for unit-norm points. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(n_iter):
        assignments = (points @ centroids.T).argmax(axis=1)
        centroids = l2_normalize(
            (assignments == np.unique(assignments)[:, None]) @ points
        )
    return centroids


class Vectors(NamedTuple):
    """The materialized rows (`id`, `embedding`) to search, with their count and maximum dimension.

    Cosine similarity is undefined across dimensions, so each vector is compared with all others of the same dimension.
    """

    rows: DataFrame
    count: int
    max_width: int

    @classmethod
    def of(cls, embeddings: DataFrame) -> "Vectors":
        """Build from the rows (`vec_id`, `embedding`) that have a non-null id and a valid vector.

        Vectors that are null, empty or zero, or that contain a null, an infinity or NaN, are dropped.
        Valid vectors that share an id are deduplicated by keeping the greatest in array sort order.
        """
        is_finite = forall(
            "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
        )
        valid = embeddings.select(
            col("vec_id").cast("long").alias("id"), "embedding"
        ).dropna()
        valid = valid.filter(is_finite & exists("embedding", lambda value: value != 0))
        return cls.stored(
            valid.groupBy("id").agg(F.max("embedding").alias("embedding"))
        )

    @classmethod
    def stored(cls, df: DataFrame) -> "Vectors":
        """Materialize already validated rows, and record their count and maximum dimension."""
        max_width = coalesce(F.max(size("embedding")), lit(1))
        materialized, metrics = materialize_observed(
            df.select("id", "embedding"), count=F.count("*"), max_width=max_width
        )
        return cls(materialized, **metrics)

    def sample(self, limit: int, purpose: str = "sample") -> pa.Table:
        """Collect a uniform sample of at most `limit` rows, sorted by id."""
        limit = min(limit, max(MAX_SAMPLE_VALUES // self.max_width, 1))
        return sample_up_to(self.rows, "id", limit, purpose).toArrow().sort_by("id")
