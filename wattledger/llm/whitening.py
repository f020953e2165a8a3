"""PCA whitening: rotate embeddings onto their principal axes and scale each axis to unit variance (Su et al., 2021).

Vectors are quantized to integers so that their scatter matrix is exact. It is therefore deterministic across
partitionings and task retries, and free of catastrophic cancellation however large the offset.

Each task slices every dimension into bit planes, and packs a plane's bits from 64 rows into one word. The dot
product of two dimensions is then a sum of AND-popcounts, each weighted by the place values of its two planes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    floor,
    lit,
    size,
    transform,
    try_add,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from wattledger.functions.columns import with_optimizer_barrier
from wattledger.llm.arrays import list_array

VALUES_AT_ONCE = 1 << 19
# A sum of products may overflow Spark's widest decimal, so it is split into a high and a low digit in this base.
_BASE, _DIGIT = 10**24, pa.decimal128(38, 0)


def quantize(embeddings: DataFrame, steps: int = 1 << 12, offset: int = 0) -> DataFrame:
    """Quantize rows (`vec_id`, `embedding`) to a `point` of longs: floor(steps * element) + offset for each element.

    Drops vectors that are null or empty, or have an element that is null, NaN, infinite or would overflow
    a long. Zero vectors, duplicate rows and null ids are kept. Other columns are ignored.
    """

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * steps
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(offset)))

    points = embeddings.select(
        "vec_id",
        with_optimizer_barrier(transform("embedding", quantize_element).alias("point")),
    )
    return points.filter(
        (size("point") > 0) & (size(array_compact("point")) == size("point"))
    )


def _iter_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited chunks of rows with the same `point` dimension, along with their points as a matrix."""
    for batch in batches:
        widths = pc.list_value_length(batch["point"]).to_numpy()
        for width in np.unique(widths).tolist():
            group, chunk_size = batch.filter(widths == width), max(
                VALUES_AT_ONCE // width, 64
            )
            for chunk in (
                group[start : start + chunk_size]
                for start in range(0, len(group), chunk_size)
            ):
                yield chunk, pc.list_flatten(chunk["point"]).to_numpy().reshape(
                    -1, width
                )


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit-slice unsigned rows into shape (dimensions, planes, words). A word holds one bit of a dimension for 64 rows."""
    columns = np.pad(np.ascontiguousarray(values.T), [(0, 0), (0, -len(values) % 64)])
    bit_positions = range(max(int(values.max()).bit_length(), 1))
    planes = [
        np.packbits((columns >> np.uint64(bit)).astype(np.uint8) & 1, axis=1)
        for bit in bit_positions
    ]
    return np.stack(planes, axis=1).view(np.uint64)


def scatter_matrix(points: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of (1, x) over all rows x, as Python integers.

    Entry [0, 0] is the row count, and the rest of the first row holds the column sums.
    """
    # Shift each dimension to start at 0, so it needs only enough bit planes for its range. The leading 1 is not shifted.
    shift = np.append(0, points.min(axis=0))
    planes = to_bit_planes(
        np.insert(points, 0, 1, axis=1).astype(np.uint64) - shift.astype(np.uint64)
    )
    n_dims, n_planes, _ = planes.shape
    place_values = np.array([1 << bit for bit in range(2 * n_planes - 1)], object)
    products = np.empty((n_dims, n_dims), object)
    for dim in range(n_dims):
        counts = np.zeros((n_dims - dim, len(place_values)), np.int64)
        for bit, plane in enumerate(planes[dim]):
            counts[:, bit : bit + n_planes] += np.bitwise_count(
                plane & planes[dim:]
            ).sum(axis=2, dtype=np.int64)
        products[dim, dim:] = products[dim:, dim] = counts.astype(object) @ place_values
    shift, sums = shift.astype(object), products[0]
    return (
        products
        + np.outer(shift, sums)
        + np.outer(sums, shift)
        + len(points) * np.outer(shift, shift)
    )


def compute_scatter_entries(points: DataFrame, removed: bool = False) -> DataFrame:
    """Return the `scatter_matrix` for each dimension as a table. Each task emits one upper triangle per dimension.

    A union of these tables represents all of their points, minus the points of tables built with `removed=True`.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for _, matrix in _iter_matrices(batches):
            totals[matrix.shape[1]] += scatter_matrix(matrix) * (-1 if removed else 1)
        for width, total in totals.items():
            i, j = np.triu_indices(width + 1)
            high, low = (
                pa.array(digits.tolist(), _DIGIT)
                for digits in (total[i, j] // _BASE, total[i, j] % _BASE)
            )
            yield pa.record_batch(
                {
                    "width": np.full(len(i), width),
                    "i": i,
                    "j": j,
                    "high": high,
                    "low": low,
                }
            )

    partials = points.select("point").mapInArrow(
        aggregate_partition,
        "width long, i long, j long, high decimal(38), low decimal(38)",
    )
    return _sum_scatter_entries(partials)


def _sum_scatter_entries(cells: DataFrame) -> DataFrame:
    return cells.groupBy("width", "i", "j").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")
    )


def _collect_matrices(cells: DataFrame) -> dict[int, np.ndarray]:
    matrices = {}
    for width, i, j, high, low in zip(
        *(column.to_pylist() for column in cells.toArrow().columns)
    ):
        if width not in matrices:
            matrices[width] = np.empty((width + 1, width + 1), object)
        matrices[width][i, j] = matrices[width][j, i] = int(high) * _BASE + int(low)
    return matrices


def compute_scatter_matrices(points: DataFrame) -> dict[int, np.ndarray]:
    """Collect the `scatter_matrix` of the points, keyed by dimension."""
    return _collect_matrices(compute_scatter_entries(points))


class Axes(NamedTuple):
    """PCA result: the points' `count` and `sums`, and their principal `directions` as columns, by descending variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, total: np.ndarray, components: int) -> "Axes":
        """Centre a `scatter_matrix` in integer arithmetic, so each covariance is rounded once, and eigendecompose it.

        Axes whose variance is within rounding error are dropped. Each direction's largest-magnitude entry is positive.
        """
        count, sums = total[0, 0], total[0, 1:]
        covariance = (
            (count * total[1:, 1:] - np.outer(sums, sums)) / count**2
        ).astype(float)
        variances, directions = np.linalg.eigh(covariance)
        top_axes = np.flatnonzero(
            variances > variances[-1] * len(sums) * 16 * np.finfo(float).eps
        )[::-1][:components]
        directions = directions[:, top_axes]
        signs = np.sign(
            directions[np.abs(directions).argmax(axis=0), np.arange(len(top_axes))]
        )
        return cls(
            count,
            sums,
            directions * signs,
            variances[top_axes],
            float(np.trace(covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def whiten(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the axes, in standard deviations. The integer part of the mean is subtracted exactly."""
        mean_int = (self.sums // self.count).astype(np.int64)
        mean_frac = (self.sums % self.count / self.count).astype(float)
        abs_diff = np.maximum(points, mean_int).astype(np.uint64) - np.minimum(
            points, mean_int
        ).astype(np.uint64)
        return (np.where(points < mean_int, -1.0, 1.0) * abs_diff - mean_frac) @ (
            self.directions / np.sqrt(self.variances)
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. It has separate `axes` per dimension, since each is a different vector space."""

    axes: dict[int, Axes]

    @classmethod
    def fit(cls, points: DataFrame, components: int = 32) -> "Whitening":
        """Fit up to `components` axes on the output of `quantize`. Only the scatter matrices are collected to the driver.

        Too few distinct points yield fewer axes, and a single point none. Tied axes have an arbitrary but fixed order.
        """
        return cls(
            {
                width: Axes.of(total, components)
                for width, total in compute_scatter_matrices(points).items()
            }
        )

    @classmethod
    def from_cells(cls, cells: DataFrame, components: int = 32) -> "Whitening":
        """Fit incrementally on a union of `compute_scatter_entries` results, so inserts and deletes need no rescan.

        The sums are exact, so the axes are bit-identical to those of `fit` on the remaining points. A dimension with
        no remaining points has no axes. Only previously added points may be removed.
        """
        matrices = _collect_matrices(_sum_scatter_entries(cells))
        if any(total[0, 0] <= 0 and total.any() for total in matrices.values()):
            raise ValueError("Points were removed that had not been added")
        return cls(
            {
                width: Axes.of(total, components)
                for width, total in matrices.items()
                if total[0, 0]
            }
        )

    def _fitted(self, points: DataFrame) -> DataFrame:
        return points.select("vec_id", "point").filter(
            size("point").isin(list(self.axes))
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Return `vec_id`, `point` and the `whitened` vector for each point of a fitted dimension, without a shuffle."""

        def whiten_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, matrix in _iter_matrices(batches):
                whitened = self.axes[matrix.shape[1]].whiten(matrix)
                yield chunk.append_column(
                    "whitened",
                    list_array(
                        whitened.ravel(), np.arange(len(chunk) + 1) * len(whitened.T)
                    ),
                )

        supported = self._fitted(points)
        return supported.mapInArrow(
            whiten_batches,
            supported.schema.toNullable().add("whitened", ArrayType(DoubleType())),
        )

    def identity_error(self, points: DataFrame) -> float:
        """Whiten the points and return the maximum absolute difference between their covariance and the identity.

        On the training points this is rounding error. On new points it measures embedding drift.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for _, matrix in _iter_matrices(batches):
                augmented = np.insert(
                    self.axes[matrix.shape[1]].whiten(matrix), 0, 1, axis=1
                )
                totals[matrix.shape[1]] += (augmented.T @ augmented).ravel()
            for width, total in totals.items():
                yield pa.record_batch(
                    {
                        "width": [width] * len(total),
                        "cell": np.arange(len(total)),
                        "sum": total,
                    }
                )

        partials = (
            self._fitted(points)
            .select("point")
            .mapInArrow(aggregate_partition, "width long, cell long, sum double")
        )
        cells = (
            partials.groupBy("width", "cell")
            .agg(F.sum("sum").alias("sum"))
            .toArrow()
            .sort_by("cell")
        )
        max_error = 0.0
        for width in pc.unique(cells["width"]).to_pylist():
            n_axes = len(self.axes[width].variances)
            total = (
                cells.filter(pc.field("width") == width)["sum"]
                .to_numpy()
                .reshape(n_axes + 1, -1)
            )
            moments = total / total[0, 0]
            covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
            max_error = max(
                max_error, float(np.abs(covariance - np.eye(n_axes)).max(initial=0))
            )
        return max_error
