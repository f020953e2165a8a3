"""Test the bit-sliced scatter matrix against exact Python integer arithmetic, and whitening against an SVD."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import embeddings
from wattledger.llm import whitening
from wattledger.llm.queries import whitened_embeddings
from wattledger.llm.whitening import (
    Whitening,
    quantize,
    scatter_matrix,
    compute_scatter_entries,
    compute_scatter_matrices,
)

INVALID_EMBEDDINGS = [
    None,
    [],
    *([invalid_value, 1.0] for invalid_value in (None, math.nan, math.inf, -1e300)),
]


def reference_scatter_matrix(points: np.ndarray) -> np.ndarray:
    augmented = np.insert(points.astype(object), 0, 1, axis=1)
    return augmented.T @ augmented


def make_correlated_vectors(count: int, dim: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((count, dim)) @ rng.standard_normal((dim, dim)) + 3


@settings(max_examples=60)
@given(
    arrays(
        np.int64, st.tuples(st.sampled_from([1, 2, 63, 64, 65, 130]), st.integers(1, 4))
    )
)
def test_popcount_scatter_matrix_is_exact_for_any_int64(points):
    assert (scatter_matrix(points) == reference_scatter_matrix(points)).all()


def test_scatter_matrix_is_exact_beyond_decimal_range_for_any_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "VALUES_AT_ONCE", 1)
    points = np.random.default_rng(0).integers(-(2**63), 2**63, (500, 3))
    points_df = spark.createDataFrame(zip(points.tolist()), "point array<long>")
    for num_partitions in (1, 7):
        assert (
            compute_scatter_matrices(points_df.repartition(num_partitions))[3]
            == reference_scatter_matrix(points)
        ).all()


def test_query_matches_svd_of_full_dataset(spark, tmp_path):
    vectors = np.concatenate(
        [make_correlated_vectors(300, 40), np.zeros((1, 40)), np.ones((150, 40))]
    )
    embeddings(spark, enumerate(vectors.tolist() + INVALID_EMBEDDINGS)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(vectors), 32)
        for name in actual.column_names
    }

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n = len(vectors)
    left_vectors, singular_values, _ = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :32] * math.sqrt(n)
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == n
    ).all()
    assert (columns["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(
        columns["whitened"],
        expected * np.sign(expected[0] * columns["whitened"][0]),
        rtol=0,
        atol=1e-8,
    )
    assert np.allclose(
        columns["explained"],
        singular_values[:32] ** 2 / (singular_values**2).sum(),
        rtol=1e-9,
        atol=0,
    )
    assert (
        0 < columns["identity_error"].min() == columns["identity_error"].max() < 1e-11
    )


def test_incremental_update_from_stored_scatter_entries_matches_refit(spark, tmp_path):
    # In floating point, these outliers would wipe out all precision in the other points' sums.
    first_batch = make_correlated_vectors(70, 4).tolist()
    second_batch = make_correlated_vectors(50, 4, 1).tolist()
    outliers = [[1e15] * 4, [1.0, 2.0]]

    def make_points_df(vectors: list):
        return quantize(embeddings(spark, enumerate(vectors)))

    removed_entries_df = compute_scatter_entries(make_points_df(outliers), removed=True)
    for entries_df in (
        compute_scatter_entries(
            make_points_df(first_batch + outliers + INVALID_EMBEDDINGS)
        ),
        compute_scatter_entries(make_points_df(second_batch)),
        removed_entries_df,
    ):
        entries_df.write.parquet(str(tmp_path), mode="append")
    updated = Whitening.from_cells(spark.read.parquet(str(tmp_path)))
    refitted = Whitening.fit(make_points_df(first_batch + second_batch))
    assert list(updated.axes) == [4] and all(
        map(np.array_equal, updated.axes[4], refitted.axes[4])
    )
    assert Whitening.from_cells(removed_entries_df.limit(0)).axes == {}
    with pytest.raises(ValueError, match="had not been added"):
        Whitening.from_cells(removed_entries_df)


def test_whitening_is_invariant_to_offset_beyond_double_precision(spark):
    embeddings_df = embeddings(
        spark, enumerate(make_correlated_vectors(100, 5).tolist())
    )
    results = []
    for offset in (0, 2**62):
        points_df = quantize(embeddings_df, offset=offset)
        results.append(
            [
                whitened
                for _, whitened in to_sorted_tuples(
                    Whitening.fit(points_df).apply(points_df), "vec_id", "whitened"
                )
            ]
        )
    assert np.allclose(*results, rtol=0, atol=1e-12)


def test_fits_axes_per_vector_length_and_drops_zero_variance_directions(spark):
    collinear_rows = [
        (None, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
    ]
    rows = [
        *collinear_rows,
        (3, [5.0]),
        (4, [1.0]),
        (5, [1.0, 2.0, 3.0]),
        *enumerate(INVALID_EMBEDDINGS, 6),
    ]
    points_df = quantize(embeddings(spark, rows))
    model = Whitening.fit(points_df)
    actual = to_sorted_tuples(model.apply(points_df), "vec_id", "whitened")
    expected = [
        (None, [-1]),
        (1, [-1]),
        (2, [1]),
        (2, [1]),
        (3, [1]),
        (4, [-1]),
        (5, []),
    ]
    assert actual == [
        (vec_id, pytest.approx(whitened)) for vec_id, whitened in expected
    ]
    assert model.identity_error(points_df) < 1e-12


def test_equal_variance_axes_are_whitened_and_identity_error_detects_drift(spark):
    square = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    points_df, drifted_df = (
        quantize(embeddings(spark, enumerate(rows.tolist())))
        for rows in (square, 2 * square + 9)
    )
    model = Whitening.fit(points_df)
    assert model.axes[2].explained.tolist() == [0.5, 0.5]
    assert [
        model.identity_error(points_df),
        model.identity_error(drifted_df),
    ] == pytest.approx([0, 3], abs=1e-9)


@pytest.mark.parametrize(
    ("vectors", "deviations"),
    [([], []), ([[1.0]], []), ([[1e15], [0.0]], [(None,)] * 2)],
)
def test_query_handles_empty_input_single_row_and_large_values(
    spark, tmp_path, vectors, deviations
):
    embeddings(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        to_sorted_tuples(whitened_embeddings(spark, str(tmp_path)), "deviation")
        == deviations
    )
