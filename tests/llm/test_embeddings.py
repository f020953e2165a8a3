"""Test vector deduplication and nearest-neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.comparing import large_data_paths, to_sorted_tuples
from tests.llm.corpus import embeddings, reference_connected_components
from wattledger.llm import neighbours, vector_crowds, vector_dedup
from wattledger.llm.kmeans_tree import KMeansTree
from wattledger.llm.neighbours import NeighbourIndex
from wattledger.llm.sampling import uniform_draw
from wattledger.llm.vector_dedup import find_near_duplicate_vectors
from wattledger.llm.vectors import Vectors

EMBEDDING_DIM = 24
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *(
        [invalid] + [1.0] * (EMBEDDING_DIM - 1)
        for invalid in (None, math.nan, math.inf)
    ),
]


def make_clustered_vectors(
    n_clusters: int, cluster_size: int, spread: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((n_clusters, 1, EMBEDDING_DIM))
    return (
        centroids
        + spread * rng.standard_normal((n_clusters, cluster_size, EMBEDDING_DIM))
    ).reshape(-1, EMBEDDING_DIM)


def pairwise_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(vectors))


def brute_force_dedup(vectors: np.ndarray, first_id: int = 0) -> list[tuple]:
    adjacency = pairwise_cosine_similarities(vectors) >= 0.9
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            first_id + n,
            adjacency[n].sum(),
            first_id + component_ids[n],
            component_ids[n] == n,
        )
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize("centre_sample", [None, 12, 2048])
def test_duplicate_counts_and_clusters_match_brute_force(
    spark, monkeypatch, centre_sample
):
    if centre_sample:
        monkeypatch.setattr(vector_dedup, "PART_ROWS", 60)
        monkeypatch.setattr(vector_crowds, "CENTRE_SAMPLE", centre_sample)
    angles = np.arange(0, 3, 0.4)
    chain = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]),
        [(0, 0), (0, EMBEDDING_DIM - 2)],
    )
    loose_clusters = make_clustered_vectors(6, 30, 0.33)
    dense_cluster = make_clustered_vectors(1, 200, 0.15, seed=1)
    vectors = np.concatenate(
        [
            chain,
            loose_clusters,
            dense_cluster,
            [loose_clusters[0]] * 20,
            3 * dense_cluster[:5],
            make_clustered_vectors(150, 1, 0, seed=2),
        ]
    )
    vectors = np.random.default_rng(3).permutation(vectors)

    expected = brute_force_dedup(vectors)
    expected += [
        (n, 0, n, True)
        for n in range(len(vectors), len(vectors) + 2 * len(INVALID_EMBEDDINGS))
    ]
    rows = list(enumerate(vectors.tolist() + INVALID_EMBEDDINGS * 2))
    df = embeddings(spark, [*rows, rows[0], (1, None), (None, rows[0][1])])
    assert to_sorted_tuples(find_near_duplicate_vectors(df, miss_rate=1e-7)) == expected


def test_overlapping_dense_clusters_with_mixed_dimensions_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", 40)
    rng = np.random.default_rng(4)
    angles = rng.uniform(0, 2.5, 500)
    noisy_arc = np.column_stack(
        [np.cos(angles), np.sin(angles), 0.15 * rng.standard_normal((500, 3))]
    )
    dense_cluster = np.concatenate(
        [make_clustered_vectors(1, 250, 0.3), make_clustered_vectors(1, 100, 0.6)]
    )
    df = embeddings(
        spark,
        enumerate(
            [
                *noisy_arc.tolist(),
                *dense_cluster.tolist(),
                [1.0, 2.0],
                [1.0, 2.0],
                [7.0],
            ]
        ),
    )
    expected_low_dim = [(850, 1, 850, True), (851, 1, 850, False), (852, 0, 852, True)]
    with large_data_paths():
        actual = to_sorted_tuples(find_near_duplicate_vectors(df, miss_rate=1e-7))
    assert (
        actual
        == brute_force_dedup(noisy_arc)
        + brute_force_dedup(dense_cluster, 500)
        + expected_low_dim
    )


def test_loose_cluster_is_compared_once_across_hash_tables(spark, monkeypatch):
    tiled_dfs = []
    original_cut_into_tiles = vector_dedup.cut_into_tiles

    def spy_cut_into_tiles(*args):
        tiled_dfs.append(original_cut_into_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(vector_dedup, "cut_into_tiles", spy_cut_into_tiles)
    monkeypatch.setattr(vector_dedup, "PART_ROWS", 200)
    cluster = make_clustered_vectors(1, 1000, 0.24)
    assert 0.9 < np.median(pairwise_cosine_similarities(cluster)) < 0.95
    assert to_sorted_tuples(
        find_near_duplicate_vectors(embeddings(spark, enumerate(cluster.tolist())))
    ) == brute_force_dedup(cluster)
    assert tiled_dfs[0].count() < 1.2 * len(cluster) * len(cluster) / 200


def test_cosine_threshold_is_inclusive_and_scale_invariant(spark):
    rows = [
        (1, [4.0, 3.0]),
        (2, [2.0**900, 0.0]),
        (3, [2.0**-900, 0.0]),
        (4, [4.0, -3.000001]),
    ]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows), threshold=0.8)
    assert to_sorted_tuples(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert NeighbourIndex.build(empty_df).search(empty_df).collect() == []


def test_search_returns_no_rows_for_single_vector_or_empty_queries(spark):
    single_vector_df = embeddings(spark, [(1, [1.0, 2.0])])
    index = NeighbourIndex.build(single_vector_df)
    assert (
        index.search(single_vector_df).collect()
        == index.search(embeddings(spark, [])).collect()
        == []
    )


def test_traversal_visits_each_leaf_once():
    points = make_clustered_vectors(20, 40, 0.5)
    tree = KMeansTree.fit(
        np.concatenate([points, 2 * points[:1].repeat(50, axis=0)]),
        10,
        branching=4,
        seed=0,
    )
    assert sorted(tree.best_bins_first(points[0])) == list(range(tree.n_leaves))
    assert np.bincount(tree.assign(points)).max() <= 10


def test_recall_calibration_sample_is_independent_of_training_sample(
    spark, monkeypatch
):
    samples, original_sample = [], Vectors.sample

    def spy_sample(*args):
        samples.append(original_sample(*args))
        return samples[-1]

    monkeypatch.setattr(Vectors, "sample", spy_sample)
    vectors = make_clustered_vectors(400, 10, 0.5)
    df = embeddings(spark, enumerate(vectors.tolist()))
    results = (
        NeighbourIndex.build(df, max_sample=400).search(df, k=5, recall=0.9).collect()
    )
    true_neighbours = np.argsort(-pairwise_cosine_similarities(vectors), axis=1)[:, :5]
    recall = np.mean([row.vec_id in true_neighbours[row.query_id] for row in results])
    assert recall >= 0.9 and results[0].recall == pytest.approx(recall, abs=0.03)
    training_df = df.filter(uniform_draw("vec_id", "tree") < 400 / len(vectors))
    assert (
        np.isin(samples[0]["id"], to_sorted_tuples(training_df, "vec_id")).mean() < 0.2
    )


@pytest.mark.parametrize(("n_clusters", "most_scanned"), [(30, 0.3), (600, 0.05)])
def test_leaf_size_is_bounded_when_input_far_exceeds_sample(
    spark, n_clusters, most_scanned
):
    vectors = make_clustered_vectors(n_clusters, 20, 0.4)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(df, leaf_rows=16, max_sample=150)
    leaf_sizes = [
        size
        for (size,) in to_sorted_tuples(
            index.rows.groupBy("node", "leaf").count(), "count"
        )
    ]
    assert (
        sum(leaf_sizes) == len(vectors)
        and np.mean(leaf_sizes) <= 16
        and max(leaf_sizes) <= 3 * 16
    )

    results = index.search(df.filter("vec_id % 7 = 0"), k=5).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_neighbours = np.argsort(-unit_vectors[::7] @ unit_vectors.T, axis=1)[:, 1:6]
    assert len(results) == true_neighbours.size and results[0].scanned < most_scanned
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id // 7] for row in results])
        >= 0.9
    )


def test_search_only_matches_vectors_of_same_dimension(spark):
    vector_sets = [
        make_clustered_vectors(10, 20, 0.5),
        make_clustered_vectors(5, 20, 0.5, seed=1)[:, :7],
        np.array([[1.0, 2.0], [1.0, 2.0]]),
    ]
    df, expected, id_offset = (
        embeddings(
            spark, enumerate(row for vectors in vector_sets for row in vectors.tolist())
        ),
        [],
        0,
    )
    for vectors in vector_sets:
        true_neighbours = np.argsort(-pairwise_cosine_similarities(vectors), axis=1)[
            :, : min(3, len(vectors) - 1)
        ]
        expected += [
            (id_offset + n, rank + 1, id_offset + neighbour)
            for (n, rank), neighbour in np.ndenumerate(true_neighbours)
        ]
        id_offset += len(vectors)
    result_df = NeighbourIndex.build(df, leaf_rows=16).search(df, k=3, recall=1.0)
    assert to_sorted_tuples(result_df, "query_id", "rank", "vec_id") == expected


@pytest.mark.parametrize(("spread", "most_visits"), [(0.3, 0.15), (9.0, 0.8)])
def test_calibrated_recall_generalizes_to_other_queries(spark, spread, most_visits):
    vectors = make_clustered_vectors(60, 50, spread)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex.build(df, leaf_rows=24, max_sample=1500)
    queries_df = df.filter("vec_id % 3 = 0")
    n_leaves = index.rows.select("node", "leaf").distinct().count()
    assert index.rows.count() == len(vectors)
    assert (
        index.calibrate(Vectors.of(queries_df), 5, 0.9).visits < most_visits * n_leaves
    )

    results = to_sorted_tuples(index.search(queries_df, k=5, recall=0.9))
    similarities = pairwise_cosine_similarities(vectors)
    assert [row[:2] for row in results] == [
        (n, rank) for n in range(0, len(vectors), 3) for rank in range(1, 6)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [similarities[row[0], row[2]] for row in results], abs=1e-12
    )
    true_neighbours = np.argsort(-similarities, axis=1)[:, :5]
    assert (
        np.mean(
            [vec_id in true_neighbours[query_id] for query_id, _, vec_id, *_ in results]
        )
        >= 0.9
    )


def test_blocked_search_of_identical_vectors_breaks_ties_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 30)
    vectors = make_clustered_vectors(300, 1, 0)
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = to_sorted_tuples(
        NeighbourIndex.build(df).search(df.filter("vec_id % 3 = 0"), k=3),
        "query_id",
        "rank",
        "vec_id",
    )
    expected_ids = {
        query_id: [n for n in (0, 3, 6, 9) if n != query_id][:3]
        for query_id in range(0, 300, 3)
    }
    assert actual == [
        (query_id, rank, n)
        for query_id, ids in expected_ids.items()
        for rank, n in enumerate(ids, 1)
    ]


def test_search_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(
    spark,
):
    valid_vectors = [
        [1.0] + [0.0] * (EMBEDDING_DIM - 1),
        [1.0, 1.0] + [0.0] * (EMBEDDING_DIM - 2),
        [-2.0] + [0.0] * (EMBEDDING_DIM - 1),
    ]
    df = embeddings(
        spark,
        [
            *enumerate(valid_vectors + INVALID_EMBEDDINGS),
            (0, valid_vectors[0]),
            (None, valid_vectors[0]),
        ],
    )
    actual = to_sorted_tuples(
        NeighbourIndex.build(df).search(df, k=5), "query_id", "rank", "vec_id"
    )
    assert actual == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]
