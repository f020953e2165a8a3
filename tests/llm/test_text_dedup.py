"""Tests for set sketches, bucket tiling and near-duplicate detection, checked against brute-force comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_connected_components,
    replace_random_words,
    words_of,
)
from wattledger.llm import buckets, crowds, text_dedup
from wattledger.llm.setsketch import JointLikelihood, sketch_sets
from wattledger.llm.text_dedup import SimilarityConfig, find_near_duplicate_texts


def compute_sketches(elements: np.ndarray) -> np.ndarray:
    return sketch_sets(elements.ravel(), np.full(len(elements), elements.shape[1]), 252)


@pytest.mark.parametrize("size", [2, 30, 5000])
def test_union_sketch_equals_elementwise_maximum(size):
    elements = np.random.default_rng(size).integers(0, 1 << 64, (20, size), np.uint64)
    subset_sketches = compute_sketches(elements[:, : size // 2]), compute_sketches(
        elements[:, size // 3 :]
    )
    assert (np.maximum(*subset_sketches) == compute_sketches(elements)).all()


@pytest.mark.parametrize(
    ("first", "second", "shared"),
    [(90, 90, 80), (100, 80, 80), (60, 60, 20), (50, 50, 0)],
)
def test_likelihood_estimate_matches_true_jaccard_similarity(first, second, shared):
    elements = np.random.default_rng(0).integers(0, 1 << 64, (400, 100), np.uint64)
    sizes = np.full(400, first), np.full(400, second)
    likelihood = JointLikelihood(
        compute_sketches(elements[:, :first]),
        compute_sketches(elements[:, -second:]),
        *sizes,
    )
    assert likelihood.estimate().mean() == pytest.approx(shared / 100, abs=0.01)
    assert likelihood.estimate().std() < 0.03
    assert (likelihood.may_reach(0.8) == (shared == 80)).all()


def test_tiling_covers_cross_group_pairs_once_with_linear_cost_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_SALT", 50)
    members = [(1, n, 0 if n >= 25 else 1 + n % 20, 1) for n in range(1000)]
    members += [(2, 1, 1, 1), (2, 2, 2, 1), (3, 5, 5, 1)]
    tiled_df = buckets.cut_into_tiles(
        spark.createDataFrame(members, "bucket long, id long, group long, weight long"),
        10,
    )
    tiles = defaultdict(list)
    for row in tiled_df.collect():
        tiles[row.bucket, row.low, row.high].append(row)
    pair_counts = Counter(
        (a.bucket, *sorted([a.id, b.id]))
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if a.group != b.group and (a.low == a.high or a.part != b.part)
    )
    assert pair_counts == {
        (a[0], a[1], b[1]): 1
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    }
    assert max(map(len, tiles.values())) < 40 and sum(
        map(len, tiles.values())
    ) < 6 * len(members)


def test_batch_size_exceeds_target_by_at_most_one_tile(spark):
    bucket_sizes = [2, 3, 2, 40, 2, 50] * 150 + [600]
    members = [
        (bucket, n, max(n, size - 400), 1)
        for bucket, size in enumerate(bucket_sizes)
        for n in range(size)
    ]
    tiled_df = buckets.cut_into_tiles(
        spark.createDataFrame(members, "bucket long, id long, group long, weight long"),
        50,
    )
    tiles = tiled_df.groupBy(*buckets.TILE_KEY, "batch").count().toPandas()
    batch_sizes = tiles.groupby("batch")["count"].sum()
    target_size = buckets.PARTS_PER_BATCH * 50
    assert not tiles.duplicated(buckets.TILE_KEY).any()
    assert (
        batch_sizes.max() <= target_size + tiles["count"].max()
        and batch_sizes.median() >= 0.9 * target_size
    )


def reference_duplicate_groups(
    texts: dict[int, str | None], shingle_words: int
) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    pairs = combinations(shingles.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    component_ids = reference_connected_components(texts, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    original = random_text(rng, 120)
    passage = random_text(rng, 90)
    long_text = random_text(rng, 30_000)
    # Word counts that give a Jaccard similarity of exactly 0.8, or just under, with 4-word or 5-word shingles.
    boundary_sizes = [(103, 83), (103, 82), (104, 84), (104, 83)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO\twords",
        "é É İ ß 漢字 😀\x00",
        # A transitive chain: adjacent texts are near-duplicates, but the first and last share no shingles.
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            " ".join(f"{n}x{word}" for word in words[:size])
            for n, sizes in enumerate(boundary_sizes)
            for size in sizes
        ),
        # Edited copies on both sides of the threshold, exact duplicates, and unrelated texts that share a passage.
        *(
            replace_random_words(rng, original, rng.sample(words, rng.randint(1, 4)))
            for _ in range(150)
        ),
        *[random_text(rng, 50)] * 100,
        *(f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(60)),
        long_text,
        f"{long_text[: len(long_text) // 2]} {random_text(rng, 15_000)}",
        f"{random_text(rng, 500)} {long_text}",
    ]
    return dict(zip(rng.sample(range(-500, 10_000), len(texts)), texts))


def test_duplicate_groups_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert to_sorted_tuples(
        find_near_duplicate_texts(documents(spark, texts.items()))
    ) == reference_duplicate_groups(texts, 5)


def test_duplicate_groups_match_brute_force_with_split_buckets_and_no_broadcast(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(text_dedup, "PART_WEIGHT", 25_000)
    monkeypatch.setattr(text_dedup, "PAIRS_AT_ONCE", 200)
    monkeypatch.setattr(buckets, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(text_dedup, "PANEL_SIZE", 1)
    for module in (text_dedup, crowds):
        monkeypatch.setattr(module, "CROWD_SIZE", 4)
    texts = make_edge_case_texts()
    result_df = find_near_duplicate_texts(
        documents(spark, texts.items()), SimilarityConfig(shingle_words=4)
    )
    assert to_sorted_tuples(result_df) == reference_duplicate_groups(texts, 4)


def loose_group(size: int, vocabulary: int = 400) -> dict[int, str]:
    """Return copies of one text with 1-4 words replaced, so most pairs fall just below the similarity threshold."""
    rng = random.Random(1)
    words = [f"w{n}" for n in range(vocabulary)]
    original = random_text(rng, 120)
    return {
        n: replace_random_words(rng, original, rng.choices(words, k=rng.randint(1, 4)))
        for n in range(size)
    }


def test_candidate_pruning_keeps_all_similar_pairs_and_few_others(spark):
    rng = random.Random(2)
    config = SimilarityConfig(shingle_words=4)
    passage = random_text(rng, 80)
    texts = [
        *loose_group(300, vocabulary=2).values(),
        *(f"{passage} {random_text(rng, n % 50)}" for n in range(200)),
    ]
    docs_df = spark.createDataFrame(
        [(n, n, text) for n, text in enumerate(texts)],
        "id long, group long, text string",
    )
    ids_by_bucket = defaultdict(set)
    for members_df in crowds.Crowds.of(docs_df, config.shingle_sets, config.threshold):
        for bucket, doc_id in to_sorted_tuples(members_df, "bucket", "id"):
            ids_by_bucket[bucket].add(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in ids_by_bucket.values()
        for pair in combinations(sorted(doc_ids), 2)
    }

    shingles = [set(zip(*(text.split()[n:] for n in range(4)))) for text in texts]
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingles), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 500 * 499 / 2 / 3


def test_compared_rows_and_bytes_scale_linearly_for_borderline_duplicates(
    spark, monkeypatch
):
    def tile_and_count(members, part_weight):
        tiled_df = buckets.cut_into_tiles(members, part_weight)
        # Row count is a proxy for bytes: each row fetches one sketch and at most one text, and text lengths are similar.
        row_counts[-1] += tiled_df.count()
        return tiled_df

    row_counts = []
    monkeypatch.setattr(text_dedup, "cut_into_tiles", tile_and_count)
    for texts in map(loose_group, (3_000, 1_500)):
        row_counts.append(0)
        result_df = find_near_duplicate_texts(
            documents(spark, texts.items()), SimilarityConfig(shingle_words=4)
        )
    assert row_counts[0] < 2.4 * row_counts[1]
    assert to_sorted_tuples(result_df) == reference_duplicate_groups(texts, 4)


def test_deduplicates_rows_by_id_and_drops_null_ids(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (2, "short"),
        (3, f"{text} !"),
        (4, "short"),
    ]
    result_df = find_near_duplicate_texts(documents(spark, rows))
    assert to_sorted_tuples(result_df) == [
        (2, 22, 2, True),
        (3, 23, 2, False),
        (4, 1, 4, True),
    ]


def test_case_variants_are_grouped_with_their_near_duplicates(spark):
    texts = [random_text(random.Random(n), 60) for n in range(20)]
    rows = list(
        enumerate(
            [
                *map(str.upper, texts),
                *texts,
                *map(str.title, texts),
                *(f"{text} end" for text in texts),
            ]
        )
    )
    result_df = find_near_duplicate_texts(documents(spark, rows))
    assert to_sorted_tuples(result_df, "doc_id", "component_id") == [
        (n, n % 20) for n in range(80)
    ]


def test_collapse_duplicates_takes_all_columns_from_one_row(spark):
    df = spark.createDataFrame(
        [("f", 3, "c"), ("f", 1, "a"), (None, 2, "b")], ["fingerprint", "id", "other"]
    )
    assert to_sorted_tuples(buckets.collapse_duplicates(df.coalesce(1))) == [
        ("f", 1, 2, "a")
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_texts(documents(spark, [])).collect() == []
