"""Compare the distributed algorithms with brute-force implementations on skewed inputs."""

import random
import statistics
from fractions import Fraction
from itertools import combinations, product

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    last,
    lead,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tests.comparing import to_sorted_tuples
from wattledger.operators import lookups, ordered
from wattledger.operators.components import connected_components
from wattledger.operators.edit_distance import fuzzy_join, fuzzy_self_join
from wattledger.operators.medians import exact_medians
from wattledger.operators.set_similarity import find_similar_sets


def test_block_windows_match_native_windows(spark):
    rng = random.Random(1)
    positions = rng.sample(range(-50, 900), 300)
    rows = [
        (
            rng.choice("aaabcd"),
            position,
            position // 20,
            rng.choice([None] * 5 + [rng.randrange(99)]),
        )
        for position in positions
    ]
    df = spark.createDataFrame(
        [*rows, ("alone", 0, 0, None)], "key string, place int, block int, value int"
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expression_pairs = {
        "sum": (
            ordered.sum_before(value),
            zeroifnull(F.sum(value).over(preceding_window)),
        ),
        "max": (ordered.max_before(value), F.max(value).over(preceding_window)),
        "last": (ordered.last_before(value), last(value, True).over(preceding_window)),
        "next": (ordered.next_value(col("place")), lead("place").over(window)),
        "least": (
            ordered.group_aggregate(F.min, value),
            F.min(value).over(Window.partitionBy("key")),
        ),
    }
    actual_df = ordered.with_block_window(
        df,
        ["key"],
        "block",
        ["place"],
        {name: pair[0] for name, pair in expression_pairs.items()},
    )
    expected_df = df.withColumns(
        {name: pair[1] for name, pair in expression_pairs.items()}
    )
    assert to_sorted_tuples(actual_df, *expected_df.columns) == to_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_over_threshold_is_not_broadcast_and_returns_same_rows(
    spark, monkeypatch, bound
):
    df = spark.range(50).withColumn(
        "key", when(col("id") > 3, greatest(col("id") - 40, lit(0)))
    )
    lookup_df = spark.range(5).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    small_lookup = lookups.Lookup.of(lookup_df)
    monkeypatch.setattr(lookups, bound, 4)
    large_lookup = lookups.Lookup.of(lookup_df)
    assert (small_lookup.is_small, large_lookup.is_small) == (True, False)
    for lookup in (small_lookup, large_lookup):
        assert to_sorted_tuples(
            lookup.join(df, ["key"], salt_by=["id"])
        ) == to_sorted_tuples(df.join(lookup_df, "key", "left"))


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "two": [1.0, 1e9],
        "tied": [2.0] * 40 + [5.0] * 40,
        "signed": [-3.0, -1.0, 0.0, 0.0, 4.0, -7.0],
        "close": [1 + rng.random() / 1e6 for _ in range(51)],
        "wide": [rng.lognormvariate(0, 5) for _ in range(400)],
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        ["name", "value"],
    )
    medians = dict(exact_medians(df, ["name"], "value").collect())
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_connected_components_with_low_edge_limit_per_task(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1150)]
    random_edges = [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)
    ]
    edges = chain_edges + star_edges + random_edges + [(3000, 3000), (5, 4), (5, 4)]
    rng.shuffle(edges)

    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [
            component for component in expected if component not in overlapping
        ] + [edge.union(*overlapping)]

    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), max_edges=60
    )
    grouped_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(nodes for _, nodes in grouped_df.collect()) == sorted(
        map(sorted, expected)
    )


def _add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "A", "B", " "])
            + text[position + rng.randrange(2) :]
        )
    return text


def _pairs_within_edit_distance(pairs, max_distance: int) -> list[tuple]:
    left, right = map(list, zip(*pairs))
    distance_sql = """
        SELECT a, b, levenshtein(a, b) AS distance
        FROM (SELECT unnest(?) AS a, unnest(?) AS b) WHERE distance <= ?"""
    return sorted(duckdb.execute(distance_sql, [left, right, max_distance]).fetchall())


@pytest.mark.parametrize("max_checks", [2, 64])
def test_fuzzy_self_join_finds_all_pairs(spark, max_checks):
    rng = random.Random(4)
    base_texts = [
        "BOULANGERIE AB SARL",
        "BOULANGERIE DU PONT SARL",
        "A" * 14,
        "ABABABABABAB",
        "AB",
        "GARAGE " * 5,
    ]
    texts = sorted(
        {_add_typos(rng, base_text) for base_text in base_texts for _ in range(60)}
        | {""}
    )
    matches_df = fuzzy_self_join(
        spark.createDataFrame(zip(texts), "text string"), 2, max_checks
    )
    assert to_sorted_tuples(matches_df) == _pairs_within_edit_distance(
        combinations(texts, 2), 2
    )


def test_fuzzy_self_join_does_not_truncate_long_strings(spark):
    long_text = "SITE ANNEXE " * 800
    texts = [
        long_text + "AB",
        long_text + "XY",
        long_text + "XYZW",
        "Z" + long_text + "AB",
    ]
    matches_df = fuzzy_self_join(spark.createDataFrame(zip(texts), "text string"), 2)
    assert to_sorted_tuples(matches_df) == [
        (texts[0], texts[1], 2),
        (texts[0], texts[3], 1),
        (texts[1], texts[2], 2),
    ]


def test_fuzzy_join_matches_only_within_group(spark, as_if_large):
    rng = random.Random(5)
    left, right = (
        sorted({_add_typos(rng, "VENDEUR AB") for _ in range(80)}) for _ in range(2)
    )
    texts_df = spark.createDataFrame(product([1, 2], left), "plan int, text string")
    candidates_df = spark.createDataFrame(
        product([1, 3], right), "plan int, text string"
    )
    matches_df = fuzzy_join(texts_df, candidates_df, 1, within=["plan"], max_checks=3)
    assert to_sorted_tuples(matches_df) == [
        (1, *pair) for pair in _pairs_within_edit_distance(product(left, right), 1)
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, as_if_large, threshold
):
    rng = random.Random(6)
    sets = (
        [{0, 1000 + n} for n in range(20)] + [set(range(5))] * 6 + [set(range(4)), {7}]
    )
    sets += [
        {item for item in range(start, start + 30) if rng.random() < 0.92}
        for start in (0, 2, 50)
        for _ in range(10)
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert (
        to_sorted_tuples(
            find_similar_sets(
                spark.createDataFrame(rows + rows[::3], ["set", "item"]), threshold
            )
        )
        == expected
    )


def test_fuzzy_self_join_matches_brute_force_on_all_short_binary_strings(spark):
    texts = sorted(
        "".join(letters)
        for length in range(9)
        for letters in product("AB", repeat=length)
    )
    matches_df = fuzzy_self_join(
        spark.createDataFrame(zip(texts), "text string"), 2, max_checks=0
    )
    assert to_sorted_tuples(matches_df) == _pairs_within_edit_distance(
        combinations(texts, 2), 2
    )
