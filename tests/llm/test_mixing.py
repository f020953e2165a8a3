"""Tests for raking (iterative proportional fitting), sampling and topic assignment."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import large_data_paths, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, words_of
from wattledger.llm.mixing import (
    OTHER_VALUES,
    MissedTargets,
    mix_to_targets,
    rake,
    tempered_targets,
)
from wattledger.llm.sampling import sample_up_to
from wattledger.llm.topics import assign_document_topics

TWO_BY_TWO_CELLS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
UNIFORM_WEIGHTS = [np.ones(2), np.ones(2)]


def make_doc_metadata_df(spark, rows):
    string_type, long_type = pa.string(), pa.int64()
    return table(
        spark,
        rows,
        doc_id=long_type,
        source=string_type,
        lang=string_type,
        topic=pa.int32(),
        n_tokens=long_type,
    )


def test_rake_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([800.0, 100.0, 200.0, 100.0])
    # The expected table is the only one with uniform marginals, an odds ratio of 4 and 60 tokens in total.
    assert tokens * rake(
        tokens, TWO_BY_TWO_CELLS, UNIFORM_WEIGHTS, 60
    ) == pytest.approx([20, 10, 10, 20], rel=1e-4)


def test_rake_keeps_all_of_scarce_values_and_fills_budget_from_others():
    tokens = np.array([800.0, 100.0, 200.0, 100.0])
    assert tokens * rake(
        tokens, TWO_BY_TWO_CELLS, UNIFORM_WEIGHTS, 1000
    ) == pytest.approx([600, 100, 200, 100], rel=1e-4)


@pytest.mark.filterwarnings("ignore::wattledger.llm.mixing.MissedTargets")
@pytest.mark.parametrize("budget", [50, 400, 700, 1000])
def test_rake_meets_budget_when_marginals_are_infeasible(budget):
    tokens = np.array([500.0, 10.0, 10.0, 500.0])
    probability = rake(
        tokens, TWO_BY_TWO_CELLS, [np.array([3.0, 1.0]), np.array([1.0, 3.0])], budget
    )
    assert (
        tokens @ probability == pytest.approx(budget)
        and 0 <= probability.min() <= probability.max() <= 1
    )


def test_rake_warns_on_conflicting_targets_and_returns_probabilities():
    with pytest.warns(MissedTargets, match="25.000% of the tokens"):
        probability = rake(
            np.array([10.0, 10.0]),
            np.array([[0, 1], [0, 1]]),
            [np.ones(2), np.array([1.0, 3.0])],
            8,
        )
    assert probability == pytest.approx([0.2, 0.6])


def test_three_axis_raking_matches_reference_implementation(spark):
    rng = random.Random(1)
    targets = {
        "source": {"a": 0.5, "b": 0.3, "c": 0.2},
        "lang": {"en": 0.4, "fr": 0.6},
        "topic": {0: 0.7, 1: 0.3},
    }
    available = {
        cell: rng.randint(100, 900) for cell in list(product(*targets.values()))[1:]
    }
    allocated, budget = dict(available), sum(available.values()) / 10
    for _ in range(200):
        for axis, shares in enumerate(targets.values()):
            marginals = {
                value: sum(n for cell, n in allocated.items() if cell[axis] == value)
                for value in shares
            }
            allocated = {
                cell: n * budget * shares[cell[axis]] / marginals[cell[axis]]
                for cell, n in allocated.items()
            }

    metadata_df = make_doc_metadata_df(
        spark, [(n, *cell, size) for n, (cell, size) in enumerate(available.items())]
    )
    actual = dict(
        to_sorted_tuples(
            mix_to_targets(metadata_df, targets, token_share=0.1),
            "doc_id",
            "probability",
        )
    )
    assert actual == pytest.approx(
        {n: allocated[cell] / available[cell] for n, cell in enumerate(available)},
        rel=1e-4,
    )


def test_sample_matches_all_marginals_regardless_of_partitioning(spark):
    rng, rows = random.Random(0), []
    for n in range(30_000):
        source = rng.choices(["web", "books", "forum", "wiki", None], [12, 3, 2, 1, 2])[
            0
        ]
        lang = rng.choices(["en", "fr"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (n, source, lang, rng.choices([0, 1, 2], [5, 3, 2])[0], rng.randint(1, 200))
        )
    targets = {
        "source": {"web": 4, "books": 3, OTHER_VALUES: 3},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": {0: 1, 1: 1},
    }
    mixed_df = mix_to_targets(
        make_doc_metadata_df(spark, rows), targets, token_share=0.25
    )

    pdf = mixed_df.toArrow().to_pandas()
    pdf["source"] = pdf.source.where(pdf.source.isin(["web", "books"]), "others")
    pdf["expected"], pdf["drawn"] = (
        pdf.n_tokens * pdf.probability,
        pdf.n_tokens * pdf.kept,
    )
    assert len(pdf) == len(rows) and pdf.expected.sum() == pytest.approx(
        pdf.n_tokens.sum() / 4, rel=1e-3
    )
    for axis, target_shares in {
        "source": [0.3, 0.3, 0.4],
        "lang": [0.6, 0.4],
        "topic": [0.5, 0.5, 0],
    }.items():
        for column, tolerance in ("expected", 1e-3), ("drawn", 0.02):
            assert list(
                pdf.groupby(axis)[column].sum() / pdf[column].sum()
            ) == pytest.approx(target_shares, abs=tolerance)
    single_partition_df = mix_to_targets(
        make_doc_metadata_df(spark, rows[::-1]).coalesce(1), targets, token_share=0.25
    )
    assert to_sorted_tuples(single_partition_df, "doc_id", "kept") == to_sorted_tuples(
        mixed_df, "doc_id", "kept"
    )


def test_tempered_targets_cover_null_and_all_values_with_tokens(spark):
    token_counts = {"a": 100, "b": 16, "c": 9, None: 4, "d": None}
    metadata_df = make_doc_metadata_df(
        spark, [(1, source, None, None, size) for source, size in token_counts.items()]
    )
    assert dict(tempered_targets(metadata_df, {"source": 0.5})["source"].collect()) == {
        "a": 10,
        "b": 4,
        "c": 3,
        OTHER_VALUES: 2,
    }


def test_many_equal_sized_sources_get_equal_probability(spark):
    metadata_df = make_doc_metadata_df(
        spark, [(n, f"site{n}", "en", 0, 100) for n in range(1000)]
    )
    mixed_df = mix_to_targets(
        metadata_df,
        tempered_targets(metadata_df, {"source": 0.5, "lang": 0.7, "topic": 0.7}),
    )
    assert [row.probability for row in mixed_df.collect()] == pytest.approx(
        [0.7] * 1000
    )


def test_join_based_raking_matches_in_memory_raking_and_source_marginals(spark):
    token_counts = {None: 2, **{f"site{n}": (200, 450)[n % 2] for n in range(300)}}
    cells = [
        (source, lang, 0, size)
        for source, size in token_counts.items()
        for lang in ("en", None, "unwanted")
    ]
    metadata_df = make_doc_metadata_df(
        spark, [(n, *cell) for n, cell in enumerate(cells)]
    )
    targets = {
        **tempered_targets(metadata_df, {"source": 0.5}),
        "lang": {"en": 3, OTHER_VALUES: 2, "unwanted": 0},
    }
    with large_data_paths():
        actual = (
            mix_to_targets(metadata_df, targets, 0.3)
            .toArrow()
            .sort_by("doc_id")
            .to_pandas()
        )
    in_memory = (
        mix_to_targets(metadata_df, targets, 0.3)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert list(actual.probability) == pytest.approx(
        list(in_memory.probability), abs=1e-9
    )

    allocated = actual.n_tokens * actual.probability
    budget = 0.3 * actual.n_tokens.sum()
    assert list(actual.probability[:3]) == [1, 1, 0] and allocated[
        actual.lang == "en"
    ].sum() == pytest.approx(0.6 * budget)
    expected = {f"site{n}": (budget - 4) * (2, 3)[n % 2] / 750 for n in range(300)}
    assert dict(allocated.groupby(actual.source).sum()) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        ([(1, None, None, None, None), (2, "a", "en", 0, -5)], [False, False]),
        (
            [
                (None, None, None, None, 3),
                (1, "a", "en", 0, 9),
                (1, "a", "en", 0, 9),
                (2, "a", "en", 0, 0),
            ],
            [True] * 4,
        ),
    ],
)
def test_mixing_sets_kept_flag_for_edge_case_rows(spark, rows, kept):
    rows = make_doc_metadata_df(spark, rows)
    mixed_df = mix_to_targets(
        rows,
        tempered_targets(rows, {"source": 1, "lang": 1, "topic": 1}),
        token_share=1,
    )
    assert [row.kept for row in mixed_df.collect()] == kept


def test_topics_cluster_by_subject_not_language(spark):
    rng, rows = random.Random(0), []
    for n in range(200):
        lang, subject = "ab"[n % 2], "xy"[n // 100]
        words = [
            f"{rng.choice([lang, lang, subject])}word{rng.randrange(12)}"
            for _ in range(150)
        ]
        rows.append((n, " ".join(words), lang))
    actual = to_sorted_tuples(
        assign_document_topics(documents(spark, rows), n_topics=2, max_sample=120),
        "doc_id",
        "topic",
    )
    assert sorted(Counter((n // 100, topic) for n, topic in actual).values()) == [
        100,
        100,
    ]
    assert {topic for _, topic in actual} == {0, 1}


def test_language_missing_from_sample_is_clustered_by_subject(spark):
    sampled_ids = {row.id for row in sample_up_to(spark.range(400), "id", 60).collect()}
    rare_ids = sorted(set(range(400)) - sampled_ids)[::5]
    rng = random.Random(0)
    rows = []
    for n in range(400):
        # The rare language's stop words are also the words of one subject in the common language.
        lang, stop_prefix, subject = (
            *(("rare", "x") if n in rare_ids else ("common", "a")),
            "xy"[n // 200],
        )
        words = [
            f"{rng.choice([stop_prefix, stop_prefix, subject])}word{rng.randrange(12)}"
            for _ in range(300)
        ]
        rows.append((n, " ".join(words), lang))
    actual = to_sorted_tuples(
        assign_document_topics(documents(spark, rows), n_topics=2, max_sample=60),
        "doc_id",
        "topic",
    )
    assert sorted(Counter((n // 200, topic) for n, topic in actual).values()) == [
        200,
        200,
    ]
    assert {topic for _, topic in actual} == {0, 1}


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_edge_case_texts_get_topic_and_word_count(spark, texts):
    actual = to_sorted_tuples(
        assign_document_topics(documents(spark, enumerate(texts))).dropna(
            subset="topic"
        ),
        "doc_id",
        "n_tokens",
    )
    assert actual == list(enumerate(map(len, map(words_of, texts))))


def test_topics_are_consistent_for_duplicate_rows_and_null_columns(spark):
    rows = [
        (1, "first subject", None),
        (1, "first subject", None),
        (None, "first subject", ""),
        (2, "other matter"),
    ]
    actual = to_sorted_tuples(
        assign_document_topics(
            documents(spark, [*rows, (3, None), (4, "")]), n_topics=3
        )
    )
    assert [row[:3] for row in actual[:3]] == [
        (None, None, ""),
        (1, None, None),
        (1, None, None),
    ]
    topics = [topic for *_, topic, _ in actual]
    assert (
        topics[0] == topics[1] == topics[2] != topics[3]
        and topics[4] == topics[5] != topics[0]
    )


def test_sample_up_to_respects_row_limit(spark):
    assert sample_up_to(spark.range(5000), "id", 300).count() == 300
    assert (
        sample_up_to(spark.range(5000).selectExpr("id % 20 AS id"), "id", 300).count()
        <= 300
    )
