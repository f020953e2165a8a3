"""Tests for the toxicity classifier on unseen documents. All toxic terms are synthetic."""

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    replace_random_words,
)
from wattledger.llm import toxicity
from wattledger.llm.floods import Floods
from wattledger.llm.texts import split_words
from wattledger.llm.toxicity import (
    Examples,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from wattledger.operators.lookups import Lookup


def corpus(seed: int, size: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document is toxic."""
    rng = random.Random(seed)
    texts = (random_text(rng, rng.randint(20, 200)) for _ in range(size))
    return [
        (
            n,
            (
                text
                if n % 5
                else replace_random_words(rng, text, rng.choices(TOXIC_WORDS, k=3))
            ),
        )
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on positive-unlabelled data: a third of the toxic documents are labelled, with no negative labels."""
    positive_labels = [(n, None, 1) for n in range(0, 1500, 15)]
    edge_case_labels = [(None, 1, 1), (3, 1, None), (99_999, 1, 1), positive_labels[0]]
    docs_df = documents(
        spark, [*corpus(0, 1500), *enumerate(EDGE_CASE_TEXTS, 2000), (None, "no id")]
    )
    return fit_toxicity(
        docs_df,
        labels(spark, positive_labels + edge_case_labels),
        prior=0.2,
        max_toxic=80,
        max_toxic_bytes=30_000,
    )


def test_classifies_unseen_documents_accurately(spark, model):
    predictions = to_sorted_tuples(
        score_toxicity(documents(spark, corpus(1, 500)), model), "doc_id", "predicted"
    )
    assert sum(predicted == (n % 5 == 0) for n, predicted in predictions) >= 495


def test_risks_and_gradients_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", 100)
    rows = [*corpus(7, 300), (300, None), (None, "the zork")]
    positive_ids = range(0, 300, 10)
    terms = ["zork", "the "]

    def reference_risks(params: np.ndarray) -> np.ndarray:
        def score(text: str | None) -> float:
            words = (text or "").split()
            counts = [
                sum(f"{word} ".startswith(term) for word in words) for term in terms
            ]
            densities = [200 * count / (len(words) + 100) for count in counts]
            return 1 / (
                1 + math.exp(-params @ [*map(math.log1p, counts + densities), 1])
            )

        all_scores = [score(text) for _, text in rows]
        positive_scores = [score(rows[n][1]) for n in positive_ids]
        return np.array(
            [
                -0.2 * np.log(positive_scores).mean(),
                np.mean(all_scores) - 0.2 * np.mean(positive_scores),
            ]
        )

    label_lookup = Lookup.stored(
        spark.createDataFrame(
            [(n, True) for n in positive_ids] + [(1, False)], ["doc_id", "toxic"]
        )
    )
    docs_df = documents(spark, rows)
    params = np.array([0.7, 0.1, 1.3, 0.2, -2.0])
    examples = Examples.of(docs_df, label_lookup, pa.array(terms), Floods.find(docs_df))
    numerical_gradients = [
        (reference_risks(params + step) - reference_risks(params - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    actual = examples.risks(0.2, params)
    assert actual.T == pytest.approx(
        np.array([reference_risks(params), *numerical_gradients]), abs=1e-8
    )
    assert (
        examples._replace(rows=examples.rows.repartition(7)).risks(0.2, params)
        == actual
    ).all()


def test_near_duplicate_cluster_has_total_weight_of_about_one_document(spark):
    rng = random.Random(8)
    spam = random_text(rng, 200)
    unique_texts = [random_text(rng, 200) for _ in range(50)]
    texts = [
        *unique_texts,
        *(replace_random_words(rng, spam, ["other"] * (n % 2)) for n in range(400)),
        "",
        "",
    ]
    weights = Floods.find(documents(spark, enumerate(texts))).weigh(
        split_words(pa.array(texts))
    )
    assert (
        (weights[:50] == 1).all()
        and 1 <= weights[50:450].sum() < 2
        and list(weights[450:]) == [0.5, 0.5]
    )


def test_many_toxic_near_duplicates_cause_no_false_positives(spark):
    rng = random.Random(5)
    spam = replace_random_words(rng, random_text(rng, 200), TOXIC_WORDS[:1] * 3)
    spam_rows = [
        (n, replace_random_words(rng, spam, [random_text(rng, 1)] * (n % 4 == 0)))
        for n in range(1000, 1500)
    ]
    label_rows = [(n, None, int(n % 5 == 0 or n >= 1000)) for n in range(0, 1500, 2)]
    model = fit_toxicity(
        documents(spark, corpus(0, 1000) + spam_rows), labels(spark, label_rows)
    )
    predictions = to_sorted_tuples(
        score_toxicity(documents(spark, corpus(1, 500)), model), "doc_id", "predicted"
    )
    assert not any(predicted for n, predicted in predictions if n % 5)
    assert sum(predicted for _, predicted in predictions) >= 97


def test_detects_rare_terms_despite_large_toxic_vocabulary(spark):
    rng = random.Random(6)
    # Use random strings as synthetic toxic terms.
    common_terms = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(200)
    ]
    terms_per_doc = (
        [rng.sample(common_terms, 40) for _ in range(200)]
        + [TOXIC_WORDS[:1] * 3] * 12
        + [[]] * 1500
    )
    train_rows = [
        (n, " ".join([random_text(rng, 60), *words]))
        for n, words in enumerate(terms_per_doc)
    ]
    label_rows = [(n, None, int(bool(words))) for n, words in enumerate(terms_per_doc)]
    model = fit_toxicity(documents(spark, train_rows), labels(spark, label_rows))
    test_rows = [
        (n, " ".join([random_text(rng, 60), *TOXIC_WORDS[:1] * 3 * (n % 2)]))
        for n in range(40)
    ]
    predictions = to_sorted_tuples(
        score_toxicity(documents(spark, test_rows), model), "doc_id", "predicted"
    )
    assert predictions == [(n, n % 2) for n in range(40)]


def test_detects_unseen_inflections_and_terms_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(2), 5_000)
    rows = [
        (1, "You Zorkbrain, you ZORKLING!"),
        (2, long_text),
        (3, f"{long_text} {' '.join(TOXIC_WORDS * 20)}"),
    ]
    docs_df = documents(spark, rows)
    assert to_sorted_tuples(drop_toxic(docs_df, model), "doc_id") == [(2,)]
    assert drop_toxic(docs_df, model).columns == docs_df.columns


def test_edge_case_rows_get_low_scores(spark, model):
    rows = [(None, "no id"), (0, None), *enumerate(EDGE_CASE_TEXTS)]
    predictions = to_sorted_tuples(score_toxicity(documents(spark, rows), model))
    assert [doc_id for doc_id, *_ in predictions] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= score < 0.5 and predicted == 0 for _, score, predicted in predictions
    )


def test_score_equal_to_threshold_is_toxic(spark, model):
    docs_df = documents(spark, [(1, "")])
    assert (
        score_toxicity(
            docs_df, model, threshold=score_toxicity(docs_df, model).first().score
        )
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize(
    ("size", "known"), [(0, []), (0, [(0, 1, 1)]), (20, [(1, 1, 0)])]
)
def test_scores_are_zero_without_positive_examples(spark, size, known):
    docs_df = documents(spark, corpus(3, size))
    assert (
        to_sorted_tuples(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, known))),
            "score",
        )
        == [(0.0,)] * size
    )


def test_single_positive_example_flags_no_documents(spark):
    docs_df = documents(spark, corpus(4, 20))
    model = fit_toxicity(
        docs_df, labels(spark, [(n, 1, int(n == 0)) for n in range(5)])
    )
    assert to_sorted_tuples(score_toxicity(docs_df, model), "predicted") == [(0,)] * 20
