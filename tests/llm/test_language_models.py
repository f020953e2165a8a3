"""Test both n-gram models against reference implementations, and the quality classifier on unseen documents."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    words_of,
)
from wattledger.llm import ngram_join, sharded_weights
from wattledger.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    SHAPE_SMOOTHING,
    WORDS_PER_SHAPE,
    KneserNeyModel,
)
from wattledger.llm.quality import HELD_OUT_ONE_IN, STEPS, classify_quality
from wattledger.llm.sampling import uniform_draw
from wattledger.llm.spelling import N_SHAPES, encode_word_shapes
from wattledger.llm.stupid_backoff import backoff_scores
from wattledger.scratch import get_shared_root


@pytest.fixture
def many_blocks(monkeypatch, order):
    """Force small blocks. For higher orders, also lower the fan-out limit to exercise the relay step."""
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(ngram_join, "MAX_FAN_OUT", 4 if order > 2 else 1000)


def reference_backoff_scores(texts: list[str | None], order: int) -> list[float]:
    def count_ngrams(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )

    tokenized_texts = list(map(words_of, texts))
    corpus_counts = sum(map(count_ngrams, tokenized_texts), Counter())
    scores = []
    for words in tokenized_texts:
        leave_one_out_counts = corpus_counts - count_ngrams(words)
        leave_one_out_counts[()] = sum(map(len, tokenized_texts)) - len(words)

        def score(ngram: tuple) -> float:
            if not ngram:
                return 1 / (leave_one_out_counts[()] + 1)
            return (
                leave_one_out_counts[ngram] / leave_one_out_counts[ngram[:-1]]
                if leave_one_out_counts[ngram]
                else 0.4 * score(ngram[1:])
            )

        scores.append(
            sum(
                math.log(score(tuple(words[max(0, i - order + 1) : i + 1])))
                for i in range(len(words))
            )
        )
    return scores


def test_backoff_score_matches_hand_computed_example(spark):
    scored_df = backoff_scores(
        documents(spark, [(1, "A b c x"), (2, "a b d b c"), (3, None)])
    )
    first_row, _, null_text_row = to_sorted_tuples(scored_df)
    # "a": 1 of 5 words; "a b": 1 of 1; "b c": 1 of 2 after one backoff; "x": unseen after three backoffs.
    expected_log_score = math.log(1 / 5 * 1 * (0.4 / 2) * (0.4**3 / 6))
    assert first_row == pytest.approx(
        (1, 4, expected_log_score, expected_log_score / 4, 0.5)
    )
    assert null_text_row == (3, 0, 0.0, None, None)


@pytest.mark.parametrize("order", [1, 4])
def test_backoff_scores_match_reference_across_shards(spark, many_blocks, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(200)) for _ in range(40)),
        *["the same again"] * 25,
    ]
    rows = [(None, "the of"), (0, None), *enumerate([*texts, random_text(rng, 20_000)])]
    actual = to_sorted_tuples(
        backoff_scores(documents(spark, rows), order), "doc_id", "log_score"
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in rows]
    assert [score for _, score in actual] == pytest.approx(
        reference_backoff_scores([text for _, text in rows], order)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["all alone"]])
def test_backoff_scores_handle_empty_and_single_document_corpora(spark, texts):
    actual = to_sorted_tuples(
        backoff_scores(documents(spark, enumerate(texts))), "log_score"
    )
    assert [score for (score,) in actual] == pytest.approx(
        reference_backoff_scores(texts, 3)
    )


def word_ngrams(
    text: str | None, order: int, stutter_is_new: bool = False
) -> list[tuple]:
    """Return word n-grams, using None as start padding and '' as the end-of-text token.

    With `stutter_is_new`, a word that repeats the previous two gets a trailing space, making it out-of-vocabulary.
    """
    words = re.findall(r"[^ \t-\r]+", text or "")
    tokens = [
        word + " " * (stutter_is_new and [word] * 2 == words[max(n - 2, 0) : n])
        for n, word in enumerate(words)
    ]
    padded = [*[None] * (order - 1), *tokens, ""]
    return list(zip(*(padded[n:] for n in range(order))))


@cache
def shape_of(word: str) -> int | None:
    return encode_word_shapes(pa.array([word.rstrip(" ")]))[0] if word else None


def reference_kneser_ney(ngrams: list[tuple]):
    """Return a probability function that applies the standard Kneser-Ney recursion to in-memory n-gram counts."""
    shape_counts = Counter(map(shape_of, {ngram[-1] for ngram in ngrams}))
    counts_by_context, discounts, counts = defaultdict(dict), {}, Counter(ngrams)
    for n in range(len(ngrams[0]), 0, -1):
        count_of_counts = Counter(counts.values())
        discounts[n] = DEFAULT_DISCOUNTS
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            estimates = [
                k
                - (k + 1)
                * count_of_counts[1]
                / (count_of_counts[1] + 2 * count_of_counts[2])
                * count_of_counts[k + 1]
                / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            discounts[n] = estimates if min(estimates) > 0 else DEFAULT_DISCOUNTS
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram: tuple) -> float:
        shape_prob = (shape_counts[shape_of(ngram[-1])] + SHAPE_SMOOTHING) / (
            shape_counts.total() + SHAPE_SMOOTHING * N_SHAPES
        )
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else shape_prob / WORDS_PER_SHAPE
        )
        if not (next_word_counts := counts_by_context.get(ngram[:-1])):
            return lower_order_prob
        word_discounts = {
            word: discounts[len(ngram)][min(count, 3) - 1]
            for word, count in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(next_word_counts.values())

    return probability


@pytest.mark.parametrize(("order", "screen_bits"), [(2, 22), (3, 22), (4, 0)])
def test_perplexities_match_reference_across_shards(
    spark, monkeypatch, order, screen_bits
):
    monkeypatch.setattr("wattledger.llm.texts.SLICE_BYTES", 5_000)
    for name, value in {
        "SHARD_ENTRIES": 2_000,
        "TEXT_BYTES_PER_TASK": 2_000,
        "MAX_SCREEN_BITS": screen_bits,
    }.items():
        monkeypatch.setattr(sharded_weights, name, value)
    rng = random.Random(order)
    rare_word_texts = [
        " ".join(f"w{n}" for n in rng.choices(range(5_000), k=500)) for _ in range(10)
    ]
    training_texts = [
        *(random_text(rng, rng.randrange(150)) for _ in range(80)),
        *rare_word_texts[1:],
        None,
        "It is, is is is.",
    ]
    model = KneserNeyModel.fit(documents(spark, enumerate(training_texts)), order)
    probability = reference_kneser_ney(
        [ngram for text in training_texts for ngram in word_ngrams(text, order)]
    )

    texts = [
        *EDGE_CASE_TEXTS,
        *training_texts[:5],
        *rare_word_texts[:2],
        *(random_text(rng, 300) for _ in range(5)),
        *["a a a a a"] * 2,
    ]
    expected = [
        math.exp(
            -np.mean(
                [
                    math.log(probability(ngram))
                    for ngram in word_ngrams(text, order, stutter_is_new=True)
                ]
            )
        )
        for text in texts
    ]
    actual = to_sorted_tuples(
        model.perplexity(documents(spark, enumerate(texts)), "doc_id")
    )
    assert [perplexity for *_, perplexity in actual] == pytest.approx(
        expected, rel=1e-5
    )
    assert actual[-1][-1] == actual[-2][-1]


def test_perplexity_is_independent_of_batching_and_short_code_settings(
    spark, monkeypatch
):
    rng = random.Random(5)
    docs = documents(
        spark,
        [
            (None, "the of"),
            *enumerate([*EDGE_CASE_TEXTS, *(random_text(rng, 100) for _ in range(60))]),
        ]
        * 2,
    )
    training_df = docs.filter("doc_id % 2 = 0")
    expected = to_sorted_tuples(
        KneserNeyModel.fit(training_df).perplexity(docs, "doc_id")
    )
    for name, value in {
        "kneser_ney.GRAMS_PER_SHARD": 1_000,
        "kneser_ney.SHORT_CODES": 20,
        "staging.MIN_SHARDS_PER_LOT": 1,
        "staging.MAX_LOTS": 2,
        "sharded_weights.SHARD_ENTRIES": 1_000,
        "sharded_weights.TEXT_BYTES_PER_WAVE": 1,
        "sharded_weights.MAX_WAVES": 3,
    }.items():
        monkeypatch.setattr(f"wattledger.llm.{name}", value)
    assert (
        to_sorted_tuples(KneserNeyModel.fit(training_df).perplexity(docs, "doc_id"))
        == expected
    )


def test_fit_peak_disk_usage_is_under_twice_model_size(spark, monkeypatch):
    def get_disk_usage() -> int:
        return sum(
            file.stat().st_size
            for file in Path(get_shared_root(spark)).rglob("*.parquet")
        )

    def write_and_measure(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        usage_history.append(get_disk_usage())

    rng = random.Random(6)
    original_write = DataFrameWriter.parquet
    usage_history = [get_disk_usage()]
    texts = [
        " ".join(f"w{n}" for n in rng.choices(range(5_000), k=500)) for _ in range(200)
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    KneserNeyModel.fit(documents(spark, enumerate(texts)))
    assert max(usage_history) - usage_history[0] < 2 * (
        get_disk_usage() - usage_history[0]
    )


def test_reference_model_probabilities_sum_to_one():
    ngrams = word_ngrams(random_text(random.Random(0), 2_000), 3)
    probability = reference_kneser_ney(ngrams)
    vocabulary = {ngram[-1] for ngram in ngrams}
    # A known word adds to the base distribution only its excess probability over an unseen word of the same shape.
    excess_mass = sum(
        probability(("of", "the", word)) - probability(("of", "the", f"{word} "))
        for word in vocabulary - {""}
    )
    prob_per_shape_count = probability(("of", "the", "$$$")) / SHAPE_SMOOTHING
    base_mass = (
        prob_per_shape_count
        * WORDS_PER_SHAPE
        * (len(vocabulary) + SHAPE_SMOOTHING * N_SHAPES)
    )
    assert excess_mass + probability(("of", "the", "")) + base_mass == pytest.approx(1)


def corrupt_rare_words(rng: random.Random, text: str) -> str:
    """Replace each word that is not in `COMMON_WORDS` with random consonants of the same length."""
    replacements = ("".join(rng.choices("jkqxz", k=len(word))) for word in text.split())
    return " ".join(
        word if word in COMMON_WORDS else replacement
        for word, replacement in zip(text.split(), replacements)
    )


def random_junk_text(rng: random.Random) -> str:
    words = random_text(rng, 80).split()
    repetitive_text = " ".join(sorted(words[:4] * 20))
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            repetitive_text,
        ]
    )


@pytest.fixture(scope="module")
def model(spark) -> KneserNeyModel:
    return KneserNeyModel.fit(
        documents(spark, [(n, random_text(random.Random(-n), 100)) for n in range(50)])
    )


def test_rejects_unlabelled_junk_and_keeps_unlabelled_prose(spark):
    rng = random.Random(0)
    # The junk rate is five times higher in one language than in the other.
    is_junk = [rng.random() < (0.08, 0.4)[n % 2] for n in range(900)]
    rows = [
        (
            n,
            random_junk_text(rng) if junk else random_text(rng, 80),
            ("en", None)[n % 2],
        )
        for n, junk in enumerate(is_junk)
    ]
    label_rows = [(n, int(not junk), 0) for n, junk in enumerate(is_junk[:600])]
    edge_case_rows = [
        (None, random_text(rng, 80), "en"),
        (900, None, "en"),
        (901, "", "xx"),
        *[(902, random_text(rng, 80), "yy")] * 2,
    ]
    label_rows += [label_rows[0], (None, 1, 0), (700, None, 0)]
    classified_df = classify_quality(
        documents(spark, rows + edge_case_rows), labels(spark, label_rows)
    )

    predictions = to_sorted_tuples(classified_df, "doc_id", "kept")
    assert [predictions[0], *predictions[901:]] == [
        (None, True),
        (900, False),
        (901, False),
        (902, True),
        (902, True),
    ]
    confusion_matrix = Counter(
        (is_junk[n], is_kept) for n, is_kept in predictions[601:901]
    )
    assert confusion_matrix[False, False] == 0
    assert confusion_matrix[True, False] >= 0.9 * sum(is_junk[600:])


def test_rejects_gibberish_with_valid_word_shapes_despite_large_vocabulary(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abdeilmnorstu", k=6)) for _ in range(4_000)]
    content_words = [rng.sample(vocabulary, 60) for _ in range(700)]
    texts = [
        " ".join(f"{rng.choice(COMMON_WORDS)} {word}" for word in words)
        for words in content_words
    ]
    rows = [
        (n, text if n % 7 else corrupt_rare_words(rng, text), "en")
        for n, text in enumerate(texts)
    ]
    classified_df = classify_quality(
        documents(spark, rows),
        labels(spark, [(n, int(n % 7 > 0), 0) for n in range(500)]),
    )
    assert (
        to_sorted_tuples(
            classified_df.filter("doc_id >= 500 and doc_id % 7 > 0"), "kept"
        )
        == [(True,)] * 172
    )
    assert (
        classified_df.filter("doc_id >= 500 and doc_id % 7 = 0 and kept").count() <= 2
    )


def test_model_trains_on_all_high_quality_texts_except_holdout(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "concat('word', id + 100000) AS text", "'en' AS lang"
    )
    classified_df = classify_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    holdout_condition = (
        uniform_draw("doc_id", "quality threshold") < 1 / HELD_OUT_ONE_IN
    )
    # Each text is one unique word of the same shape, so its perplexity depends only on whether it was trained on.
    actual = to_sorted_tuples(
        classified_df.select("perplexity", holdout_condition).distinct()
    )
    assert [is_held_out for _, is_held_out in actual] == [False, True]


def test_per_language_quantile_minimizes_misclassified_labels(spark, model):
    rng = random.Random(4)
    noise_levels = [rng.randrange(30) for _ in range(300)]
    rows = [
        (
            n,
            f"{random_text(rng, 40)} {'$ % ' * noise_levels[n]}",
            ("en", "fr", None)[n % 3],
        )
        for n in range(300)
    ]
    quality_labels = {
        n: rng.gauss(noise_levels[n], 4) < 8 * (1 + n % 3) for n in range(200)
    }
    labels_df = labels(
        spark, [(n, int(label), 0) for n, label in quality_labels.items()]
    )
    results = classify_quality(documents(spark, rows), labels_df, model=model).collect()
    for lang in ("en", "fr", None):
        perplexity_bins = {
            row.doc_id: math.ceil(math.log(row.perplexity) * STEPS)
            for row in results
            if row.lang == lang
        }
        error_counts = {
            cutoff: sum(
                (perplexity_bins[n] <= cutoff) != quality_labels[n]
                for n in perplexity_bins
                if n in quality_labels
            )
            for cutoff in perplexity_bins.values()
        }
        best_cutoff = max(
            cutoff
            for cutoff in error_counts
            if error_counts[cutoff] == min(error_counts.values())
        )
        expected_ids = {n for n in perplexity_bins if perplexity_bins[n] <= best_cutoff}
        assert {
            row.doc_id for row in results if row.lang == lang and row.kept
        } == expected_ids
        assert {row.quantile for row in results if row.lang == lang} == {
            len(expected_ids) / len(perplexity_bins)
        }


def test_keeps_unseen_prose_despite_label_noise_and_mislabelled_duplicates(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 80) for _ in range(600)]
    # All texts are prose, but the first six and all duplicates of the first are mislabelled as junk.
    rows = [(n, texts[n if n < 600 else 0], "en") for n in range(1100)]
    label_rows = [(n, int(6 <= n < 300), 0) for n in [*range(300), *range(600, 1100)]]
    classified_df = classify_quality(documents(spark, rows), labels(spark, label_rows))
    assert classified_df.filter("kept and doc_id between 300 and 599").count() >= 285


def test_explicit_quantile_applies_per_language_and_keeps_ties(spark, model):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{random_text(rng, 40 - n % 10 * 4)} {'$ % ' * (n % 10 * 2)}",
            "ab"[n // 10],
        )
        for n in range(20)
    ]
    rows += [(20 + n, "the same", "c") for n in range(4)]
    classified_df = classify_quality(
        documents(spark, rows), labels(spark, []), quantile=0.3, model=model
    )
    assert [n for (n,) in to_sorted_tuples(classified_df.filter("kept"), "doc_id")] == [
        0,
        1,
        2,
        10,
        11,
        12,
        20,
        21,
        22,
        23,
    ]
    assert all(
        (row.perplexity <= row.threshold) == row.kept for row in classified_df.collect()
    )


@pytest.mark.parametrize("texts", [[], ["some words", "$$$ ###"]])
def test_keeps_all_texts_without_labels(spark, texts):
    classified_df = classify_quality(
        documents(spark, enumerate(texts)), labels(spark, [])
    )
    assert to_sorted_tuples(classified_df, "kept") == [(True,)] * len(texts)
