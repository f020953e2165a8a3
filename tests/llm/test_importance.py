"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    documents,
    random_text,
    words_of,
)
from wattledger.llm import importance
from wattledger.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    kl_divergence_reduction,
    resample,
)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(words_of(text)))


def reference_hash_buckets(text: str | None, features: HashedNgrams) -> list[int]:
    words = reference_tokenize(text)
    ngram_sizes = range(features.shortest, features.longest + 1)
    ngrams = (
        " ".join(words[start : start + n])
        for n in ngram_sizes
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def reference_resample(
    texts: dict[int, str | None],
    target_texts: list[str | None],
    features: HashedNgrams,
    percent: int,
) -> list:
    source_counts, target_counts = (
        Counter(b for text in corpus for b in reference_hash_buckets(text, features))
        for corpus in (texts.values(), target_texts)
    )
    smoothed_totals = (
        source_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    rows = []
    for doc_id, text in sorted(texts.items()):
        ratios = (
            (target_counts[b] + 1)
            * smoothed_totals[0]
            / ((source_counts[b] + 1) * smoothed_totals[1])
            for b in reference_hash_buckets(text, features)
        )
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows.append(
            (
                doc_id,
                len(log_ratios),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
            )
        )
    candidates = sorted(
        (-score, doc_id)
        for doc_id, _, _, score in rows
        if len(reference_tokenize(texts[doc_id])) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            candidates[: percent * len(candidates) // 100], 1
        )
    }
    return [(*row, ranks.get(row[0])) for row in rows]


@settings(max_examples=300)
@given(
    st.lists(st.text("aZ9 _\x00\x7f\x80ÿÉ😀", max_size=9), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_ngrams_do_not_cross_document_boundaries(texts, min_ngram_size):
    features = HashedNgrams(min_ngram_size, 3, 97)
    n_words, doc_indices, buckets = features.find(pa.array(["left out", *texts])[1:])
    assert n_words.tolist() == [len(reference_tokenize(text)) for text in texts]
    assert [buckets[doc_indices == n].tolist() for n in range(len(texts))] == [
        reference_hash_buckets(text, features) for text in texts
    ]


@pytest.mark.parametrize(
    "features", [HashedNgrams(1, 1), HashedNgrams(2, 3, buckets=500)]
)
def test_resample_matches_reference(spark, features):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 19),
        random_text(rng, 20),
        random_text(rng, 40_000),
        *[random_text(rng, 30).upper()] * 60,
    ]
    texts = dict(
        enumerate(
            [*texts, *(random_text(rng, rng.randrange(80)) for _ in range(150))], -20
        )
    )
    target_texts = [None, "", *(random_text(rng, 30) for _ in range(9))]
    docs = documents(spark, texts.items())
    model = ImportanceModel.fit(
        docs, documents(spark, enumerate(target_texts)), features
    )
    actual = to_sorted_tuples(
        resample(docs, model, percent=37, seed=7),
        "doc_id",
        "n_features",
        "weight",
        "score",
        "rank",
    )
    assert actual == reference_resample(texts, target_texts, features, 37)


def test_resample_favours_target_distribution(spark):
    rng = random.Random(1)
    on_topic_texts = [" ".join(rng.choices(RARE_WORDS[:20], k=40)) for _ in range(300)]
    docs = documents(
        spark,
        enumerate([*on_topic_texts[:100], *(random_text(rng, 40) for _ in range(900))]),
    )
    model = ImportanceModel.fit(
        docs, documents(spark, enumerate(on_topic_texts[100:])), HashedNgrams(longest=1)
    )
    sampled_ids = to_sorted_tuples(
        resample(docs, model, percent=5).filter("kept"), "doc_id"
    )
    assert (
        len(sampled_ids) == 50 and sum(doc_id < 100 for (doc_id,) in sampled_ids) >= 45
    )


def test_kl_reduction_equals_difference_of_reference_divergences(spark):
    rng = random.Random(2)
    features = HashedNgrams(buckets=50)
    on_topic_texts = [" ".join(rng.choices(RARE_WORDS[:3], k=99)), None]
    off_topic_texts = [random_text(rng, 400), *EDGE_CASE_TEXTS]

    def bucket_probabilities(texts: list) -> list[float]:
        counts = Counter(
            bucket
            for text in texts
            for bucket in reference_hash_buckets(text, features)
        )
        return [(counts[bucket] + 1) / (counts.total() + 50) for bucket in range(50)]

    def kl_divergence(texts: list) -> float:
        return sum(
            p * math.log(p / q)
            for p, q in zip(
                bucket_probabilities(on_topic_texts * 2), bucket_probabilities(texts)
            )
        )

    for sampled_texts, reduces_divergence in (
        (on_topic_texts, True),
        (off_topic_texts, False),
        ([], False),
    ):
        dfs = (
            documents(spark, enumerate(texts))
            for texts in (
                sampled_texts,
                on_topic_texts + off_topic_texts,
                on_topic_texts * 2,
            )
        )
        actual = kl_divergence_reduction(*dfs, features)
        assert (
            actual
            == pytest.approx(
                kl_divergence(on_topic_texts + off_topic_texts)
                - kl_divergence(sampled_texts)
            )
            and (actual > 0) == reduces_divergence
        )


def test_resample_breaks_ties_by_smallest_id_and_skips_null_ids(spark, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel_noise", lambda seed: col("doc_id") * 0)
    docs = documents(
        spark, [(doc_id, "the same") for doc_id in (5, None, 2, 2, 9, 7, 8)]
    )
    resampled_df = resample(
        docs, ImportanceModel.fit(docs, documents(spark, [])), percent=50, min_words=2
    )
    assert to_sorted_tuples(resampled_df, "doc_id", "rank") == [
        (None, None),
        (2, 1),
        (2, 2),
        (5, 3),
        (7, None),
        (8, None),
        (9, None),
    ]


def test_resample_avoids_single_partition_and_handles_empty_input(spark, capsys):
    empty_df = documents(spark, [])
    resampled_df = resample(empty_df, ImportanceModel.fit(empty_df, empty_df))
    resampled_df.explain()
    assert (
        resampled_df.collect() == []
        and "SinglePartition" not in capsys.readouterr().out
    )
