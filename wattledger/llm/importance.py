"""Select the documents most similar to a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Both corpora are modeled as bags of hashed word n-grams. A document's weight is its mean log-ratio under the two
models. Adding Gumbel noise and taking the top scores samples without replacement, in proportion to the ratios.

Texts are tokenized per batch rather than individually. Each batch is concatenated into one string and split into
words in a single regex pass. Document offsets are then used to drop n-grams that cross a document boundary.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, floor, left, lit, ln, sha2, when

from wattledger.llm.arrays import lengths_to_offsets, string_buffers
from wattledger.llm.texts import map_text_batches, split_text_batches, sanitized_text
from wattledger.operators.ordered import (
    group_aggregate,
    sum_before,
    with_range_block,
    with_block_window,
)
from wattledger.scratch import materialize

# Weights and scores are fixed-point natural logs (integer thousandths), so sums are order-independent.
SCALE = 1000
# Terminates each text in a batch. This byte never occurs in valid UTF-8.
_SENTINEL = 0xFF
# Matches one word separator byte: the sentinel, or any ASCII character other than a digit or lowercase letter.
_SEPARATOR_PATTERN = re.compile(rb"[^0-9a-z\x80-\xfe]")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of `shortest` to `longest` words by CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise ValueError(f"{self} describes no features")

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count, and the text index and bucket of every feature in the batch."""
        data, offsets = string_buffers(texts)
        pieces = _SEPARATOR_PATTERN.split(
            np.insert(data, offsets[1:], _SENTINEL).tobytes().lower()
        )
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        words = list(filter(None, pieces))
        word_starts = lengths_to_offsets(lengths + 1)[:-1][lengths > 0]
        word_text_indices = (
            np.searchsorted(
                offsets + np.arange(len(offsets)), word_starts, side="right"
            )
            - 1
        )

        text_indices, buckets = [], []
        checksums = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        for n in range(1, self.longest + 1):
            if n > 1:
                # CRC-32 can be computed incrementally, so the full n-gram string is never built.
                last_words = map(b" ".__add__, words[n - 1 :])
                checksums = np.fromiter(
                    map(zlib.crc32, last_words, checksums.tolist()), np.int64
                )
            if n >= self.shortest:
                in_same_text = (
                    word_text_indices[: len(checksums)] == word_text_indices[n - 1 :]
                )
                text_indices.append(word_text_indices[n - 1 :][in_same_text])
                buckets.append(checksums[in_same_text] % self.buckets)
        return (
            np.bincount(word_text_indices, minlength=len(texts)),
            np.concatenate(text_indices),
            np.concatenate(buckets),
        )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features of `text` per bucket across all rows. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in split_text_batches(batches):
                counts += np.bincount(
                    self.find(batch["text"])[2], minlength=self.buckets
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = docs.select(sanitized_text()).mapInArrow(
            count_partition, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance model whose `gains` hold each bucket's floored log-ratio of target to corpus probability."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> "ImportanceModel":
        """Fit on the full `text` of every row in both DataFrames. Uses add-one smoothing, so either may be empty."""
        corpus_counts, target_counts = (
            features.count(df) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            features,
            np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios]),
        )

    def _weigh(self, texts: pa.Array) -> pa.Array:
        n_words, text_indices, buckets = self.features.find(texts)
        n_features = np.bincount(text_indices, minlength=len(texts))
        weight = np.bincount(text_indices, self.gains[buckets], len(texts)).astype(
            np.int64
        ) // np.maximum(n_features, 1)
        return pa.record_batch(
            {"n_words": n_words, "n_features": n_features, "weight": weight}
        ).to_struct_array()

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, `n_features` and `weight` (floored mean log-ratio, 0 if no features)."""
        weight_struct = map_text_batches(
            self._weigh, "n_words long, n_features long, weight long"
        )
        return docs.select("doc_id", weight_struct.alias("weighed")).select(
            "doc_id", "weighed.*"
        )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from `seed` and `doc_id`, so it is reproducible across retries and engines."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * ln(-ln(uniform)))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score`, `rank`, `n_words` and `kept` for every row (`doc_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Among rows with at least
    `min_words` words, the top `percent` percent by `score` are selected, rounding down and breaking ties by the
    smaller id. Selected rows are flagged as `kept` and ranked from 1; all other rows have a null `rank`.

    Null and empty texts have no words, and long texts are not truncated. Rows with a null id have no score and are
    excluded from sampling. Duplicate rows are all counted and get consecutive ranks. Other columns are ignored.
    """
    scored = materialize(model.weigh(docs)).withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    is_eligible = (col("n_words") >= min_words) & col("doc_id").isNotNull()
    candidates = scored.withColumns(
        {"competes": is_eligible, "shortfall": -col("score")}
    )
    order_cols = ["shortfall", "doc_id", "n_words"]
    window_aggs = {"ahead": sum_before(lit(1)), "field": group_aggregate(F.sum, lit(1))}
    ranked = with_block_window(
        with_range_block(candidates, ["competes"], order_cols),
        ["competes"],
        "block",
        order_cols,
        window_aggs,
    )
    rank = col("ahead") + 1
    is_selected = col("competes") & (100 * rank <= percent * col("field"))
    return ranked.select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        when(is_selected, rank).alias("rank"),
        "n_words",
        is_selected.alias("kept"),
    )


def kl_divergence_reduction(
    sample: DataFrame,
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
) -> float:
    """Return how much closer `sample` is to `target` than `docs` is, in nats per feature.

    This is the reduction in Kullback-Leibler divergence from the target's bucket distribution, which allows samples
    to be compared before training a model. It is negative if the sample is further from the target. Uses the full
    `text` of every row, treating null as empty. With add-one smoothing, an empty DataFrame is a uniform distribution.
    """
    smoothed_counts = (features.count(df) + 1.0 for df in (sample, docs, target))
    sample_probs, corpus_probs, target_probs = (
        counts / counts.sum() for counts in smoothed_counts
    )
    return float(target_probs @ np.log(sample_probs / corpus_probs))
