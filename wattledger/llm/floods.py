"""Downweight large clusters of duplicates or near-duplicates so they cannot bias models fitted on a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from wattledger.llm.arrays import GOLDEN, list_array, mix, lengths_to_offsets
from wattledger.llm.texts import TokenizedTexts, map_text_batches, split_words

SHINGLE_WORDS, BANDS, BAND_SIZE = 5, 6, 4
# A bucket is oversized if it holds more than 1 in this many documents, so each band has fewer such buckets than this.
SAMPLE_ONE_IN = 10_000


def _minhash_buckets(words: TokenizedTexts) -> np.ndarray:
    """Return MinHash LSH buckets with one row per band and one column per text.

    Near-duplicates almost always share at least one bucket. Texts without words share all their buckets.
    """
    *_, shingles = words.ngram_hashes(SHINGLE_WORDS)
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    has_words = words.lengths > 0
    multipliers = (
        mix(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    buckets = np.zeros((BANDS, len(has_words)), np.uint64)
    text_starts = lengths_to_offsets(words.lengths)[:-1][has_words]
    for i, multiplier in enumerate(multipliers):
        buckets[i % BANDS, has_words] += np.minimum.reduceat(
            shingles * multiplier, text_starts
        )
        buckets[i % BANDS] = mix(buckets[i % BANDS] * GOLDEN + np.uint64(i))
    return buckets.view(np.int64)


@dataclass(frozen=True)
class Floods:
    """The oversized MinHash `buckets` of a corpus and the `weights` to apply to their documents."""

    buckets: pa.Array
    weights: pa.Array

    @classmethod
    def find(cls, docs: DataFrame) -> "Floods":
        """Find the oversized buckets by hashing each document's full `text` and counting documents per bucket."""

        def compute_buckets(texts: pa.Array) -> pa.Array:
            return list_array(
                _minhash_buckets(split_words(texts)).T.ravel(),
                np.arange(len(texts) + 1) * BANDS,
            )

        max_bucket_size = max(docs.count() / SAMPLE_ONE_IN, 1.0)
        bucket_sizes = (
            docs.select(
                explode(map_text_batches(compute_buckets, "array<long>")).alias(
                    "bucket"
                )
            )
            .groupBy("bucket")
            .count()
        )
        oversized = (
            bucket_sizes.filter(col("count") > max_bucket_size)
            .select("bucket", max_bucket_size / col("count"))
            .toArrow()
        )
        return cls(*(column.combine_chunks() for column in oversized.columns))

    def weigh(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's weight: 1 by default, reduced so an oversized bucket's total is capped at the size limit."""
        bucket_indices = pc.index_in(_minhash_buckets(words).ravel(), self.buckets)
        return (
            self.weights.take(bucket_indices)
            .fill_null(1.0)
            .to_numpy()
            .reshape(BANDS, -1)
            .min(axis=0)
        )
