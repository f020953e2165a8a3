"""Pass whole texts to vectorized code in size-bounded slices, and tokenize them into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from wattledger.llm.arrays import (
    GOLDEN,
    binary_array,
    mix,
    lengths_to_offsets,
    string_buffers,
    release_memory,
    slices_by_weight,
)

SLICE_BYTES = 3 << 20
# Minimum size assumed for a row, which also bounds the row count of a slice of short texts.
ROW_BYTES = 2048
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    row_sizes = np.maximum(pc.binary_length(texts).to_numpy(), ROW_BYTES).astype(
        np.int64
    )
    return slices_by_weight(
        row_sizes, row_sizes.sum() // max(round(row_sizes.sum() / SLICE_BYTES), 1) + 1
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices that each hold a few megabytes of `text`."""
    yield from (
        batch[rows] for batch in batches for rows in _slice_by_bytes(batch["text"])
    )
    release_memory()


def map_text_batches(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Return a column computed by applying `func` to slices of the `text` column and any `extra_cols`.

    An executor holds several off-heap copies of each batch, so this lowers the session's Arrow batch size to
    `SLICE_BYTES` unless it has been set explicitly.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SIZE_SETTING, None) is None:
        conf.set(BATCH_SIZE_SETTING, SLICE_BYTES)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            for rows in _slice_by_bytes(columns[0]):
                yield func(*(column[rows] for column in columns))
        release_memory()

    return arrow_udf(apply_to_slices, return_type)(sanitized_text(), *extra_cols)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: a flat array of `codes` indexing the `distinct` words, and each text's word count."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def ngram_hashes(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to `order`, yield hashes of the n-gram ending at each word, truncated at the start of its text."""
        word_hashes = ngrams = self.distinct_hashes()[self.codes]
        text_starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        yield ngrams
        for n in range(2, order + 1):
            prefix_hashes = np.roll(ngrams, 1)
            prefix_hashes[text_starts] = n
            yield (ngrams := mix(prefix_hashes * GOLDEN + word_hashes))


def _find_word_starts(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bytes that are in a word, and of those that start one."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[text_offsets] = True
    return in_word, in_word & follows_boundary[:-1]


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, as defined by `split_words`."""
    data, offsets = string_buffers(texts)
    return np.diff(
        np.searchsorted(np.flatnonzero(_find_word_starts(data, offsets)[1]), offsets)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    data, offsets = string_buffers(texts)
    in_word, is_start = _find_word_starts(data, offsets)
    encoded = binary_array(
        data[in_word], np.flatnonzero(np.append(is_start[in_word], True))
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), lengths
    )
