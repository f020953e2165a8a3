"""Byte-level BPE: encode texts to token ids and decode ids to bytes. Neither operation requires a shuffle."""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    string_buffers,
    slices_by_weight,
    struct_array,
)
from wattledger.llm.boundaries import Splitter, keep_spaces
from wattledger.llm.merging import REMOVED_SYMBOL, merge_in_place, build_merge_table
from wattledger.llm.texts import SLICE_BYTES, map_text_batches

MAX_CACHED_PIECES = 200_000
# Vectorized merging is quadratic in the piece length, so longer pieces use a heap.
MAX_VECTORIZED_PIECE_LENGTH = 48
NO_MERGE = np.iinfo(np.int32).max


class ByteVocabulary:
    """Byte-string tokens ordered by rank, which is also the token id. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        merges = [
            (ids[left], ids[right], rank)
            for left, right, rank in splits
            if left in ids and right in ids
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)

    @classmethod
    def read(cls, path: str) -> "ByteVocabulary":
        """Read a .tiktoken file, where each line holds a Base64-encoded token and its rank."""
        with open(path, "rb") as lines:
            tokens = {
                int(rank): base64.b64decode(token)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        return cls([tokens[rank] for rank in range(len(tokens))])

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids to their concatenated bytes and the byte offsets of the tokens."""
        return string_buffers(self.tokens.take(ids))


class _Encoder:
    """Encodes batches of texts within a task, caching the token ids of pieces until the cache is full."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.splitter = Splitter(keep_spaces)
        left, right, merged = vocabulary.merges.T
        self.pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self.merged = np.append(merged, np.int32(NO_MERGE))
        self.table = None
        # Seed the cache with the vocabulary, so a piece that is already a token skips merging.
        self.cached = vocabulary.tokens
        self.cached_ids = list_array(
            np.arange(len(self.cached), dtype=np.int32), np.arange(len(self.cached) + 1)
        )

    def _merge_in_step(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges to all short pieces, held as rows of a matrix that shrinks by one column per step.

        Yields the indices of fully merged pieces and their token ids.
        """
        lengths = np.diff(offsets)
        piece_indices = np.empty(0, np.int64)
        matrix = np.empty((0, MAX_VECTORIZED_PIECE_LENGTH), np.int32)
        for width in range(MAX_VECTORIZED_PIECE_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            matrix = np.concatenate(
                [matrix, symbols[offsets[new_indices, None] + np.arange(width)]]
            )
            pairs = matrix[:, :-1].astype(np.int64) << 32 | matrix[:, 1:]
            ranks = self.merged[self.pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            best_ranks = ranks.min(axis=1, initial=NO_MERGE)
            can_merge = best_ranks != NO_MERGE
            yield piece_indices[~can_merge], matrix[~can_merge]
            if width > 1:
                piece_indices = piece_indices[can_merge]
                matrix = matrix[can_merge]
                merge_pos = ranks[can_merge].argmin(axis=1)
                matrix = np.where(
                    np.arange(width - 1) < merge_pos[:, None],
                    matrix[:, :-1],
                    matrix[:, 1:],
                )
                matrix[np.arange(len(merge_pos)), merge_pos] = best_ranks[can_merge]

    def _merge_long(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for piece_index in np.flatnonzero(
            np.diff(offsets) > MAX_VECTORIZED_PIECE_LENGTH
        ):
            self.table = self.table or build_merge_table(
                self.vocabulary.merges.tolist(), len(self.vocabulary.tokens)
            )
            ids = symbols[offsets[piece_index] : offsets[piece_index + 1]].tolist()
            merge_in_place(ids, self.table)
            yield np.array([piece_index]), np.array(
                [[symbol for symbol in ids if symbol != REMOVED_SYMBOL]], np.int32
            )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = string_buffers(pieces)
        symbols = self.vocabulary.byte_ids[data]
        piece_indices, matrices = zip(
            *self._merge_in_step(symbols, offsets), *self._merge_long(symbols, offsets)
        )
        lengths = np.repeat(
            [matrix.shape[1] for matrix in matrices], list(map(len, matrices))
        )
        ids = list_array(
            np.concatenate([matrix.ravel() for matrix in matrices]),
            lengths_to_offsets(lengths),
        )
        return ids.take(np.argsort(np.concatenate(piece_indices)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        pieces, text_offsets = self.splitter.split(texts)
        n_cached = len(self.cached)
        dict_encoded = pa.concat_arrays([self.cached, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.cached_ids, self._merge(dict_encoded.dictionary[n_cached:])]
        )
        if n_cached < MAX_CACHED_PIECES:
            self.cached, self.cached_ids = dict_encoded.dictionary, ids
        ids_by_piece = ids.take(dict_encoded.indices[n_cached:])
        return ids_by_piece.flatten().to_numpy(), ids_by_piece.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each row's `text` without special tokens, and decode the ids back to bytes.

    Returns `doc_id`, `n_tokens`, `token_ids`, `token_ends` and `decoded`. Token i covers the bytes of
    `decoded` from `token_ends[i - 1]` to `token_ends[i]`, so a token span can be mapped back to its text.
    With `packed`, ids and end offsets are binary (little-endian uint32) instead of arrays.

    Produces one output row per input row, including duplicates and null ids. Null or empty texts have no tokens,
    long texts are not truncated, and ties between pairs are merged leftmost first. Other columns are ignored.
    """
    encoder = _Encoder(vocabulary)

    def split_by_row(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if packed:
            return binary_array(values.astype("<u4"), 4 * offsets)
        return list_array(values.astype(np.int32), offsets)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(texts)
        data, byte_offsets = vocabulary.spell(ids)
        token_ends = byte_offsets[1:] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        return struct_array(
            n_tokens=np.diff(offsets),
            token_ids=split_by_row(ids, offsets),
            token_ends=split_by_row(token_ends, offsets),
            decoded=binary_array(data, byte_offsets[offsets]),
        )

    data_type = "binary" if packed else "array<int>"
    encoded = map_text_batches(
        encode_batch,
        f"n_tokens long, token_ids {data_type}, token_ends {data_type}, decoded binary",
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row's `token_ids` (array or packed binary), returning `doc_id` and the `decoded` bytes.

    Null lists, empty lists and null token ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    packed = dict(encoded.dtypes)["token_ids"] == "binary"

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if packed:
                data, offsets = string_buffers(batch.fill_null(b""))
                ids, offsets = data.view("<u4"), offsets // 4
            else:
                ids = batch.flatten()
                offsets = lengths_to_offsets(
                    batch.value_lengths().fill_null(0).to_numpy()
                )
            for row_slice in slices_by_weight(np.diff(offsets), SLICE_BYTES):
                slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
                data, byte_offsets = vocabulary.spell(
                    ids[slice_offsets[0] : slice_offsets[-1]]
                )
                yield binary_array(data, byte_offsets[slice_offsets - slice_offsets[0]])

    return encoded.select(
        "doc_id", arrow_udf(decode_batches, "binary")("token_ids").alias("decoded")
    )
