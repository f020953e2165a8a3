"""Encode words for the quality model: a hash identifies each word, and its shape is the fallback if it is unseen."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import mix, run_ids, positions_in_run, string_buffers
from wattledger.llm.texts import split_words

# Sentinel hashes for the start of a text, the end of a text, and an out-of-vocabulary word.
START, END, NEVER_SEEN = mix(np.arange(1, 4, dtype=np.uint64)).view(np.int64)
N_SHAPES = 1 << 16
# No word is both lowercase and uppercase, so this cannot collide with a real shape.
END_SHAPE = N_SHAPES - 1
# Punctuation that commonly leads or trails words in prose.
PUNCTUATION = ".,;:!?¡¿()\"'«»“”‘’"


def encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, character class, approximate length and punctuation as an integer below `N_SHAPES`."""
    stripped = pc.utf8_trim(words, PUNCTUATION)
    length = pc.utf8_length(stripped).to_numpy()
    data, offsets = string_buffers(words)
    last_byte = data[offsets[1:] - 1].astype(np.int64)
    is_symbol = np.array(
        [value < 128 and not chr(value).isalnum() for value in range(256)]
    )
    n_punctuation = np.minimum(pc.utf8_length(words).to_numpy() - length, 3)
    shape = (last_byte * is_symbol[last_byte] * 4 + n_punctuation) * 4 + np.minimum(
        length // 4, 3
    )
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_numeric,
    ):
        shape = shape * 2 + predicate(stripped).to_numpy(zero_copy_only=False)
    return shape


class Spelt(NamedTuple):
    """Flattened word hashes and shapes, with each text padded by `START` and `END`, and each text's padded length."""

    hashes: np.ndarray
    shapes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelt":
        """Split texts on ASCII whitespace and encode the words, preserving case and punctuation."""
        words = split_words(texts)
        lengths = words.lengths + 2
        positions = np.arange(len(words.codes)) + 2 * run_ids(words.lengths) + 1
        hashes = np.where(positions_in_run(lengths) == 0, START, END)
        shapes = np.full(lengths.sum(), END_SHAPE)
        hashes[positions] = words.distinct_hashes().view(np.int64)[words.codes]
        shapes[positions] = encode_word_shapes(words.distinct)[words.codes]
        return cls(hashes, shapes, lengths)

    def without_stutter(self) -> "Spelt":
        """Mark a word as unseen from its third consecutive occurrence on, as an n-gram model would not penalize it."""
        is_repeat = self.hashes == np.roll(self.hashes, 1)
        return self._replace(
            hashes=np.where(is_repeat & np.roll(is_repeat, 1), NEVER_SEEN, self.hashes)
        )
