"""Count BPE tokens without materializing them: a word's token count is its byte length minus the number of merges."""

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from wattledger.llm.arrays import lengths_to_offsets
from wattledger.llm.boundaries import WHITE_SPACE, Splitter, isolate_spaces
from wattledger.llm.merging import merge_in_place, build_merge_table
from wattledger.llm.texts import map_text_batches, sanitized_text

WORD_CACHE_SIZE = 500_000
# A tokenizer file must specify exactly these steps, since they are the ones implemented here.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    invisible = [
        value
        for value in range(256)
        if value == ord(" ") or not chr(value).isprintable()
    ]
    return [
        chr(256 + invisible.index(value) if value in invisible else value)
        for value in range(256)
    ]


class WordTokenizer:
    """A lowercasing BPE tokenizer that uses an end-of-word suffix and drops whitespace, built from its JSON config."""

    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if normalizers != NORMALIZERS or pre_tokenizers[0].get("pattern") != {
            "Regex": WORD_PATTERN
        }:
            raise ValueError("This is not a lower-casing BPE tokenizer with word ends.")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        if (np.diff([merged for _, _, merged in merges]) <= 0).any():
            raise ValueError(
                "The tokenizer's ids must rise with the rank of their merges."
            )
        self.table = build_merge_table(merges, max(vocab.values()) + 1)
        self.inner = [vocab[character] for character in _bytes_to_unicode()]
        self.final = [vocab[character + suffix] for character in _bytes_to_unicode()]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.splitter = Splitter(isolate_spaces)
        self.counts = {whitespace.encode(): 0 for whitespace in WHITE_SPACE}

    @classmethod
    def read(cls, path: str) -> "WordTokenizer":
        """Load a tokenizer from a JSON file in the format of the `tokenizers` library."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _count_new(self, word: bytes) -> int:
        byte_to_id = self.inner
        symbols = [byte_to_id[value] for value in word]
        symbols[-1] = self.final[word[-1]]
        count = len(word) - merge_in_place(symbols, self.table)
        if len(self.counts) < WORD_CACHE_SIZE:
            self.counts[word] = count
        return count

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. A special token counts as one, and separates words like a space."""
        plain_texts, n_special = zip(
            *(self.special.subn(" ", text) for text in texts.to_pylist())
        )
        # The dotted capital I is the only letter that lowercases to two characters.
        normalized = [
            unicodedata.normalize("NFC", text).replace("İ", "i̇")
            for text in plain_texts
        ]
        words, text_offsets = self.splitter.split(
            pc.utf8_lower(pa.array(normalized, pa.large_string()))
        )
        encoded = words.dictionary_encode()
        cache = self.counts
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                cache[word] if word in cache else self._count_new(word)
                for word in distinct_words
            ],
            np.int64,
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[encoded.indices.to_numpy()])[text_offsets]
            )
            + n_special
        )


def count_tokens(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its `text`, without a shuffle.

    Each input row yields one output row, including duplicates and null ids. Both counts are 0 for a null or empty
    text. No special tokens are added, and long texts are not truncated. Ties between equal pairs in a word are
    merged leftmost first. Other columns are ignored.
    """
    n_bytes = octet_length(sanitized_text()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        map_text_batches(tokenizer.count, "long").alias("n_tokens"),
    )
