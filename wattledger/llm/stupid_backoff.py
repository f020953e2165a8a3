"""Score each document against leave-one-out n-gram counts, using stupid backoff (Brants et al., EMNLP 2007)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.arrays import run_ids, positions_in_run, run_bounds
from wattledger.llm.ngram_join import NgramJoin
from wattledger.llm.texts import count_words, split_words, sanitized_text

# Key of the empty n-gram. It is emitted once per word, so its count is the corpus size.
EMPTY_GRAM = 0


def _count_within_row(entries: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return, for each position, how often its entry occurs in the same row."""
    sort_keys = np.sort(entries.astype(np.int64) << 32 | np.arange(len(entries)))
    positions = sort_keys & 0xFFFFFFFF
    run_lengths = np.diff(run_bounds(sort_keys >> 32, row_ids[positions]))
    counts = np.empty(len(entries), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def backoff_scores(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, key_bits: int = 56
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_score`, `mean_log_score` and `seen_share` for the `text` of every row.

    Words are split on ASCII whitespace, with A-Z lowercased. Counts cover the whole corpus except the row being
    scored, which would otherwise inflate its own score. A word scores count(n-gram) / count(context) for
    the longest n-gram ending in it that occurs elsewhere, times `backoff` for each longer one that does not.
    A word that occurs nowhere else backs off once more, to 1 / (words in other rows + 1).

    `log_score` is a sum of natural logarithms. `seen_share` is the fraction of words that needed no backoff: near 1
    for duplicates and boilerplate. N-grams are identified by hashes of `key_bits` bits, at most 62.

    Each input row yields one output row, even with a null id, and duplicate rows count toward each other's scores.
    A text without words has a `log_score` of 0 and null means. Long texts are not truncated. Other columns are ignored.
    """

    def extract_ngram_keys(block: pa.Table) -> np.ndarray:
        words = split_words(pc.ascii_lower(block["text"].combine_chunks()))
        ngram_keys = np.full((order + 1, len(words.codes)), EMPTY_GRAM)
        for n, hashes in enumerate(words.ngram_hashes(order), start=1):
            ngram_keys[n] = hashes >> np.uint64(64 - key_bits)
        return ngram_keys

    def score_block(
        block: pa.Table, entries: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        lengths = count_words(block["text"].combine_chunks())
        row_ids = run_ids(lengths)
        max_order = np.minimum(positions_in_run(lengths) + 1, order)
        context_counts = counts[entries[0]] - lengths[row_ids]
        ratio = 1 / (context_counts + 1)
        matched_order = np.zeros(len(row_ids), np.int8)
        for n in range(1, order + 1):
            other_counts = counts[entries[n]] - _count_within_row(entries[n], row_ids)
            is_seen = (other_counts > 0) & (max_order >= n)
            np.divide(other_counts, context_counts, out=ratio, where=is_seen)
            matched_order[is_seen] = n
            context_counts = np.roll(other_counts, 1)
        score = np.bincount(
            row_ids,
            np.log(ratio) + (max_order - matched_order) * np.log(backoff),
            len(block),
        ).astype(float)
        n_seen = np.bincount(row_ids, matched_order == max_order, len(block))
        means = [
            pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
            for sums in (score, n_seen)
        ]
        column_names = [
            "doc_id",
            "n_words",
            "log_score",
            "mean_log_score",
            "seen_share",
        ]
        return pa.table([block["doc_id"], lengths, score, *means], column_names)

    texts_df = docs.select(docs["doc_id"].cast("long"), sanitized_text())
    schema = "doc_id long, n_words long, log_score double, mean_log_score double, seen_share double"
    return NgramJoin.sized_for(docs, extract_ngram_keys).with_own_counts(
        texts_df, score_block, schema
    )
