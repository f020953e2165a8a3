"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), fitted and applied with joins.

With discounted counts u and a context's backoff weight g, p(w | h) = u(h w) + g(h) * p(w | h without its
first word). The model is stored as additive log weights: log g for each context, and for each n-gram
log(p / (g * p of its suffix)). A text's log-probability is then the sum over its n-grams, of all orders, that are
present in the table, so a single join replaces the usual chain of backoff lookups.

Every word and n-gram of the training text is stored in the model, keyed by hash. Unigrams back off to a base
distribution over all possible words, based on word shape, which is the only estimate for out-of-vocabulary words.

Fitting groups the n-grams of each order twice: by context for counting, from the highest order down, and by suffix
for interpolation, from the lowest up. A context or suffix has at most one n-gram per word, however often it occurs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, zeroifnull

from wattledger.llm.arrays import (
    lengths_to_offsets,
    positions_in_run,
    run_bounds,
    sort_hashes,
)
from wattledger.llm.sharded_weights import (
    ExplodedKeys,
    ShardedWeights,
    build_weight_chunks,
    build_weights_step,
)
from wattledger.llm.spelling import N_SHAPES, START, Spelt
from wattledger.llm.staging import KEY_BITS, CHUNK_SCHEMA, StagingArea, Step, opened
from wattledger.llm.texts import split_text_batches, sanitized_text
from wattledger.scratch import (
    materialize,
    materialize_observed,
    create_scratch_folder,
    scratch_scope,
    shuffles_freed,
)

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Assumed number of possible words that share the probability of one shape.
WORDS_PER_SHAPE = 10_000_000
# Additive smoothing for the number of distinct training words of each shape.
SHAPE_SMOOTHING = 0.01
# An n-gram's key is the XOR of its words' hashes, each rotated by this many bits for every word that follows it.
_HASH_ROTATION_BITS = 21
# Approximate number of n-grams that a task processes at a time during fitting.
GRAMS_PER_SHARD = 400_000
# Number of most frequent words that get a short code. This only saves space and does not affect the model.
SHORT_CODES = 1 << 19


class _Lexicon(NamedTuple):
    """A compressible word encoding: a word's code is its index in the `frequent` hashes, or otherwise its hash."""

    frequent: Broadcast

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "_Lexicon":
        top_words = (
            vocabulary.orderBy(desc("count"), "word")
            .limit(SHORT_CODES)
            .select("word")
            .toArrow()
        )
        return cls(
            vocabulary.sparkSession.sparkContext.broadcast(
                np.append(START, top_words["word"].to_numpy())
            )
        )

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        return pc.coalesce(
            pc.index_in(hashes, pa.array(self.frequent.value)).cast(pa.int64()), hashes
        ).to_numpy()

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Return the key of each n-gram, given as a column of word codes with the last word first."""
        frequent = self.frequent.value.view(np.uint64)
        keys = np.zeros(words.shape[1], np.uint64)
        for codes in words[::-1]:
            hashes = frequent.take(codes, mode="clip")
            unsigned = codes.view(np.uint64)
            np.copyto(hashes, unsigned, where=unsigned >= len(frequent))
            keys = (
                keys << _HASH_ROTATION_BITS | keys >> 64 - _HASH_ROTATION_BITS
            ) ^ hashes
        return (keys >> 64 - KEY_BITS).view(np.int64)


def _ngram_keys(tokens: Spelt, order: int) -> np.ndarray:
    """Return, in row n - 1, the key of the n-gram ending at each position. Texts are left-padded with `START`."""
    keys = np.empty((order, len(tokens.hashes)), np.uint64)
    text_starts = lengths_to_offsets(tokens.lengths)[:-1]
    keys[0] = tokens.hashes.view(np.uint64)
    for n in range(1, order):
        context = np.roll(keys[n - 1], 1)
        context[text_starts] = keys[n - 1, text_starts]
        keys[n] = (
            context << _HASH_ROTATION_BITS | context >> 64 - _HASH_ROTATION_BITS
        ) ^ keys[0]
    return (keys >> 64 - KEY_BITS).view(np.int64)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return the `shape` and `count` of each distinct `word`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (
            Spelt.of(batch["text"]) for batch in split_text_batches(batches)
        ):
            words, first, count = np.unique(
                tokens.hashes, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"word": words, "shape": tokens.shapes[first], "count": count}
            ).filter(words != START)

    partial_counts = texts.mapInArrow(count_words, "word long, shape long, count long")
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def _base_word_probabilities(vocabulary: DataFrame) -> np.ndarray:
    """Return the prior probability of a single word of each shape, ignoring word frequencies."""
    shape_counts = vocabulary.groupBy("shape").count().toArrow()
    smoothed_counts = (
        np.bincount(shape_counts["shape"], shape_counts["count"], N_SHAPES)
        + SHAPE_SMOOTHING
    )
    return smoothed_counts / smoothed_counts.sum() / WORDS_PER_SHAPE


def _estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return DEFAULT_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimated = [
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return estimated if min(estimated) > 0 else DEFAULT_DISCOUNTS


def _round_to_float32(values: np.ndarray) -> np.ndarray:
    """Round doubles to single precision, which is the precision of the model."""
    return np.float64(np.float32(values))


class _Figures(NamedTuple):
    """Statistics of one order: the `total` count, how many n-grams have counts of 1, 2 and 3+, and the `discounts`."""

    total: int
    kinds: Sequence[int]
    discounts: Sequence[float]

    @classmethod
    def of(cls, stats_dfs: Iterator[DataFrame]) -> "_Figures":
        shard_stats = (
            stats.ravel() for df in stats_dfs for stats in opened(df.toArrow())
        )
        n_ngrams, total, *histogram = sum(shard_stats, np.zeros(6, np.int64)).tolist()
        return cls(
            total,
            (histogram[0], histogram[1], n_ngrams - histogram[0] - histogram[1]),
            _estimate_discounts(histogram),
        )

    def held_back(self, bucket_sizes: Sequence) -> float | np.ndarray:
        """Return the total discount of a context, given how many of its n-grams have counts of 1, 2 and 3+."""
        return sum(
            discount * size for discount, size in zip(self.discounts, bucket_sizes)
        )


@dataclass(frozen=True)
class _NgramLevel:
    """Executor-side operations on n-grams of order `n`. Each n-gram is a matrix column that starts with word codes."""

    n: int
    # The shard layout of each order, from unigrams up.
    layouts: Sequence[Step]
    lexicon: _Lexicon

    def step(self, name: str, n: int | None = None) -> Step:
        """Return the named step for order `n`, which defaults to this level's order."""
        n = n or self.n
        return replace(self.layouts[n - 1], name=f"{name}-{n}")

    @property
    def figures(self) -> Step:
        """The step that collects each shard's number of n-grams, their total count, and how many have counts 1 to 4."""
        return Step.of(f"figures-{self.n}", 1)

    def _summed(self, counts: np.ndarray) -> np.ndarray:
        """Merge duplicate n-grams by summing their counts, which are in the last row."""
        keys, order = sort_hashes(self.lexicon.keys(counts[:-1]))
        run_starts = run_bounds(keys)[:-1]
        return np.vstack(
            [
                counts[:-1].take(order[run_starts], axis=1),
                np.add.reduceat(counts[-1, order], run_starts),
            ]
        )

    def _tallied(self, words: Sequence[np.ndarray]) -> pa.Table:
        """Count n-grams and shard them by context. Unigrams have no context, so they are sharded by word."""
        counts = self._summed(np.vstack([*words, np.ones_like(words[0])]))
        keys = self.lexicon.keys(counts[1:-1] if len(words) > 1 else counts[:1])
        return self.step("count", len(words)).pieces(keys, counts)

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the n-grams in batches of texts."""
        for tokens in (
            Spelt.of(batch["text"]) for batch in split_text_batches(batches)
        ):
            codes, positions = self.lexicon.codes(tokens.hashes), positions_in_run(
                tokens.lengths
            )
            ends = np.flatnonzero(positions)
            words = [
                codes[ends - np.minimum(lag, positions[ends])] for lag in range(self.n)
            ]
            yield from self._tallied(words).to_batches()

    def priors(
        self, shape_probs: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each vocabulary word's shape probability, which unigrams use in place of a suffix probability."""
        for batch in batches:
            words = self.lexicon.codes(batch["word"].to_numpy())[None]
            columns = [*words, shape_probs[batch["shape"].to_numpy()]]
            yield from self.step("interpolate").pieces(
                self.lexicon.keys(words), columns
            ).to_batches()

    def count(self, chunks: pa.Table) -> Iterator[pa.Table]:
        """Finalize the counts of a shard of contexts, and reshard the n-grams by suffix with their context totals."""
        # A frequent context has partial counts from every batch of text, so aggregate incrementally while reading.
        buffer, n_pending = [], 0
        for partial_counts in opened(chunks):
            buffer.append(partial_counts)
            if (
                n_pending := n_pending + partial_counts.shape[1]
            ) > 2 * GRAMS_PER_SHARD + buffer[0].shape[1]:
                buffer = [self._summed(np.hstack(buffer))]
                n_pending = 0
        ngrams = self._summed(np.hstack(buffer))
        del buffer
        stats = [
            ngrams.shape[1],
            ngrams[-1].sum(),
            *(np.count_nonzero(ngrams[-1] == k) for k in (1, 2, 3, 4)),
        ]
        yield self.figures.pieces(np.zeros(1, np.int64), np.array(stats)[:, None])
        if self.n == 1:
            # All unigrams share the empty context, whose totals are only available from the global statistics.
            placeholders = np.zeros((5, ngrams.shape[1]), np.int64)
            yield self.step("interpolate").pieces(
                self.lexicon.keys(ngrams[:1]), [*ngrams, *placeholders]
            )
            return
        contexts, order = sort_hashes(self.lexicon.keys(ngrams[1:-1]))
        ngrams, bounds = ngrams.take(order, axis=1), run_bounds(contexts)
        suffixes = ngrams[: self.n - 1]
        count = ngrams[-1]
        lengths = np.diff(bounds)
        # Lower orders use continuation counts: the number of distinct words seen before the n-gram.
        yield self._tallied(suffixes)
        bucket_sizes = (
            np.add.reduceat(np.minimum(count, 3) == k, bounds[:-1], dtype=np.int64)
            for k in (1, 2, 3)
        )
        total = np.repeat(np.add.reduceat(count, bounds[:-1]), lengths)
        is_first = positions_in_run(lengths) == 0
        columns = [
            *ngrams,
            total,
            *(np.repeat(sizes, lengths) for sizes in bucket_sizes),
            is_first.astype(np.int64),
        ]
        yield self.step("interpolate").pieces(self.lexicon.keys(suffixes), columns)

    def interpolate(
        self, stats: _Figures, weights_step: Step, chunks: pa.Table
    ) -> Iterator[pa.Table]:
        """Join a shard's n-grams to their suffixes to compute their probabilities, weights and backoff weights.

        An n-gram that is itself a suffix carries its weight to the next level, which writes it to the model.
        """
        # N-grams have more columns than their suffixes, which carry at most a probability and a weight.
        suffix_len = max(self.n - 1, 1)
        is_ngram = pc.greater(pc.list_value_length(chunks["columns"]), suffix_len + 2)
        ngrams, suffixes = (
            np.hstack(list(opened(chunks.filter(mask))))
            for mask in (is_ngram, pc.invert(is_ngram))
        )
        words, (count, total, *bucket_sizes, is_first) = (
            ngrams[: self.n],
            ngrams[self.n :],
        )
        suffix_keys = self.lexicon.keys(suffixes[:suffix_len])
        if self.n == 1:
            total = stats.total
            bucket_sizes = stats.kinds
            suffix_prob = suffixes[-1].view(np.float64)
        else:
            suffix_prob, suffix_weight = suffixes[-2:].astype(np.int32).view(np.float32)
        discounted_prob = _round_to_float32(
            (count - np.array(stats.discounts)[np.minimum(count, 3) - 1]) / total
        )
        backoff = _round_to_float32(stats.held_back(bucket_sizes) / total)
        backoff_prob = (
            backoff
            * suffix_prob[
                pc.index_in(
                    self.lexicon.keys(words[:suffix_len]), pa.array(suffix_keys)
                ).to_numpy()
            ]
        )
        keys = self.lexicon.keys(words)
        weight = np.log1p(discounted_prob / backoff_prob)
        entries = []
        if self.n < len(self.layouts):
            float_bits = (
                np.float32([discounted_prob + backoff_prob, weight])
                .view(np.int32)
                .astype(np.int64)
            )
            yield self.step("interpolate", self.n + 1).pieces(
                keys, [*words, *float_bits]
            )
        else:
            entries.append((keys, weight))
        if self.n > 1:
            is_first = np.flatnonzero(is_first)
            entries += [
                (suffix_keys, suffix_weight),
                (
                    self.lexicon.keys(words[1:].take(is_first, 1)),
                    np.log(backoff[is_first]),
                ),
            ]
            del ngrams, suffixes, words, count, total, bucket_sizes
            keys, weight = map(np.concatenate, zip(*entries))
            yield build_weight_chunks(weights_step, keys, _round_to_float32(weight))


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: its `weights` in shared storage, and the base log-probability of a word of each shape."""

    order: int
    weights: ShardedWeights
    floors: np.ndarray

    @classmethod
    def fit(cls, training_docs: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Fit a model on the full `text` of all rows. With empty input, all words are equally likely."""
        if order < 2:
            raise ValueError("A Kneser-Ney model needs an order of 2 or more.")
        spark = training_docs.sparkSession
        weights_path = f"{create_scratch_folder(spark)}/weights"
        with scratch_scope(spark), shuffles_freed(spark):
            staging = StagingArea(spark)
            with scratch_scope(spark):
                texts = materialize(training_docs.select(sanitized_text()))
                vocabulary, metrics = materialize_observed(
                    _build_vocabulary(texts), words=zeroifnull(F.sum("count"))
                )
                shape_probs = _base_word_probabilities(vocabulary)
                lexicon = _Lexicon.of(vocabulary)
                n_shards = 1 + metrics["words"] // GRAMS_PER_SHARD
                layouts = [
                    Step.of("words", math.ceil(n_shards / 4)),
                    *[Step.of("n-grams", n_shards)] * (order - 1),
                ]
                levels = [_NgramLevel(n, layouts, lexicon) for n in range(1, order + 1)]
                staging.add(
                    vocabulary.mapInArrow(
                        partial(levels[0].priors, shape_probs), CHUNK_SCHEMA
                    )
                )
                staging.add(texts.mapInArrow(levels[-1].tally, CHUNK_SCHEMA))

            for level in reversed(levels):
                staging.run(level.step("count"), level.count)
            level_stats = [_Figures.of(staging.take(level.figures)) for level in levels]
            n_ngrams = sum(sum(stats.kinds) for stats in level_stats)
            for level, stats in zip(levels, level_stats):
                staging.run(
                    level.step("interpolate"),
                    partial(level.interpolate, stats, build_weights_step(n_ngrams)),
                )
            lexicon.frequent.destroy()
            weights = ShardedWeights.store(staging, n_ngrams, weights_path)
        unigram_stats = level_stats[0]
        unigram_backoff = (
            unigram_stats.held_back(unigram_stats.kinds) / unigram_stats.total
            if n_ngrams
            else 1.0
        )
        return cls(order, weights, math.log(unigram_backoff) + np.log(shape_probs))

    def perplexity(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the `passthrough_cols`, `n_words` and the `perplexity` of the full `text` of every row.

        The end of a text is predicted like a word, so null and empty texts also have a perplexity.
        """
        order, base_log_probs = self.order, self.floors

        def explode_ngrams(texts: pa.Array) -> ExplodedKeys:
            tokens = Spelt.of(texts).without_stutter()
            text_starts = lengths_to_offsets(tokens.lengths)[:-1]
            log_probs = base_log_probs[tokens.shapes]
            log_probs[text_starts] = 0
            return ExplodedKeys(
                _ngram_keys(tokens, order),
                tokens.lengths,
                np.add.reduceat(log_probs, text_starts),
            )

        n_words = col("length") - 2
        perplexity = exp(-col("total") / (n_words + 1)).alias("perplexity")
        return self.weights.totals(docs, passthrough_cols, explode_ngrams).select(
            *passthrough_cols, n_words.alias("n_words"), perplexity
        )
