"""Score toxicity with a classifier trained by positive-unlabelled (PU) learning.

Moderators confirm toxic documents but rarely label clean ones. Unlabelled text is a mixture of both, so the loss
on clean text is estimated as the unlabelled loss minus the contribution of the toxic fraction. Keeping that
estimate non-negative prevents overfitting (Kiryo et al., NeurIPS 2017).

Candidate terms are extracted from the confirmed documents, and corpus-wide counts select the enriched ones. Each
document is then materialized as sparse counts of those terms. Each training step aggregates the risk and its
gradient over that table per partition, so only parameter-sized vectors are collected to the driver.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, when, xxhash64

from wattledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_ids,
    run_bounds,
    struct_array,
)
from wattledger.llm.floods import Floods
from wattledger.llm.sampling import sample_texts
from wattledger.llm.texts import (
    TokenizedTexts,
    map_text_batches,
    split_words,
    split_text_batches,
    sanitized_text,
)
from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize, materialize_observed, scratch_scope

# Each word yields itself and its prefixes of these lengths as terms, so that inflected forms share terms.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Added to a document's word count, so that a single match in a short text does not produce a high density.
LENGTH_SMOOTHING = 100
MIN_TOXIC_DOCUMENTS = 3
MIN_ENRICHMENT_Z = 3.5
# Underestimating the prior trains the model to treat some toxic texts as clean, whereas the non-negative risk
# tolerates a slight overestimate. The odds estimated from the labels are therefore multiplied by this factor.
PRIOR_MARGIN = 1.1
EXAMPLES_PER_TASK = 100_000
# Normalized contributions are rounded to multiples of this before summing. The sums are then exact, so the
# model is deterministic across partitionings and task retries.
_ROUNDING_STEP = 2.0**-46


class _TermCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format, sorted by row."""

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


def _count_terms(words: TokenizedTexts, terms: pa.Array | None = None) -> _TermCounts:
    """Count the given terms, or all terms if `terms` is None. Whole-word terms have a trailing space."""
    normalized = pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    whole_words = pc.binary_join_element_wise(normalized, "", " ")
    candidates = pa.concat_arrays(
        [
            whole_words,
            *(pc.utf8_slice_codeunits(normalized, 0, n) for n in STEM_LENGTHS),
        ]
    )
    if terms is None:
        terms = pc.unique(candidates)
    term_ids = (
        pc.index_in(candidates, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )
    term_ids = np.where(
        np.array([1, *STEM_LENGTHS])[:, None] <= pc.utf8_length(normalized).to_numpy(),
        term_ids,
        -1,
    )

    has_match = (term_ids >= 0).any(axis=0)[words.codes]
    matched_ids = term_ids[:, words.codes[has_match]]
    pairs = np.sort(
        (run_ids(words.lengths)[has_match] << 32 | matched_ids)[matched_ids >= 0]
    )
    bounds = run_bounds(pairs)
    return _TermCounts(
        terms,
        pairs[bounds[:-1]] >> 32,
        pairs[bounds[:-1]] & 0xFFFFFFFF,
        np.diff(bounds),
        words.lengths,
    )


def _build_features(counts: _TermCounts) -> np.ndarray:
    """Return two log-scaled features per (document, term) pair: count and density."""
    density = (
        counts.count
        * LENGTH_SMOOTHING
        / (counts.n_words[counts.row] + LENGTH_SMOOTHING)
    )
    return np.log1p([counts.count, 2 * density])


def _compute_margins(
    counts: _TermCounts, features: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return bias + np.bincount(
        counts.row,
        (features * weights[:, counts.term]).sum(axis=0),
        len(counts.n_words),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over term features. Weights are non-negative, so no term can lower the score."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def _score(self, texts: pa.Array) -> pa.Array:
        counts = _count_terms(split_words(texts), self.terms)
        return pa.array(
            _sigmoid(
                _compute_margins(
                    counts, _build_features(counts), self.weights, self.bias
                )
            )
        )

    def score(self) -> Column:
        """Return the toxicity score (0 to 1) of each row's full `text`. Null and empty texts get the lowest score."""
        return map_text_batches(self._score, "double")


def _round_to_step(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _ROUNDING_STEP) * _ROUNDING_STEP


def _sum_partition_vectors(
    rows: DataFrame,
    size: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator],
) -> np.ndarray:
    """Sum the length-`size` vectors from `partition_fn` over all partitions. Each task emits a sparse partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partition_fn(batches), np.zeros(size))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    sums = (
        rows.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in sums.columns), size).astype(
        float
    )


def _limit_by_bytes(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Keep texts in hash order up to a total of `max_bytes`. `texts` must be small, materialized and deduplicated."""
    text_hash = xxhash64("text").alias("key")
    size = octet_length("text").alias("size")
    sizes = (
        texts.select(text_hash, size)
        .filter(col("size") <= max_bytes)
        .toArrow()
        .sort_by("key")
    )
    overflow_hashes = sizes["key"].filter(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_bytes
    )
    return texts.filter(
        (size <= max_bytes)
        & (
            text_hash < overflow_hashes[0].as_py()
            if len(overflow_hashes)
            else lit(True)
        )
    )


def _get_candidate_terms(toxic_docs: DataFrame) -> pa.Array:
    """Return the sorted terms that occur in at least `MIN_TOXIC_DOCUMENTS` confirmed toxic documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in (
            _count_terms(split_words(batch["text"]))
            for batch in split_text_batches(batches)
        ):
            yield pa.record_batch(
                {
                    "term": counts.terms,
                    "n": np.bincount(counts.term, minlength=len(counts.terms)),
                }
            )

    doc_freqs = (
        toxic_docs.mapInArrow(count_doc_freqs, "term string, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    frequent_terms = doc_freqs.filter(col("n") >= MIN_TOXIC_DOCUMENTS).select("term")
    return frequent_terms.toArrow().sort_by("term")["term"].combine_chunks()


def _weighted_document_frequencies(
    docs: DataFrame, duplicate_clusters: Floods, terms: pa.Array
) -> tuple[np.ndarray, float]:
    """Return the weighted document frequency of each term and the total weight of all documents."""
    n_rows = max(docs.count(), 1)

    def sum_doc_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words in (
            split_words(batch["text"]) for batch in split_text_batches(batches)
        ):
            counts = _count_terms(words, terms)
            doc_weights = _round_to_step(duplicate_clusters.weigh(words) / n_rows)
            yield np.append(
                np.bincount(counts.term, doc_weights[counts.row], len(terms)),
                doc_weights.sum(),
            )

    totals = np.round(
        n_rows
        * _sum_partition_vectors(
            docs.select(sanitized_text()), len(terms) + 1, sum_doc_weights
        ),
        3,
    )
    return totals[:-1], totals[-1]


def _select_enriched_terms(
    toxic_docs: DataFrame, docs: DataFrame, duplicate_clusters: Floods
) -> pa.Array:
    """Return the terms that are significantly more frequent in the confirmed toxic documents than in the corpus."""
    if not len(terms := _get_candidate_terms(toxic_docs)):
        return terms
    toxic_freqs, n_toxic = _weighted_document_frequencies(
        toxic_docs, Floods.find(toxic_docs), terms
    )
    corpus_freqs, n_docs = _weighted_document_frequencies(
        docs, duplicate_clusters, terms
    )
    toxic_fraction = n_toxic / (n_toxic + n_docs)
    expected = (toxic_freqs + corpus_freqs) * toxic_fraction
    min_freqs = np.maximum(
        expected + MIN_ENRICHMENT_Z * np.sqrt(expected * (1 - toxic_fraction)),
        MIN_TOXIC_DOCUMENTS,
    )
    return terms.filter(toxic_freqs >= min_freqs)


class Examples(NamedTuple):
    """Materialized term counts per document, with the total weights of all, labelled and toxic documents."""

    rows: DataFrame
    everyone: float
    labelled: float
    toxic: float

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        label_lookup: Lookup,
        terms: pa.Array,
        duplicate_clusters: Floods,
    ) -> "Examples":
        """Featurize all rows (`doc_id`, `text`). `label_lookup` maps each labelled `doc_id` to its `toxic` flag."""

        def featurize(texts: pa.Array) -> pa.Array:
            counts = _count_terms(words := split_words(texts), terms)
            offsets = lengths_to_offsets(np.bincount(counts.row, minlength=len(texts)))
            list_fields = {
                name: list_array(getattr(counts, name), offsets)
                for name in ("term", "count")
            }
            return struct_array(
                weight=duplicate_clusters.weigh(words),
                n_words=counts.n_words,
                **list_fields,
            )

        features = map_text_batches(
            featurize,
            "weight double, n_words long, term array<long>, count array<long>",
        )
        rows = docs.select("doc_id", features.alias("example")).withColumn(
            "part", hash_salt("example")
        )
        with_labels = label_lookup.join_by_part(
            materialize(rows), ["doc_id"], "part", "left"
        )
        with_labels = with_labels.repartition(
            1 + docs.count() // EXAMPLES_PER_TASK
        ).select("example.*", "toxic")
        weight = col("weight").cast("decimal(22, 18)")
        filters = {
            "everyone": lit(True),
            "labelled": isnotnull("toxic"),
            "toxic": col("toxic"),
        }
        materialized, totals = materialize_observed(
            with_labels,
            **{name: F.sum(when(filters[name], weight)) for name in filters},
        )
        return cls(
            materialized.fillna(False, "toxic"),
            *(float(totals[name] or 0) for name in filters),
        )

    def risks(self, prior: float, parameters: np.ndarray) -> np.ndarray:
        """Return two rows, the toxic risk and the estimated clean risk, each holding its value and then its gradient.

        `parameters` holds the term count weights, the term density weights and the bias. False negatives incur the
        logistic loss. False positives incur the sigmoid loss (the score itself), which is bounded, so an error in
        the prior shifts the clean risk estimate by at most the size of that error.
        """
        per_toxic = prior / self.toxic
        per_text = 1 / self.everyone
        partition_fn = partial(
            map,
            partial(
                _compute_partial_risks,
                parameters=parameters,
                per_toxic=per_toxic,
                per_text=per_text,
            ),
        )
        return _sum_partition_vectors(
            self.rows, 2 * (1 + len(parameters)), partition_fn
        ).reshape(2, -1)


def _compute_partial_risks(
    examples: pa.RecordBatch, parameters: np.ndarray, per_toxic: float, per_text: float
) -> np.ndarray:
    """Compute one batch's contribution to `Examples.risks`."""
    term_ids, term_freqs = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("term", "count")
    )
    row_ids = run_ids(pc.list_value_length(examples["term"]).to_numpy())
    counts = _TermCounts(
        None, row_ids, term_ids, term_freqs, examples["n_words"].to_numpy()
    )
    weights = parameters[:-1].reshape(2, -1)
    features = _build_features(counts)
    doc_weights = examples["weight"].to_numpy()
    scores = _sigmoid(
        margins := _compute_margins(counts, features, weights, parameters[-1])
    )
    toxic_weights = (
        doc_weights * per_toxic * examples["toxic"].to_numpy(zero_copy_only=False)
    )
    clean_weights = doc_weights * per_text - toxic_weights
    sums = []
    losses = toxic_weights * np.logaddexp(0, -margins), clean_weights * scores
    for loss, margin_grad in zip(
        losses, (toxic_weights * (scores - 1), clean_weights * scores * (1 - scores))
    ):
        term_grads = (
            np.bincount(
                term_ids,
                _round_to_step(margin_grad[row_ids] * values),
                weights.shape[1],
            )
            for values in features
        )
        sums += [
            _round_to_step(loss).sum(),
            *term_grads,
            _round_to_step(margin_grad).sum(),
        ]
    return np.hstack(sums)


def _minimize_risk(
    risk_fn: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    sparsity: float,
    steps: int,
) -> np.ndarray:
    """Minimize the non-negative risk estimate with projected Adam. The betas are low because gradients are exact."""
    parameters, (first_moment, second_moment) = start.copy(), np.zeros((2, len(start)))
    for step in range(1, steps + 1):
        toxic_risk, clean_risk = risk_fn(parameters)
        # A negative clean risk can only come from overfitting, so switch to gradient ascent on it.
        gradient = (
            toxic_risk[1:] + clean_risk[1:] if clean_risk[0] >= 0 else -clean_risk[1:]
        )
        gradient[:-1] += sparsity
        first_moment = first_moment + (gradient - first_moment) / 2
        second_moment = second_moment + (gradient**2 - second_moment) / 5
        learning_rate = 0.5 * (1 - step / (steps + 1))
        parameters -= (
            learning_rate
            * (first_moment / (1 - 0.5**step))
            / (np.sqrt(second_moment / (1 - 0.8**step)) + 1e-3)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_toxic: int = 3_000,
    max_toxic_bytes: int = 64 << 20,
    sparsity: float = 1e-5,
    steps: int = 30,
) -> ToxicityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`), where 1 means confirmed toxic.

    No document is assumed to be clean. `prior` is the toxic fraction of the corpus. It defaults to slightly above
    the toxic fraction of the labelled documents, so pass it explicitly if all labels are positive. Null labels are
    ignored, and a document with conflicting labels is treated as toxic.

    Every row is used as an unlabelled example, and confirmed rows also as positive examples. Large clusters of
    duplicates or near-duplicates are down-weighted (see `Floods`), so they neither skew the prior nor make their
    harmless words look toxic. Only candidate term extraction uses a sample: at most `max_toxic` confirmed documents,
    totalling at most `max_toxic_bytes`. All enriched candidates become features, pruned only by the L1 penalty
    `sparsity`. Each of the `steps` makes one pass over the materialized counts. If there are no confirmed documents,
    every text scores 0.
    """
    with scratch_scope(docs.sparkSession):
        label_lookup = Lookup.stored(
            labels.groupBy("doc_id")
            .agg(F.max(col("toxic") == 1).alias("toxic"))
            .dropna()
        )
        toxic_docs = materialize(
            sample_texts(docs, max_toxic, among=label_lookup.table.filter("toxic"))
        )
        if toxic_docs.isEmpty():
            return ToxicityModel(pa.array([], pa.string()), np.zeros((2, 0)), -np.inf)
        duplicate_clusters = Floods.find(docs)
        terms = _select_enriched_terms(
            _limit_by_bytes(toxic_docs, max_toxic_bytes), docs, duplicate_clusters
        )
        examples = Examples.of(docs, label_lookup, terms, duplicate_clusters)
        odds = (
            PRIOR_MARGIN
            * (examples.toxic + 0.5)
            / (examples.labelled - examples.toxic + 0.5)
        )
        prior = odds / (1 + odds) if prior is None else prior
        initial_parameters = np.append(
            np.zeros(2 * len(terms)), np.log(prior / (1 - prior))
        )
        parameters = _minimize_risk(
            partial(examples.risks, prior), initial_parameters, sparsity, steps
        )
    weights = parameters[:-1].reshape(2, -1)
    has_weight = weights.any(axis=0)
    return ToxicityModel(
        terms.filter(has_weight), weights[:, has_weight], float(parameters[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`), without a shuffle.

    The score depends on the full text and on no other column. Null and empty texts get the lowest score.
    There is one output row per input row, including duplicates and rows with a null id.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.filter(model.score() < threshold)
