"""Assign topics to unlabelled documents, so that a corpus can be mixed by topic."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from wattledger.llm.arrays import (
    binary_array,
    list_array,
    run_ids,
    string_buffers,
    run_bounds,
    struct_array,
)
from wattledger.llm.sampling import sample_up_to
from wattledger.llm.texts import TokenizedTexts, map_text_batches, split_words
from wattledger.llm.vectors import row_norms, spherical_kmeans, l2_normalize
from wattledger.operators.lookups import broadcast_or_salted_join
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize

NUM_FEATURES = 256
# Shorter words are mostly stop words, which carry no topic signal.
MIN_WORD_BYTES = 5
# Fixed-point scale factors. Vectors are stored as integers so that their sums do not depend on row order.
PROFILE_UNIT, POINT_UNIT = 1 << 24, 1 << 14
# K-means stops once an iteration's relative improvement in total similarity falls below MIN_GAIN.
MIN_GAIN, MAX_STEPS = 1e-3, 12


def _hashed_term_frequencies(words: TokenizedTexts) -> np.ndarray:
    """Return the relative term frequencies of each text, using feature hashing."""
    feature_idx = (words.distinct_hashes() % np.uint64(NUM_FEATURES)).astype(np.int64)[
        words.codes
    ]
    is_long_word = (pc.binary_length(words.distinct).to_numpy() >= MIN_WORD_BYTES)[
        words.codes
    ]
    counts = np.bincount(
        run_ids(words.lengths) * NUM_FEATURES + feature_idx,
        is_long_word,
        len(words.lengths) * NUM_FEATURES,
    ).reshape(-1, NUM_FEATURES)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _packed(vectors: np.ndarray, dtype: type) -> pa.Array:
    values = np.rint(vectors).astype(dtype)
    return binary_array(
        values, np.arange(len(values) + 1) * NUM_FEATURES * values.itemsize
    )


def _unpacked(vectors: pa.Array, dtype: type) -> np.ndarray:
    return string_buffers(vectors)[0].view(dtype).reshape(-1, NUM_FEATURES)


def _mean_vectors_by_group(
    df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], tuple[pa.Array, np.ndarray]],
    key_type: str,
) -> DataFrame:
    """Return the row count `n` and `mean` vector per `group`. `extract_fn` returns a batch's group keys and vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_keys, vectors in map(extract_fn, filter(len, batches)):
            encoded = group_keys.dictionary_encode()
            order = np.argsort(encoded.indices.to_numpy())
            bounds = run_bounds(encoded.indices.to_numpy()[order])
            sums = np.add.reduceat(vectors[order], bounds[:-1], dtype=np.int64)
            sums = list_array(sums.ravel(), np.arange(len(bounds)) * NUM_FEATURES)
            yield pa.record_batch(
                {"group": encoded.dictionary, "n": np.diff(bounds), "sums": sums}
            )

    partial_sums = df.mapInArrow(
        compute_partial_sums, f"group {key_type}, n long, sums array<long>"
    )
    by_feature = partial_sums.select(
        "group", "n", posexplode("sums").alias("slot", "sum")
    ).groupBy("group", "slot")
    feature_means = by_feature.agg(
        F.sum("n").alias("n"), (F.sum("sum") / F.sum("n")).alias("mean")
    )
    return feature_means.groupBy("group", "n").agg(
        sort_array(collect_list(struct("slot", "mean")))["mean"].alias("mean")
    )


def _build_centred_vectors(docs: DataFrame) -> DataFrame:
    """Compute each row's `n_tokens` and `point`: its term frequencies, mean-centred by language and L2-normalized."""

    def featurize(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        return struct_array(
            profile=_packed(PROFILE_UNIT * _hashed_term_frequencies(words), np.int32),
            n_tokens=words.lengths,
        )

    def extract_language_vectors(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        return batch["group"], _unpacked(batch["profile"], np.int32)

    def centre_and_normalize(tf_vectors: pa.Array, means: pa.Array) -> pa.Array:
        centred = _unpacked(tf_vectors, np.int32) - pc.list_flatten(
            means
        ).to_numpy().reshape(-1, NUM_FEATURES)
        return _packed(POINT_UNIT * l2_normalize(centred), np.int16)

    features = map_text_batches(featurize, "profile binary, n_tokens long")
    row_hash = xxhash64("doc_id", "text")
    featurized = docs.select(
        "doc_id", "source", "lang", row_hash.alias("key"), features.alias("about")
    )
    salted = materialize(
        featurized.select("doc_id", "source", "lang", "key", "about.*")
    ).withColumns(
        {
            "group": coalesce(col("lang").cast("string"), lit("")),
            "part": hash_salt("key"),
        }
    )
    means = materialize(
        _mean_vectors_by_group(
            salted.select("group", "profile"), extract_language_vectors, "string"
        )
    )
    point = arrow_udf(centre_and_normalize, "binary")("profile", "mean").alias("point")
    with_mean = broadcast_or_salted_join(salted, means, ["group"], "part")
    return materialize(
        with_mean.select("doc_id", "source", "lang", "key", "n_tokens", point)
    )


def _nearest_centroid(centres: np.ndarray, points: pa.Array) -> pa.Array:
    return pa.array(
        (_unpacked(points, np.int16) @ centres.T).argmax(axis=1), pa.int32()
    )


def _assign_topics(
    centres: np.ndarray, batch: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    return _nearest_centroid(centres, batch["point"]), _unpacked(
        batch["point"], np.int16
    )


def _fit_centroids(
    points: DataFrame, n_topics: int, max_sample: int, seed: int
) -> np.ndarray:
    """Run spherical k-means on all points, initialized with centroids fitted on a sample."""
    sample = (
        sample_up_to(points, "doc_id", max_sample)
        .select("key", "point")
        .toArrow()
        .sort_by("key")
    )
    centres = np.zeros((1, NUM_FEATURES))
    similarity = 0
    if len(sample):
        sample_vectors = l2_normalize(
            _unpacked(sample["point"].combine_chunks(), np.int16).astype(float)
        )
        centres = spherical_kmeans(
            sample_vectors, n_topics, np.random.default_rng(seed)
        )
    for _ in range(MAX_STEPS):
        topics = sorted(
            _mean_vectors_by_group(
                points.select("point"), partial(_assign_topics, centres), "int"
            ).collect()
        )
        sums = np.array(
            [np.multiply(topic.n, topic.mean) for topic in topics]
            or [np.zeros(NUM_FEATURES)]
        )
        centres = l2_normalize(sums)
        prev_similarity = similarity
        similarity = row_norms(sums).sum()
        if similarity <= prev_similarity * (1 + MIN_GAIN):
            break
    return centres


def assign_document_topics(
    docs: DataFrame, n_topics: int = 8, max_sample: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `topic` and `n_tokens` (word count) for each row, based on its full `text`.

    Topics are k-means clusters of term frequencies. The per-language mean is subtracted first; otherwise documents
    would just cluster by language. Means and clusters are computed over all rows. A uniform sample of at most
    `max_sample` rows is used only to initialize the centroids.

    A null `lang` is grouped with the empty string when computing means. Null `lang` and `source` values are returned
    unchanged. Null and empty texts have 0 tokens and get the topic least similar to their language's mean. Ties go
    to the lower topic id. There is one output row per input row: duplicate rows all contribute to the fit and get
    the same topic, and the same applies to rows with a null id. Empty input returns no rows, and other columns are
    ignored.
    """
    points = _build_centred_vectors(docs)
    centres = _fit_centroids(points, n_topics, max_sample, seed)
    topic = arrow_udf(lambda column: _nearest_centroid(centres, column), "int")("point")
    return points.select("doc_id", "source", "lang", topic.alias("topic"), "n_tokens")
