"""Queries that apply each operator to a full table, read from `<name>.parquet` in a data directory.

documents   doc_id, text, lang, source
labels      doc_id, quality and toxic (0 or 1), for a subset of the documents
embeddings  vec_id, embedding
pages       page_id, url
benchmark   text, sampled from the target domain that a model should perform well on
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    crc32,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    size,
    struct,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from wattledger.llm.byte_bpe import ByteVocabulary, encode
from wattledger.llm.importance import HashedNgrams, ImportanceModel, resample
from wattledger.llm.merging import vocabulary_path
from wattledger.llm.mixing import mix_to_targets, tempered_targets
from wattledger.llm.neighbours import NeighbourIndex
from wattledger.llm.quality import classify_quality
from wattledger.llm.quality_rules import BASE_RULES, apply_rules
from wattledger.llm.stupid_backoff import backoff_scores
from wattledger.llm.text_dedup import SimilarityConfig, find_near_duplicate_texts
from wattledger.llm.token_counts import WordTokenizer, count_tokens
from wattledger.llm.topics import assign_document_topics
from wattledger.llm.toxicity import fit_toxicity, score_toxicity
from wattledger.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_url_rules
from wattledger.llm.vector_dedup import find_near_duplicate_vectors
from wattledger.llm.whitening import Axes, Whitening, quantize
from wattledger.operators.lookups import broadcast_or_salted_join
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize
from wattledger.sources.tables import table_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Temperature sampling exponents typical of multilingual training. They downweight large sources and languages.
MIX_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.7}
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 hashes of its token ids and decoded bytes."""
    vocabulary = ByteVocabulary.read(vocabulary_path(BYTE_RANKS))
    return encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a trusted-text model and whether it passes its language's threshold."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their four-word shingles, and keep one per group."""
    return find_near_duplicate_texts(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all other embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context window."""
    tokenizer = WordTokenizer.read(vocabulary_path(WORD_TOKENIZER))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def tempered_mixture(docs: DataFrame) -> DataFrame:
    """Select documents by temperature sampling to rebalance sources, languages and topics."""
    docs_with_topics = materialize(assign_document_topics(docs))
    return mix_to_targets(
        docs_with_topics, tempered_targets(docs_with_topics, MIX_EXPONENTS)
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of inclusion in the training mixture and whether it was sampled."""
    return tempered_mixture(read_corpus_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of the rest of the corpus."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding 20% of the documents out of training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(
        docs, fit_toxicity(docs.filter(~is_held_out), labels.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and keep one per group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def get_labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `url` and `verdict` of each page whose URL path contains the id of a labelled document.

    Toxic and low-quality documents get the `BLOCK` verdict.
    """
    doc_id = regexp_extract("url", r"://[^?#]*/(\d+)", 1).try_cast("long")
    page_docs = pages.select(
        "url", doc_id.alias("doc_id"), hash_salt("page_id").alias("part")
    )
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    verdicts = labels.select(
        "doc_id", when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict")
    )
    return broadcast_or_salted_join(page_docs, verdicts, ["doc_id"], "part").select(
        "url", "verdict"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL using `URL_RULES`, falling back to rules mined from the labels."""
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    static_rules = (
        spark.range(1).select(inline(rules_array)).toDF("host", "path", "verdict")
    )
    return filter_urls(
        pages, static_rules, mine_url_rules(get_labelled_urls(pages, labels))
    ).drop("url")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10% of the documents by importance resampling towards the benchmark's word distribution."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    model = ImportanceModel.fit(docs, target, HashedNgrams(longest=1))
    return resample(docs, model, percent=10, min_words=20, seed=2024)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, whether it passes the prose rules, and any violations."""
    is_too_short, is_repetitive = (rule.is_broken() for rule in BASE_RULES)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_rules(read_corpus_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *count_cols,
        (is_too_short | is_repetitive).alias("base_failed"),
        "kept",
        "broken_rules",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per embedding for each of its first 32 whitened components, with fit diagnostics.

    `deviation` is the squared distance of the quantized vector from the mean, multiplied by the square of the
    vector count `n`. It is exact, or null if it overflows a long.
    """
    points = quantize(
        read_corpus_table(spark, data_dir, "embeddings"), steps=64, offset=1_000_000
    )
    whitening = Whitening.fit(points, components=32)

    def lookup_axes_stat(get_stat: Callable[[Axes], object], data_type: str) -> Column:
        stats_json = lit(
            json.dumps({dim: get_stat(axes) for dim, axes in whitening.axes.items()})
        )
        return from_json(stats_json, f"map<string, {data_type}>")[
            size("point").cast("string")
        ]

    n = lookup_axes_stat(lambda axes: axes.count, "long")
    sums = lookup_axes_stat(lambda axes: [*axes.sums], "array<decimal(38)>")
    scaled_diffs = zip_with(
        "point",
        sums,
        lambda x, total: (x.cast("decimal(19)") * n - total).try_cast("long"),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    explained_variance = lookup_axes_stat(
        lambda axes: axes.explained.tolist(), "array<double>"
    ).alias("explained")
    vectors = whitening.apply(points).select(
        "vec_id",
        n.alias("n"),
        deviation.alias("deviation"),
        "whitened",
        explained_variance,
    )
    return vectors.select(
        "*", posexplode(arrays_zip("whitened", "explained")).alias("place", "axis")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        "n",
        "deviation",
        "axis.*",
        lit(whitening.identity_error(points)).alias("identity_error"),
    )
