"""Turn raw documents into tokenized training data: `python corpus_pipeline.py DATA_DIR OUTPUT`.

DATA_DIR contains `documents.parquet` and `labels.parquet`. Each stage reads the full output of the previous stage
and is materialized before the next one starts. Every stage except the last preserves its input schema.

In every stage, texts are processed without truncation, extra columns pass through regardless of their names, a null
`lang` or `source` is treated as a regular value, and empty input produces empty output. The three middle stages
filter by `doc_id`: they drop rows with a null ID and keep at most one row per ID.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from wattledger.llm.byte_bpe import ByteVocabulary, encode
from wattledger.llm.merging import vocabulary_path
from wattledger.llm.quality import classify_quality
from wattledger.llm.queries import BYTE_RANKS, read_corpus_table, tempered_mixture
from wattledger.llm.selection import (
    estimate_bucket_count,
    filter_kept_documents,
    write_bucketed_by_id,
)
from wattledger.llm.text_dedup import find_near_duplicate_texts
from wattledger.llm.toxicity import drop_toxic, fit_toxicity
from wattledger.scratch import materialize, create_scratch_folder, scratch_scope
from wattledger.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxic documents and drop scores >= 0.5. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty or above the perplexity threshold for their language."""
    return filter_kept_documents(
        docs, classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping the smallest ID per cluster and all empty texts."""
    return filter_kept_documents(docs, find_near_duplicate_texts(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic mix. Null and empty texts have zero weight."""
    return filter_kept_documents(docs, tempered_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and byte offsets as little-endian 32-bit integers, plus the decoded text's SHA-256.

    Null and empty texts produce no tokens.
    """
    encoded_df = encode(
        docs, ByteVocabulary.read(vocabulary_path(BYTE_RANKS)), packed=True
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to the shared directory.

    The first output is bucketed by `doc_id`, so later joins shuffle only the filter decisions and not the texts.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    n_buckets = estimate_bucket_count(docs)
    for stage in filter_stages:
        output_path = f"{create_scratch_folder(spark)}/documents"
        with scratch_scope(spark):
            docs = write_bucketed_by_id(
                stage(spark, docs, sf_dir), output_path, n_buckets
            )
    return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
