"""Tests for the corpus queries on the sample tables, checked against equivalent SQL, labels or reference libraries."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from wattledger.crosscheck import get_sql_path
from wattledger.llm import queries
from wattledger.llm.merging import vocabulary_path
from wattledger.sources.tables import table_path


@pytest.fixture
def result(spark, data_dir):
    """Return a function that runs a query and joins its output to an input table."""

    def run_and_join(query, table_name: str) -> pd.DataFrame:
        return (
            query(spark, data_dir)
            .toArrow()
            .to_pandas()
            .merge(pd.read_parquet(table_path(data_dir, table_name)))
        )

    return run_and_join


@pytest.mark.parametrize(
    "query",
    [
        queries.duplicate_documents,
        queries.document_scores,
        queries.duplicate_embeddings,
        queries.resampled_documents,
        queries.rule_verdicts,
    ],
)
def test_matches_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        connection.sql(get_sql_path(query).read_text()).to_arrow_table(),
    )


def test_digests_match_reference_token_ids_and_original_text(result):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in result(queries.encoded_documents, "documents").itertuples():
        token_ids = np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids, "<u4"
        )
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_token_counts_match_reference_tokenizer(result):
    pdf = result(queries.document_lengths, "documents")
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    expected_counts = np.array(
        list(map(len, tokenizer.encode_batch(list(pdf.text), add_special_tokens=False)))
    )
    assert (pdf.n_tokens == expected_counts).all() and (
        pdf.over_limit == (expected_counts > 2048)
    ).all()


def test_quality_predictions_match_labels(result):
    pdf = result(queries.document_quality, "labels")
    assert (pdf.kept == pdf.quality).mean() > 0.98


def test_toxicity_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, result, tmp_path
):
    pdf = result(queries.document_toxicity, "labels")
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    held_out = pdf[pdf.held_out]
    assert (held_out.predicted == held_out.toxic).mean() > 0.95 and held_out.predicted[
        held_out.toxic == 1
    ].mean() > 0.6

    pdf[["doc_id"]].assign(toxic=pdf.toxic ^ pdf.held_out.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(table_path(data_dir, "documents")).to_parquet(
        tmp_path / "documents.parquet"
    )
    scores_after_flip = dict(
        queries.document_toxicity(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert list(pdf.score) == [scores_after_flip[doc_id] for doc_id in pdf.doc_id]


def test_training_mixture_favours_low_resource_languages(result):
    probability = (
        result(queries.training_mixture, "documents").groupby("lang").probability.mean()
    )
    assert probability.idxmin() == "en" and probability.between(0.1, 1).all()


def test_nearest_neighbours_meet_recall_target(spark, data_dir):
    vectors = np.stack(
        pd.read_parquet(table_path(data_dir, "embeddings"))
        .sort_values("vec_id")
        .embedding
    )
    exact_neighbours = np.argsort(
        -vectors @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
    )[:, 1:6]
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert len(actual) == 5 * len(vectors[::50])
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in actual]) >= 0.9
    )


def test_page_verdicts_avoid_python_udfs_and_prune_html_column(spark, data_dir, capsys):
    verdicts_df = queries.page_verdicts(spark, data_dir)
    verdicts_df.explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "ExistingRDD", "html")
    )
    assert verdicts_df.dropna(subset="verdict").count() == len(
        pd.read_parquet(table_path(data_dir, "pages"))
    )
