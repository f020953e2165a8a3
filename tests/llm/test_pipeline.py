"""Tests for each stage of the corpus pipeline, using a synthetic corpus with known defects."""

import hashlib
import random
import re
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    labels,
    random_text,
    replace_random_words,
)
from wattledger.llm import mixing
from wattledger.llm.selection import filter_kept_documents, write_bucketed_by_id
from wattledger.scratch import materialize

CLEAN = range(400)
TOXIC = range(400, 480)
JUNK = range(480, 560)
COPIES = range(560, 600)
EMPTY, LONG = [600, 601], 602


def write_corpus(
    spark, corpus_dir, doc_rows: list[tuple], label_rows: list[tuple]
) -> str:
    documents(spark, doc_rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict:
    """Return each stage's output DataFrame keyed by stage name, plus the input DataFrame."""
    rng = random.Random(0)
    texts = {n: random_text(rng, 150) for n in CLEAN}
    texts |= {
        n: replace_random_words(
            rng, random_text(rng, 150), rng.choices(TOXIC_WORDS, k=5)
        )
        for n in TOXIC
    }
    texts |= {n: "!! ".join(["BUY", "NOW"] * (5 + n % 3)) for n in JUNK}
    texts |= {
        n: replace_random_words(rng, texts[n % 4], ["the"] * (n % 3 > 0))
        for n in COPIES
    }
    texts |= {EMPTY[0]: None, EMPTY[1]: "", LONG: random_text(rng, 20_000)}
    sources = ["web"] * 8 + ["books", None]
    rows = [
        (n, text, ("en", "en", None)[n % 3], rng.choice(sources))
        for n, text in texts.items()
    ]
    label_rows = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 560, 2)]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[9], (None, random_text(rng, 150))],
        label_rows,
    )

    outputs = {
        "input": (docs_df := spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = materialize(stage(spark, docs_df, corpus_dir))
    return outputs


def ids(docs_df) -> list[int | None]:
    return [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]


def test_each_filter_removes_only_its_target_documents(after):
    assert ids(after["toxicity"]) == [
        None,
        *sorted([9, *CLEAN]),
        *JUNK,
        *COPIES,
        *EMPTY,
        LONG,
    ]
    assert ids(after["quality"]) == [*CLEAN, *COPIES, LONG]
    assert ids(after["near_duplicates"]) == [*CLEAN, LONG]


def test_mixing_downsamples_largest_source(after):
    input_counts, mixed_counts = (
        dict(after[name].groupBy("source").count().collect())
        for name in ("near_duplicates", "mixing")
    )
    assert (
        mixed_counts["web"] / input_counts["web"]
        < 0.7 * mixed_counts["books"] / input_counts["books"]
    )


def test_schema_and_content_are_unchanged_until_tokenization(after):
    for name in ("toxicity", "quality", "near_duplicates", "mixing"):
        assert after[name].dtypes == after["input"].dtypes
    assert set(after["mixing"].collect()) < set(after["input"].collect())
    digests = [
        (n, hashlib.sha256(text.encode()).hexdigest())
        for n, text in to_sorted_tuples(after["mixing"], "doc_id", "text")
    ]
    assert to_sorted_tuples(after["byte_bpe"], "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4, 5]),
        ("quality", [3, 4, 5]),
        ("near_duplicates", [1, 2, 3, 5]),
        ("mixing", [1, 2, 3, 4, 5]),
        ("byte_bpe", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, monkeypatch, name, kept
):
    monkeypatch.setattr(mixing, "uniform_draw", lambda *_: lit(0))
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "twice"),
        (5, "on and " * 100_000),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [], [(None, None, None), (3, None, None)]
    )
    assert (
        ids(
            dict(corpus_pipeline.STAGES)[name](
                spark, documents(spark, rows), corpus_dir
            )
        )
        == kept
    )


def test_filters_documents_when_decisions_are_too_large_to_broadcast(
    spark, as_if_large
):
    docs_df = documents(
        spark,
        [(None, "a"), (1, "b"), (1, "b"), (2, "c"), (2, "bad"), (3, "d"), (4, "bad")],
    )
    filtered_df = filter_kept_documents(
        docs_df, docs_df.select("doc_id", (col("text") != "bad").alias("kept"))
    )
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == [(1, "b"), (3, "d")]


def test_filtering_bucketed_table_does_not_shuffle_text(
    spark, tmp_path, as_if_large, capsys
):
    input_df = documents(
        spark, [(None, "no id"), *((n, f"text {n}") for n in range(200))]
    )
    bucketed_df = write_bucketed_by_id(input_df, f"{tmp_path}/all", buckets=5)
    filtered_df = filter_kept_documents(
        bucketed_df,
        bucketed_df.select("doc_id", (col("doc_id") % 3 == 0).alias("kept")),
    )
    filtered_df.repartition(5, "doc_id").explain("formatted")
    plan_nodes = re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]
    assert not any(
        "text#" in node for node in plan_nodes if node.startswith(("Exchange", "Sort"))
    )
    assert not any(node.startswith("BroadcastExchange") for node in plan_nodes)

    output_df = write_bucketed_by_id(filtered_df, f"{tmp_path}/kept", buckets=5)
    assert (
        output_df.dtypes == input_df.dtypes
        and len(list(tmp_path.glob("kept/*.parquet"))) == 5
    )
    assert (
        ids(output_df)
        == ids(spark.read.parquet(f"{tmp_path}/kept"))
        == list(range(0, 200, 3))
    )
    assert not spark.catalog.listTables(pattern="documents_*")


def test_end_to_end_run_matches_stage_by_stage_output(spark, after):
    corpus_dir = after["input"].inputFiles()[0].partition("/documents.parquet")[0]
    columns = ["doc_id", "n_tokens", "decoded_sha256"]
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), *columns
    ) == to_sorted_tuples(after["byte_bpe"], *columns)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns


def test_quality_stage_leaves_no_ngram_shuffle_files_on_disk(spark, tmp_path):
    def get_shuffle_file_sizes() -> dict[Path, int]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def write_and_measure(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        shuffle_bytes.append(
            sum(
                size
                for file, size in get_shuffle_file_sizes().items()
                if file not in existing_files
            )
        )

    rng = random.Random(1)
    rows = [(n, random_text(rng, 2_000), "en", "web") for n in range(50)]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(n, 1, 0) for n in range(50)])
    original_write = DataFrameWriter.parquet
    existing_files = get_shuffle_file_sizes()
    shuffle_bytes = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_measure)
        filtered_df = corpus_pipeline.remove_poor(
            spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
        )
    assert ids(filtered_df) == list(range(50))
    assert max(shuffle_bytes) < sum(len(text) for _, text, *_ in rows) / 10
