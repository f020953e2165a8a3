"""Helpers for building small test corpora. All words, toxic terms and addresses are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COMMON_WORDS = "the of and to in a is that it with".split()
RARE_WORDS = [
    a + b + c
    for a in "ka lo mi nu pe".split()
    for b in "bdfgklmnrstv"
    for c in "an el or us".split()
]
TOXIC_WORDS = ["zorkface", "zorkhead", "grubnik"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id block shard bucket group part key size count score kept weight row tokens verdict host _cell a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "É é İ ß 漢字 😀\x00",
    "no\xa0break\x1cspace",
    "x" * 40_000,
]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        rng.choice(rng.choice([COMMON_WORDS, RARE_WORDS])) for _ in range(n_words)
    )


def replace_random_words(
    rng: random.Random, text: str, new_words: Iterable[str]
) -> str:
    """Replace randomly chosen words in `text` with `new_words`."""
    words = text.split()
    for word in new_words:
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with extra columns that test for name collisions."""
    schema = pa.schema(columns)
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )
    return df.repartition(3).select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of `doc_id`, `text` and, optionally, `lang` and `source`."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component using depth-first search."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
