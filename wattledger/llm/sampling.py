"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wattledger.llm.texts import sanitized_text
from wattledger.partitions import spread


def uniform_draw(key: str, salt: str) -> Column:
    """Hash the `key` column to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(key, lit(salt)), 11) / float(1 << 53)


def sample_up_to(
    df: DataFrame, key: str, limit: int, salt: str = "sample"
) -> DataFrame:
    """Return a uniform sample of at most `limit` rows, or all rows if within the limit, without shuffling them.

    Samples with the same `salt` favour the same keys; samples with different salts are independent.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    draw = uniform_draw(key, salt)
    oversample_fraction = (1.2 * limit + 100) / row_count
    smallest_draws = (
        df.select(draw.alias("draw"))
        .filter(col("draw") < oversample_fraction)
        .orderBy("draw")
        .limit(limit + 1)
    )
    n_draws, max_draw = smallest_draws.agg(count("*"), F.max("draw")).first()
    return df.filter(draw < (max_draw if n_draws > limit else oversample_fraction))


def sample_texts(
    docs: DataFrame, limit: int, among: DataFrame | None = None
) -> DataFrame:
    """Return the distinct texts of at most `limit` sampled documents, restricted to the ids in `among` if given."""
    ids = docs.select("doc_id")
    if among is not None:
        ids = among.select("doc_id").join(ids, "doc_id", "left_semi").distinct()
    sampled_docs = docs.join(
        broadcast(sample_up_to(ids, "doc_id", limit)), "doc_id", "left_semi"
    )
    return spread(sampled_docs.select(sanitized_text()).distinct(), "text")
