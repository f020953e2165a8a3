"""Find near-duplicate embeddings by cosine similarity, using random-hyperplane locality-sensitive hashing (LSH).

Exact duplicates are collapsed first. The signs of random projections then hash every vector into one bucket in
each of several tables. Only a 32-byte signature is shuffled to all of those buckets. The full vector is joined in
only where another signature is close, and is then compared exactly. A pair is counted only in the first table in
which it collides, and tiles return link counts and spanning edges rather than pairs.

A dense cluster of near-duplicates would skew one bucket in every table. It is removed from all tables and gets a
dedicated bucket, together with every vector that could be linked to it (see `vector_crowds`).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    negative,
    transform,
    when,
)

from wattledger.llm.arrays import binary_array, list_array, string_buffers, run_bounds
from wattledger.llm.buckets import (
    TILE_KEY,
    collapse_duplicates,
    cut_into_tiles,
    expand_duplicates,
    smallest_reachable,
)
from wattledger.llm.vector_crowds import with_dense_clusters
from wattledger.llm.vectors import Vectors, group_by_dimension, cosine_similarities
from wattledger.operators.components import min_reachable_nodes
from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize

BUCKET_ROWS, PART_ROWS = 512, 1024
MIN_BITS, TABLE_SHIFT = 4, 48
SIGNATURE_BITS = 256


class Hyperplanes(NamedTuple):
    """Random hyperplanes of one dimension: a (tables, bits, dimensions) array for buckets, and a set for signatures."""

    of_tables: np.ndarray
    of_signatures: np.ndarray

    def signatures(self, rows: np.ndarray) -> pa.Array:
        """Return each row's signature as packed bytes."""
        packed = np.packbits(rows @ self.of_signatures.T > 0, axis=1)
        return binary_array(packed, np.arange(len(rows) + 1) * packed.shape[1])

    def buckets(self, rows: np.ndarray, table_index: int) -> np.ndarray:
        """Return each row's bucket id in one table. From high to low bits: table index, dimension and sign bits."""
        bits, width = self.of_tables[table_index].shape
        sign_bits = (rows @ self.of_tables[table_index].T > 0) @ (1 << np.arange(bits))
        return (
            sign_bits
            | (width << bits) % (1 << TABLE_SHIFT)
            | table_index << TABLE_SHIFT
        )


@dataclass(frozen=True)
class SignTables:
    """LSH parameters. Signatures of linked vectors are assumed to be within Hamming distance `max_distance`."""

    tables: int
    bits: int
    max_distance: int
    seed: int

    @classmethod
    def sized_for(
        cls, count: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignTables":
        """Choose enough bits to keep buckets small, and enough tables to meet `miss_rate` for pairs at the threshold.

        The signature prefilter gets 1% of the false-negative budget.
        """
        bits = max(MIN_BITS, math.ceil(math.log2(max(count, 1) / BUCKET_ROWS)))
        p_flip = math.acos(threshold) / math.pi
        n = SIGNATURE_BITS
        n_tables = (
            math.ceil(math.log(0.99 * miss_rate) / math.log1p(-((1 - p_flip) ** bits)))
            if p_flip
            else 1
        )
        distance_cdf = accumulate(
            math.comb(n, k) * p_flip**k * (1 - p_flip) ** (n - k) for k in range(n)
        )
        return cls(
            n_tables, bits, sum(1 - p > miss_rate / 100 for p in distance_cdf), seed
        )

    def planes(self, width: int) -> Hyperplanes:
        """Generate the hyperplanes for vectors of dimension `width`. The seed makes them identical in every task."""
        normal = np.random.default_rng(self.seed).standard_normal
        return Hyperplanes(
            normal((self.tables, self.bits, width)), normal((SIGNATURE_BITS, width))
        )


def _with_lsh_hashes(vectors: Vectors, lsh: SignTables) -> DataFrame:
    """Add each vector's `fingerprint`, `signature` and `buckets`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, rows in (
            group for batch in batches for group in group_by_dimension(batch)
        ):
            planes = lsh.planes(rows.shape[1])
            buckets = np.column_stack(
                [planes.buckets(rows, table_index) for table_index in range(lsh.tables)]
            )
            yield pa.record_batch(
                {
                    "id": records["id"],
                    "embedding": records["embedding"],
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, rows), pa.binary()
                    ),
                    "signature": planes.signatures(rows),
                    "buckets": list_array(
                        buckets.ravel(), np.arange(len(rows) + 1) * lsh.tables
                    ),
                }
            )

    embedding_type = dict(vectors.rows.dtypes)["embedding"]
    schema = f"id long, embedding {embedding_type}, fingerprint binary, signature binary, buckets array<long>"
    return vectors.rows.mapInArrow(hash_batches, schema)


def _join_group_aggregates(
    rows: DataFrame, key: str, how: str = "inner", **aggregates: Column
) -> DataFrame:
    """Aggregate by `key` and join the results back onto each row."""
    lookup = Lookup.stored(
        rows.groupBy(key).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return lookup.join_by_part(
        rows.withColumn("part", hash_salt("id")), [key], "part", how
    ).drop("part")


def _get_oversized_bucket_vectors(deduped: DataFrame) -> Vectors:
    """Return the vectors whose bucket in the first table is too large for one tile."""
    bucketed = deduped.select("id", "embedding", col("buckets")[0].alias("bucket"))
    return Vectors.stored(
        _join_group_aggregates(bucketed, "bucket", n=F.count("*")).filter(
            col("n") > PART_ROWS
        )
    )


def _assign_buckets(deduped: DataFrame) -> DataFrame:
    """Return a row for each `id` and each `bucket` it is compared in. Pairs within one `group` are not compared.

    A dense cluster (`crowd`) has a negative bucket id. Its outside neighbours (`guest_of`) share one group in that
    bucket, since they are compared with each other elsewhere.
    """
    buckets = when(isnull("crowd"), col("buckets")).otherwise(array(-col("crowd")))
    members = deduped.select(explode(buckets).alias("bucket"), "id", "group")
    neighbours = deduped.select(
        explode(transform("guest_of", negative)).alias("bucket"), "id"
    )
    return members.unionByName(
        _join_group_aggregates(neighbours, "bucket", group=F.min("id"))
    ).withColumn("weight", lit(1))


def _iter_close_pairs(
    batch: pa.Table, are_close: Callable
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile of a sorted batch, with the tile-relative indices of its candidate pairs that `are_close`."""
    bucket, low, high, part, group = (
        batch[name].to_numpy() for name in [*TILE_KEY, "part", "group"]
    )
    for start, stop in pairwise(run_bounds(bucket, low, high)):
        left, right = (
            start + np.flatnonzero(part[start:stop] == side[start])
            for side in (low, high)
        )
        a, b = np.nonzero(are_close(left, right))
        a, b = left[a], right[b]
        is_candidate = (group[a] != group[b]) & ((a < b) | (low[start] != high[start]))
        yield slice(start, stop), a[is_candidate] - start, b[is_candidate] - start


def _prefilter_by_signature(batch: pa.Table, max_distance: int) -> pa.Table:
    """Keep the rows whose signature is within Hamming distance `max_distance` of a candidate in the same tile."""
    batch = batch.sort_by([(name, "ascending") for name in TILE_KEY])
    bits = np.unpackbits(
        string_buffers(batch["signature"].combine_chunks())[0]
    ).reshape(len(batch), -1)
    signs = 2 * bits.astype(np.float32) - 1
    min_dot = bits.shape[1] - 2 * max_distance
    has_match = np.zeros(len(batch), bool)
    for tile, a, b in _iter_close_pairs(
        batch, lambda left, right: signs[left] @ signs[right].T >= min_dot
    ):
        has_match[tile][np.append(a, b)] = True
    return batch.drop_columns("signature").filter(has_match)


def _verify_candidates(
    batch: pa.Table, rows: np.ndarray, lsh: SignTables, threshold: float
) -> pa.Table:
    """Return each linked vector's `n_links` (including exact duplicates) and component `root` within each tile."""
    bucket, ids, size = (batch[name].to_numpy() for name in ("bucket", "id", "size"))
    planes = lsh.planes(rows.shape[1])
    n_links = np.zeros(len(batch), np.int64)
    root = ids.copy()
    for tile, a, b in _iter_close_pairs(
        batch,
        lambda left, right: cosine_similarities(rows[left], rows[right]) >= threshold,
    ):
        for table_index in range(bucket[tile.start] >> TABLE_SHIFT):
            if len(a):
                earlier_buckets = planes.buckets(rows[tile], table_index)
                a, b = (
                    endpoints[earlier_buckets[a] != earlier_buckets[b]]
                    for endpoints in (a, b)
                )
        n_links[tile] = np.bincount(
            np.append(a, b), size[tile][np.append(b, a)], len(ids[tile])
        )
        root[tile] = ids[tile][min_reachable_nodes(a, b, len(ids[tile]))]
    return pa.table({"id": ids, "n_links": n_links, "root": root}).filter(n_links > 0)


def _links(deduped: DataFrame, lsh: SignTables, threshold: float) -> DataFrame:
    """Prefilter every bucket by signature and return the links confirmed by `_verify_candidates`."""

    def verify_batch(batch: pa.Table) -> pa.Table:
        by_dimension = group_by_dimension(
            batch.sort_by([(name, "ascending") for name in TILE_KEY])
        )
        return pa.concat_tables(
            _verify_candidates(records, rows, lsh, threshold)
            for records, rows in by_dimension
        )

    tiled = cut_into_tiles(_assign_buckets(deduped), PART_ROWS).join(
        deduped.select("id", "signature"), "id"
    )
    schema = tiled.drop("signature").schema.toNullable()
    candidates = tiled.groupBy("batch").applyInArrow(
        lambda batch: _prefilter_by_signature(batch, lsh.max_distance), schema
    )
    batches = candidates.join(deduped.select("id", "size", "embedding"), "id").groupBy(
        "batch"
    )
    return batches.applyInArrow(verify_batch, "id long, n_links long, root long")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every vector (`vec_id`, `embedding`).

    Vectors are linked if their double-precision cosine similarity is at least `threshold`, with no false positives.
    A pair exactly at the threshold is missed with probability `miss_rate`, and more similar pairs far less often.
    `component_id` is the smallest id in the connected component, and that vector is marked `kept`.

    Each vector is compared with all others of the same dimension. Vectors filtered out by `Vectors.of` have no
    links. Rows with a null id are dropped, and rows that share an id count as one vector. Other columns are ignored.
    """
    vectors = Vectors.of(embeddings)
    lsh = SignTables.sized_for(vectors.count, threshold, miss_rate, seed)
    hashed = materialize(_with_lsh_hashes(vectors, lsh))
    deduped = collapse_duplicates(hashed)
    deduped = with_dense_clusters(
        deduped,
        _get_oversized_bucket_vectors(deduped),
        threshold,
        min_size=PART_ROWS // 2,
    )
    deduped = _join_group_aggregates(
        deduped, "ball", "left", ball_id=F.min("id"), ball_size=F.sum("size")
    )
    deduped = deduped.withColumn("group", coalesce("ball_id", "id"))
    links = materialize(_links(deduped, lsh, threshold))

    edges = (
        links.select("id", "root")
        .union(deduped.select("id", "group"))
        .toDF("a", "b")
        .filter("a != b")
    )
    link_counts = deduped.join(
        links.groupBy("id").agg(F.sum("n_links").alias("outside")), "id", "left"
    )
    n_links = coalesce("ball_size", "size") - 1 + coalesce("outside", lit(0))
    all_ids = (
        embeddings.select(col("vec_id").cast("long").alias("id")).dropna().distinct()
    )
    labelled = expand_duplicates(
        all_ids.join(hashed.select("id", "fingerprint"), "id", "left"),
        link_counts.select("id", "fingerprint", "size", n_links.alias("n_links")),
        smallest_reachable(edges),
    )
    return labelled.select(
        col("id").alias("vec_id"), "n_links", "component_id", "kept"
    ).fillna({"n_links": 0})
