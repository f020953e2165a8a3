"""Connected components by iterative graph contraction.

Each task merges the edges in its partition and assigns a local root to every node. A node with
several roots links them, and those links form the next, smaller graph. No task needs all edges of
a node, so high-degree nodes do not cause skew.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    xxhash64,
)

from wattledger.operators.lookups import broadcast_or_salted_join
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """For each node from 0 to `n_nodes` - 1, return the smallest node reachable via the undirected edges (`a`, `b`)."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node in its local component."""

    def concat_endpoints(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            [*edges[f"a{suffix}"].chunks, *edges[f"b{suffix}"].chunks]
        )

    rank_order = np.argsort(concat_endpoints("_rank").to_numpy())
    encoded = concat_endpoints("").take(rank_order).dictionary_encode()
    endpoints = np.empty_like(rank_order)
    endpoints[rank_order] = encoded.indices.to_numpy()
    root = min_reachable_nodes(*endpoints.reshape(2, -1), len(encoded.dictionary))
    return pa.record_batch(
        {"node": encoded.dictionary, "root": encoded.dictionary.take(root)}
    )


def _contract_edges(edges: DataFrame, iteration: int, max_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                buffer.append(batch[start : start + max_edges])
                if sum(map(len, buffer)) >= max_edges:
                    yield _find_local_roots(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _find_local_roots(pa.Table.from_batches(buffer))

    # Rehash the ranks on every iteration, so that even a long chain shrinks by a constant factor.
    ranked = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(endpoint, lit(iteration)) for endpoint in "ab"}
    )
    return ranked.mapInArrow(contract_partition, edges.toDF("node", "root").schema)


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label every `node` of the edges (`a`, `b`) with its `component`, identified by one of the component's nodes."""
    edges = materialize(edges.select("a", "b"))
    contractions = []
    for iteration in count():
        # A node has at most one root per batch of edges, regardless of its degree.
        roots = (
            _contract_edges(edges, iteration, max_edges)
            .groupBy("node")
            .agg(collect_set("root").alias("roots"))
        )
        roots = materialize(roots).withColumn("component", array_min("roots"))
        contractions.append(roots.select("node", "component"))
        links = roots.select(
            explode("roots").alias("a"), col("component").alias("b")
        ).filter("a != b")
        if not (n_links := links.count()):
            break
        # Fewer, larger partitions each cover more of the remaining graph, so fewer iterations are needed.
        edges = links.repartition(math.ceil(n_links / max_edges))

    components = contractions.pop()
    for finer in reversed(contractions):
        coarser = materialize(components.toDF("component", "merged"))
        merged = broadcast_or_salted_join(
            finer.withColumn("part", hash_salt("node")),
            coarser,
            ["component"],
            "part",
            "left",
        )
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components
