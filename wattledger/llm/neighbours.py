"""Approximate nearest neighbour search by cosine similarity, with empirically calibrated recall.

The k-means tree has one root per vector dimension and is built in tiers on the executors. A tier is a table of
subtrees: one for each leaf of the tier above, fitted on a sample of its rows. Tiers are added until every leaf
is a cell that one task can search, and a final tier splits the cells into small leaves. As a result, no part of the
tree is ever collected to the driver, and leaf size is independent of table size.

A query descends tier by tier using best-bin-first search. The r-th best branch gets 1/r of the query's budget of
leaf visits. A sample of the queries is answered by brute force to determine how many visits a search needs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import indexOf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattledger.llm.arrays import run_ids, positions_in_run, run_bounds
from wattledger.llm.kmeans_tree import TREE_SCHEMA, KMeansTree
from wattledger.llm.sampling import uniform_draw
from wattledger.llm.vectors import (
    MAX_SAMPLE_VALUES,
    Vectors,
    as_matrix,
    group_by_dimension,
    cosine_similarities,
    row_norms,
)
from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt, spread
from wattledger.scratch import materialize, materialize_observed

CELL_ROWS, QUERIES_AT_ONCE = 4096, 512
MIN_LEAF_POINTS = 8
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


class Calibration(NamedTuple):
    """The number of leaves a search may visit, and the resulting recall on the sampled queries."""

    visits: int
    recall: float


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return as_matrix(rows["embedding"], len(rows["embedding"][0]))


def _child_node_id(leaf: str) -> Column:
    """Append `leaf` to the `node` id, which is the vector dimension followed by the path of leaves to the node."""
    return array_append("node", col(leaf))


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(map(" ".join, rows.dtypes))


def _cogroup_by_node(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two materialized DataFrames by `node` and apply `func` to each group, in tasks of bounded size.

    A skewed node is split into buckets by `id` on both sides, and every left bucket is paired with every right one.
    """
    n_buckets = greatest(F.round(F.count("*") / CELL_ROWS), lit(1)).cast("long")
    left_counts = left.groupBy("node").agg(n_buckets.alias("across"))
    right_counts = right.groupBy("node").agg(n_buckets.alias("down"))
    bucket_counts = Lookup.stored(left_counts.join(right_counts, "node"))
    group_keys = ["node", "across", "down"]

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salt = pmod(xxhash64("id"), col(salt_col))
        replicas = sequence(lit(0), col(replica_col) - 1)
        salted = bucket_counts.join_by_part(
            rows.withColumn("part", hash_salt("id")), ["node"], "part"
        )
        salted = salted.select(
            *rows.columns, salt.alias(salt_col), explode(replicas).alias(replica_col)
        )
        return spread(salted.toDF(*salted.columns), *group_keys).groupBy(*group_keys)

    def apply_to_group(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            func(left_rows.drop_columns(group_keys[1:]), right_rows)
            if len(left_rows) and len(right_rows)
            else pa.table({})
        )

    return (
        salt_and_group(left, "across", "down")
        .cogroup(salt_and_group(right, "down", "across"))
        .applyInArrow(apply_to_group, schema)
    )


def _fit_tier(
    rows: DataFrame, leaf_rows: int, branching: int, max_sample: int, seed: int
) -> tuple[DataFrame, bool]:
    """Materialize a subtree per `node`, with its sampled leaf `sizes`. Also return whether any node was split."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        points = _embedding_matrix(sample)
        n_rows = sample["n_rows"][0].as_py()
        tree = KMeansTree.fit(
            points,
            max(MIN_LEAF_POINTS, leaf_rows * len(points) // n_rows),
            branching,
            seed,
        )
        sizes = np.bincount(tree.assign(points), minlength=tree.n_leaves)
        return pa.table(
            {
                "node": sample["node"][:1],
                "id": [0],
                "n_rows": [n_rows],
                "sizes": [sizes],
                **tree.as_row(),
            }
        )

    node_stats = Lookup.stored(
        rows.groupBy("node").agg(
            F.count("*").alias("n_rows"), F.min("id").alias("first")
        )
    )
    with_stats = node_stats.join_by_part(
        rows.withColumn("part", hash_salt("id")), ["node"], "part"
    )
    sample_fraction = least(
        lit(max_sample), MAX_SAMPLE_VALUES / size("embedding")
    ) / col("n_rows")
    is_sampled = (col("n_rows") > leaf_rows) & (
        uniform_draw("id", "tree") < sample_fraction
    )
    samples = spread(
        with_stats.filter(is_sampled | (col("id") == col("first"))), "node"
    ).groupBy("node")
    trees = samples.applyInArrow(
        fit_subtree,
        f"node array<int>, id long, n_rows long, sizes array<long>, {TREE_SCHEMA}",
    )
    tier, metrics = materialize_observed(trees, splits=bool_or(size("sizes") > 1))
    return tier, bool(metrics["splits"])


def _assign_leaves(rows: DataFrame, tier: DataFrame) -> DataFrame:
    """Assign each row to a `leaf` in the subtree of its `node`, and materialize the result."""

    def assign(node_rows: pa.Table, subtree: pa.Table) -> pa.Table:
        return node_rows.append_column(
            "leaf",
            pa.array(KMeansTree.from_row(subtree).assign(_embedding_matrix(node_rows))),
        )

    return materialize(
        _cogroup_by_node(rows, tier, assign, f"{_schema_ddl(rows)}, leaf int")
    )


def _select_leaves(probes: pa.Table, subtree: pa.Table, k: int) -> pa.Table:
    """Add each query's best `leaves`, in order, and the estimated number of rows they contain.

    A query gets `visits` leaves, plus more until they are known to contain `k` rows besides its own.
    """
    tree = KMeansTree.from_row(subtree)
    sizes = subtree["sizes"][0].as_py()
    selected = [[] for _ in range(len(probes))]
    sample_counts = [0] * len(probes)
    for i, (query, visits) in enumerate(
        zip(_embedding_matrix(probes), probes["visits"].to_pylist())
    ):
        for leaf in tree.best_bins_first(query):
            selected[i].append(leaf)
            sample_counts[i] += sizes[leaf]
            if len(selected[i]) >= visits and sample_counts[i] > k:
                break
    n_rows = np.array(sample_counts) * (subtree["n_rows"][0].as_py() / sum(sizes))
    return probes.append_column(
        "leaves", pa.array(selected, pa.list_(pa.int32()))
    ).append_column("n_rows", [n_rows])


def _count_visits(targets: pa.Table, subtree: pa.Table) -> pa.Table:
    """Add `rank`, the number of leaves each query visits up to and including its target `leaf`."""
    tree = KMeansTree.from_row(subtree)
    leaves = targets["leaf"].to_pylist()
    ranks = [
        1 + indexOf(tree.best_bins_first(query), leaf)
        for query, leaf in zip(_embedding_matrix(targets), leaves)
    ]
    return targets.append_column("rank", pa.array(ranks))


def _top_k_matches(
    scores: np.ndarray, queries: pa.Table, rows: pa.Table, k: int
) -> pa.Table:
    """Return each query's top `k` rows among those that have a score, excluding self-matches.

    Rounding in a matrix product varies by position, so `scores` is only used to select candidates, which are then
    rescored pair by pair. Identical vectors therefore tie exactly, regardless of which tasks process them.
    """
    (query_ids, left), (ids, right) = (
        (table["id"].to_numpy(), _embedding_matrix(table)) for table in (queries, rows)
    )
    scores[query_ids[:, None] == ids] = -np.inf
    n_top = min(k, len(ids))
    query_idx, row_idx = np.nonzero(
        scores > np.partition(scores, -n_top, axis=1)[:, [-n_top]] - 1e-12
    )
    chunks = np.array_split(
        np.array([query_idx, row_idx]), 1 + (len(row_idx) * left.shape[1] >> 21), axis=1
    )
    dots = [
        (left[query_chunk] * right[row_chunk]).sum(axis=1)
        for query_chunk, row_chunk in chunks
    ]
    exact_scores = np.concatenate(dots) / (
        row_norms(left)[query_idx] * row_norms(right)[row_idx]
    )
    order = np.lexsort([ids[row_idx], -exact_scores, query_idx])[
        positions_in_run(np.bincount(query_idx)) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[order]],
            "vec_id": ids[row_idx[order]],
            "score": exact_scores[order],
        }
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _search_leaves(probes: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches, comparing it only with the rows in its selected `leaves`."""
    rows, matches = rows.sort_by("leaf"), []
    vectors = _embedding_matrix(rows)
    row_leaves = rows["leaf"].to_numpy()
    for batch in (
        probes[offset : offset + QUERIES_AT_ONCE]
        for offset in range(0, len(probes), QUERIES_AT_ONCE)
    ):
        queries = _embedding_matrix(batch)
        probed_leaves = pc.list_flatten(batch["leaves"]).to_numpy()
        query_idx = run_ids(pc.list_value_length(batch["leaves"]).to_numpy())
        scores = np.full((len(queries), len(vectors)), -np.inf)
        for start, stop in pairwise(run_bounds(row_leaves)):
            leaf_query_idx = query_idx[probed_leaves == row_leaves[start]]
            scores[leaf_query_idx, start:stop] = cosine_similarities(
                queries[leaf_query_idx], vectors[start:stop]
            )
        matches.append(_top_k_matches(scores, batch, rows, k))
    return pa.concat_tables(matches)


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of materialized `tiers` of subtrees and `rows` (`id`, `embedding`, `node`, `leaf`), with a row count."""

    tiers: tuple[DataFrame, ...]
    rows: DataFrame
    count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        leaf_rows: int = 64,
        branching: int = 16,
        max_sample: int = 10_000,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index every valid vector (`vec_id`, `embedding`), as defined by `Vectors.of`.

        Each subtree is fitted on a uniform sample of up to about `max_sample` of its rows. Leaves contain up to about
        `leaf_rows` rows regardless of table size; only identical vectors, which cannot be split, make a leaf larger.
        """
        vectors, tiers = Vectors.of(embeddings), []
        rows = vectors.rows.withColumn("node", array(size("embedding")))
        fit_tier = partial(
            _fit_tier, branching=branching, max_sample=max_sample, seed=seed
        )
        # A cell must be small enough for one task, and for its sample to produce leaves of the requested size.
        max_cell_rows = min(CELL_ROWS, leaf_rows * max_sample // MIN_LEAF_POINTS)
        while (
            not rows.groupBy("node")
            .count()
            .filter(col("count") > max_cell_rows)
            .isEmpty()
        ):
            tier, has_splits = fit_tier(rows, 3 * max_cell_rows // 4)
            if not has_splits:
                break
            tiers.append(tier)
            rows = _assign_leaves(rows, tier).select(
                "id", "embedding", _child_node_id("leaf").alias("node")
            )
        last_tier, _ = fit_tier(rows, leaf_rows)
        return cls((*tiers, last_tier), _assign_leaves(rows, last_tier), vectors.count)

    def _true_neighbours(self, sample: pa.Table, k: int) -> DataFrame:
        """Return the exact `k` nearest rows for a small sample of queries, by brute force."""

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries_by_dim = {
                points.shape[1]: (queries, points)
                for queries, points in group_by_dimension(sample)
            }
            for rows, vectors in (
                group for batch in batches for group in group_by_dimension(batch)
            ):
                if vectors.shape[1] in queries_by_dim:
                    queries, points = queries_by_dim[vectors.shape[1]]
                    yield from _top_k_matches(
                        cosine_similarities(points, vectors), queries, rows, k
                    ).to_batches()

        return _rank_top_k(
            self.rows.select("id", "embedding").mapInArrow(
                brute_force_search, _MATCH_SCHEMA
            ),
            k,
        )

    def _visits_needed(self, queries: Vectors, sample: pa.Table, k: int) -> pa.Table:
        """Return the query `id` and the minimum `visits` needed to reach each true neighbour of a sampled query."""
        ground_truth = broadcast(
            self._true_neighbours(sample, k).select(
                "query_id", col("vec_id").alias("id")
            )
        )
        paths = self.rows.join(ground_truth, "id").select(
            col("query_id").alias("id"), _child_node_id("leaf").alias("path")
        )
        targets = queries.rows.join(broadcast(paths), "id").withColumn(
            "visits", lit(1).cast("long")
        )
        for depth, tier in enumerate(self.tiers, 1):
            tier_targets = materialize(
                targets.withColumns(
                    {"node": F.slice("path", 1, depth), "leaf": col("path")[depth]}
                )
            )
            ranked = _cogroup_by_node(
                tier_targets,
                tier,
                _count_visits,
                f"{_schema_ddl(tier_targets)}, rank long",
            )
            targets = ranked.withColumn("visits", col("visits") * col("rank")).drop(
                "rank"
            )
        return targets.select("id", "visits").toArrow()

    def calibrate(
        self, queries: Vectors, k: int, recall: float, max_queries: int = 400
    ) -> Calibration:
        """Increase the number of leaf visits until a sample of the queries reaches the target `recall`, with a margin.

        The margin is two standard errors, so that queries outside the sample also reach it. The sample is drawn
        independently of the tree's training sample, since the training points are not representative queries.
        """
        ground_truth = self._visits_needed(
            queries, queries.sample(max_queries, "calibration"), k
        )
        query_idx = np.unique(ground_truth["id"].to_numpy(), return_inverse=True)[1]
        min_visits = ground_truth["visits"].to_numpy()
        visits = 1
        while visits < min_visits.max(initial=0):
            recalls = np.bincount(query_idx, min_visits <= visits) / np.bincount(
                query_idx
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(1.1 * visits)
        return Calibration(visits, 1.0)

    def _probes(
        self, queries: DataFrame, visits: int, k: int
    ) -> tuple[DataFrame, float]:
        """Return one row per query and cell with the `leaves` to visit, and the estimated total rows to scan."""
        probes = queries.withColumns(
            {"node": array(size("embedding")), "visits": lit(visits).cast("long")}
        )
        for tier in self.tiers:
            schema = f"{_schema_ddl(probes)}, leaves array<int>, n_rows double"
            routes = _cogroup_by_node(
                probes, tier, partial(_select_leaves, k=k), schema
            )
            routed, metrics = materialize_observed(routes, n_rows=F.sum("n_rows"))
            branches = routed.select("*", posexplode("leaves").alias("place", "leaf"))
            branch_visits = expr("visits div (place + 1)").alias("visits")
            probes = branches.select(
                "id", "embedding", _child_node_id("leaf").alias("node"), branch_visits
            )
        return (
            routed.select("id", "embedding", "node", "leaves"),
            metrics["n_rows"] or 0.0,
        )

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Find the `k` nearest rows for each query (`vec_id`, `embedding`): `query_id`, `rank`, `vec_id`, `score`.

        `score` is the exact cosine similarity in double precision, and ties go to the smaller id. A query never matches
        the row with its own id, and gets fewer than `k` rows only if the index has no more of its dimension. `recall`
        is the target fraction of true neighbours to find. The `recall` column contains the measured fraction, and
        `scanned` contains the average fraction of all rows that a query was compared with.
        Invalid queries return no rows, duplicate queries are answered once, and other columns are ignored.
        """
        vectors = Vectors.of(queries)
        visits, measured_recall = self.calibrate(vectors, k, recall)
        probes, n_comparisons = self._probes(vectors.rows, visits, k)
        nearest = _rank_top_k(
            _cogroup_by_node(
                probes, self.rows, partial(_search_leaves, k=k), _MATCH_SCHEMA
            ),
            k,
        )
        metric_cols = {
            "recall": lit(measured_recall),
            "scanned": lit(n_comparisons / max(vectors.count * self.count, 1)),
        }
        return nearest.select("query_id", "rank", "vec_id", "score").withColumns(
            metric_cols
        )
