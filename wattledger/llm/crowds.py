"""Prune candidate pairs in oversized LSH buckets with exact bounds, to avoid comparing them in every band.

Loose near-duplicates, and unrelated documents that share a passage, collide in many bands. For these documents,
shingle frequencies are counted and each shingle set is sorted rarest first. Two sets with similarity at least t
have their first shared shingle within the first 1 - t of each (the prefix filter of Chaudhuri et al., ICDE 2006).
A matching pair therefore:

- either shares a rare shingle in both prefixes, and that shingle defines a small bucket;
- or shares only common shingles. Both documents are then in the same connected component of common prefix
  shingles, and each has enough common shingles given both set sizes (Xiao et al., WWW 2008).

The filter has no false negatives. A text in which a fifth of the shingles are unique needs no comparisons.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from wattledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_ids,
    positions_in_run,
    run_bounds,
)
from wattledger.llm.ngram_join import NgramJoin
from wattledger.operators.components import connected_components
from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize

# A bucket with more members than this is oversized, and a shingle with a higher document frequency is common.
CROWD_SIZE = 64
# Prevents floating-point rounding from tightening a bound.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-6

ShingleSetsFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _build_prefixes(
    docs: DataFrame, shingle_sets: ShingleSetsFn, threshold: float
) -> DataFrame:
    """Return each text's common shingle count (`n_common`) and its non-unique `rare` and `common` prefix shingles.

    Common shingles are deduplicated per group within each block, since connectivity only depends on the group.
    """
    max_rare_freq = CROWD_SIZE

    def get_shingle_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, sizes = shingle_sets(block["text"].combine_chunks())
        # Collisions in the truncated key overestimate shingle frequencies, which only loosens the bounds.
        return (shingles >> np.uint64(8)).view(np.int64), sizes

    def extract_prefixes(
        block: pa.Table, count_indices: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        (keys, sizes), doc_freq = get_shingle_keys(block), counts[count_indices]
        row = run_ids(sizes)
        group = block["group"].to_numpy()
        prefix = np.lexsort([keys, doc_freq, row])[
            sizes[row] - positions_in_run(sizes)
            >= threshold * _ROUNDING_TOLERANCE_FACTOR * sizes[row]
        ]
        rare, common = (
            prefix[(doc_freq[prefix] > 1) & (doc_freq[prefix] <= max_rare_freq)],
            prefix[doc_freq[prefix] > max_rare_freq],
        )
        common = common[np.lexsort([keys[common], group[row[common]]])]
        common = np.sort(common[run_bounds(keys[common], group[row[common]])[:-1]])
        shingle_lists = (
            list_array(
                keys[idx],
                lengths_to_offsets(np.bincount(row[idx], minlength=len(block))),
            )
            for idx in (rare, common)
        )
        n_common = np.bincount(row[doc_freq > max_rare_freq], minlength=len(block))
        column_names = ["id", "group", "n_shingles", "n_common", "rare", "common"]
        return pa.table(
            [block["id"], group, sizes, n_common, *shingle_lists], column_names
        )

    schema = "id long, group long, n_shingles long, n_common long, rare array<long>, common array<long>"
    ngram_join = NgramJoin.sized_for(docs, lambda block: get_shingle_keys(block)[0])
    return ngram_join.with_own_counts(
        docs.select("id", "group", "text"), extract_prefixes, schema
    )


class Crowds(NamedTuple):
    """Candidate buckets (`bucket`, `id`, `n_shingles`) that cover every document pair that could match.

    `rare` holds the rare-shingle buckets, each with at most `CROWD_SIZE` members. `circles` holds the connected
    components of common shingles. A document appears in at most one component, along with its `group` and
    `centrality`, the fraction of its shingles that are common.
    """

    rare: DataFrame
    circles: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_sets: ShingleSetsFn, threshold: float
    ) -> "Crowds":
        """Build candidate buckets for documents (`id`, `text`). Those sharing a `group` are already known to match."""

        def meets_overlap_bound(size_col: str) -> Column:
            return col("n_common") * (
                1 + threshold
            ) >= threshold * _ROUNDING_TOLERANCE_FACTOR * (
                col("n_shingles") + col(size_col)
            )

        prefixes = materialize(_build_prefixes(docs, shingle_sets, threshold))
        candidates = prefixes.filter(
            col("n_common")
            >= threshold * _ROUNDING_TOLERANCE_FACTOR * col("n_shingles")
        )
        nodes = connected_components(
            candidates.select(col("group").alias("a"), explode("common").alias("b"))
        )
        members = candidates.select(
            "id", "group", "n_shingles", "n_common", hash_salt("id").alias("part")
        )
        members = Lookup.stored(nodes.toDF("group", "bucket")).join_by_part(
            members, ["group"], "part"
        )

        # The smaller text of a matching pair must meet the overlap bound for a text of its own size.
        smaller_candidates = members.filter(meets_overlap_bound("n_shingles"))
        min_sizes = Lookup.stored(
            smaller_candidates.groupBy("bucket").agg(
                F.min("n_shingles").alias("smallest")
            )
        )
        component_members = min_sizes.join_by_part(members, ["bucket"], "part").filter(
            meets_overlap_bound("smallest")
        )
        centrality = (col("n_common") / col("n_shingles")).alias("centrality")
        return cls(
            prefixes.select(explode("rare").alias("bucket"), "id", "n_shingles"),
            materialize(
                component_members.select(
                    "bucket", "id", "n_shingles", "group", centrality
                )
            ),
        )
