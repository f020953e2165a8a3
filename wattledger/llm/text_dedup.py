"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Each text is sketched, and texts with identical shingle sets are deduplicated.
2. LSH banding of the registers puts similar sketches in the same buckets.
3. Every bucket member is compared with the bucket's leader. This takes linear time and links most near duplicates.
4. In small buckets, members that are still in different components are compared pairwise.
5. A dense cluster creates large buckets in every band, so it is pulled out of them and processed once. `crowds`
   prunes most of its pairs with exact bounds. Members outside its largest component are then compared with its
   most central members, and only those still unconnected are compared with all members.

Candidate pairs are prefiltered on their sketches. Only texts that may match are shuffled, once per batch of
pairs, and each match is verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    substring,
    xxhash64,
)

from wattledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_ids,
    positions_in_run,
    string_buffers,
    run_bounds,
    slices_by_weight,
    struct_array,
)
from wattledger.llm.buckets import (
    TILE_KEY,
    collapse_duplicates,
    cut_into_tiles,
    expand_duplicates,
    salted_join,
    smallest_reachable,
)
from wattledger.llm.crowds import CROWD_SIZE, Crowds
from wattledger.llm.setsketch import JointLikelihood, sketch_sets
from wattledger.llm.texts import map_text_batches, split_words, sanitized_text
from wattledger.operators.lookups import Lookup
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize

# Target size of a bucket partition in shingles, where each document adds a fixed overhead of `DOCUMENT_WEIGHT`.
PART_WEIGHT, DOCUMENT_WEIGHT = 300_000, 1_000
PAIRS_AT_ONCE = 40_000
PANEL_SIZE = 64
# The lowest bits of a bucket key hold its band index.
BAND_BITS = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for near duplicates, and the shingling and LSH parameters used to find candidates.

    A pair with similarity s shares no band with a probability of at most (1 - s ** band_size) ** bands.
    With the defaults, that is 3 in a million at the threshold, and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_size: int = 6

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
        words = split_words(pc.ascii_lower(texts))
        *_, hashes = words.ngram_hashes(self.shingle_words)
        row_ids = run_ids(words.lengths)
        is_complete = (
            positions_in_run(words.lengths)
            >= np.minimum(words.lengths, self.shingle_words)[row_ids] - 1
        )
        hashes = hashes[is_complete]
        row_ids = row_ids[is_complete]
        for row_hashes in np.split(hashes, run_bounds(row_ids)[1:-1]):
            row_hashes.sort()
        distinct_indices = run_bounds(row_ids, hashes)[:-1]
        return hashes[distinct_indices], np.bincount(
            row_ids[distinct_indices], minlength=len(texts)
        )

    def reached(
        self, intersection_size: np.ndarray | int, union_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return intersection_size * 1_000_000 >= union_size * round(
            self.threshold * 1_000_000
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_shingles`, `registers` and 128-bit shingle set `fingerprint` (null for an empty set)."""
        shingles, sizes = self.shingle_sets(texts)
        sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        registers = sketch_sets(shingles, sizes, self.bands * self.band_size)
        return struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ],
                pa.binary(),
            ),
            registers=binary_array(
                registers, np.arange(len(texts) + 1) * registers.shape[1]
            ),
        )

    def sketch_column(self) -> Column:
        """Return a column that applies `sketch` to each row's `text`."""
        return map_text_batches(
            self.sketch, "n_shingles long, fingerprint binary, registers binary"
        )

    def with_buckets(self, sketches: DataFrame) -> DataFrame:
        """Explode each row into one row per band of its `registers`, with that band's LSH `bucket`."""
        band = col("band")
        band_registers = substring(
            "registers", band * self.band_size + 1, lit(self.band_size)
        )
        banded = sketches.withColumn(
            "band", explode(sequence(lit(0), lit(self.bands - 1)))
        )
        return banded.withColumn(
            "bucket", shiftleft(xxhash64(band_registers), BAND_BITS) + band
        ).drop("band")


def _iter_candidate_pairs(batch: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs that share a tile but differ in group. Rows must be sorted."""
    bucket, low, high, part, group = (
        batch[name].to_numpy() for name in [*TILE_KEY, "part", "group"]
    )

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        bounds = run_bounds(bucket, low, high, *columns)
        return np.repeat(bounds[1:], np.diff(bounds))

    first_partner = np.where(low == high, get_run_ends(group), get_run_ends(part))
    n_partners = get_run_ends() - first_partner
    for rows in slices_by_weight(n_partners, PAIRS_AT_ONCE):
        left = run_ids(n_partners[rows]) + rows.start
        right = first_partner[left] + positions_in_run(n_partners[rows])
        is_cross_group = group[left] != group[right]
        yield left[is_cross_group], right[is_cross_group]


def _prefilter_candidates(
    batch: pa.Table, config: SimilarityConfig, in_bands: bool
) -> pa.Table:
    """Return the documents in a batch of tiles whose sketches may match, each with the `partners` ids to verify."""
    batch = batch.sort_by(
        [(name, "ascending") for name in [*TILE_KEY, "part", "group"]]
    )
    registers = string_buffers(batch["registers"].combine_chunks())[0].reshape(
        len(batch), -1
    )
    ids, sizes, component = (
        batch[name].to_numpy() for name in ("id", "n_shingles", "component")
    )
    band = batch["bucket"].to_numpy() % (1 << BAND_BITS)
    # Pairs with fewer equal registers are far below the threshold, so skip computing their likelihood.
    min_equal_registers = registers.shape[1] * config.threshold - 3 * np.sqrt(
        registers.shape[1]
    )
    likely_pairs = []
    for pairs in map(np.array, _iter_candidate_pairs(batch)):
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        pairs = pairs[
            :, config.reached(sizes[pairs].min(axis=0), sizes[pairs].max(axis=0))
        ]
        is_equal = registers[pairs[0]] == registers[pairs[1]]
        is_close = np.count_nonzero(is_equal, axis=1) >= min_equal_registers
        pairs = pairs[:, is_close]
        is_equal = is_equal[is_close]
        if in_bands:
            # Deduplicate pairs that share several bands by keeping them only in the first.
            pairs = pairs[
                :,
                is_equal.reshape(-1, config.bands, config.band_size)
                .all(axis=2)
                .argmax(axis=1)
                == band[pairs[0]],
            ]
        likely_pairs.append(
            pairs[
                :,
                JointLikelihood(*registers[pairs], *sizes[pairs]).may_reach(
                    config.threshold
                ),
            ]
        )

    pairs = np.concatenate(likely_pairs, axis=1)
    left, right = ids[pairs[:, np.argsort(ids[pairs[0]])]]
    paired_ids, first_indices = np.unique(ids[pairs], return_index=True)
    partners = list_array(
        right, np.append(np.searchsorted(left, paired_ids), len(left))
    )
    return (
        batch.select(["batch", "id", "component"])
        .take(pairs.ravel()[first_indices])
        .append_column("partners", partners)
    )


def _verify_candidates(batch: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify pairs on their full shingle sets, and return a spanning forest of edges (`a`, `b`) between components."""
    shingles, sizes = config.shingle_sets(batch["text"].combine_chunks())
    ids = batch["id"].to_pylist()
    shingles_by_id = dict(zip(ids, np.split(shingles, lengths_to_offsets(sizes)[1:-1])))
    component_by_id = dict(zip(ids, batch["component"].to_pylist()))
    parents = {}

    def find_root(doc_id: int) -> int:
        while component_by_id[doc_id] in parents:
            component_by_id[doc_id] = parents[component_by_id[doc_id]]
        return component_by_id[doc_id]

    for left_id, partners in zip(ids, batch["partners"]):
        for right_id in partners.as_py():
            if find_root(left_id) != find_root(right_id):
                merged = np.sort(
                    np.concatenate([shingles_by_id[left_id], shingles_by_id[right_id]]),
                    kind="stable",
                )
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                if config.reached(intersection_size, len(merged) - intersection_size):
                    parents[find_root(right_id)] = find_root(left_id)
    return pa.table(
        [
            pa.array(endpoints, pa.int64())
            for endpoints in (parents.keys(), parents.values())
        ],
        ["a", "b"],
    )


def _links(
    members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    in_bands: bool = False,
) -> DataFrame:
    """Return verified edges between the candidates' components, comparing bucket members from different groups."""
    tiles = (
        cut_into_tiles(members, PART_WEIGHT)
        .join(candidates.drop("text"), "id")
        .groupBy("batch")
    )
    schema = "batch long, id long, component long, partners array<long>"
    prefiltered = materialize(
        tiles.applyInArrow(
            lambda batch: _prefilter_candidates(batch, config, in_bands), schema
        )
    )
    batches = prefiltered.join(candidates.select("id", "text"), "id").groupBy("batch")
    return batches.applyInArrow(
        lambda batch: _verify_candidates(batch, config), "a long, b long"
    )


def _with_component(
    rows: DataFrame, components: Lookup, name: str = "component"
) -> DataFrame:
    """Add each row's component id, the smallest id known to be connected to its `id`, as column `name`."""
    joined = rows.join(components.hinted(), "id", "left")
    return joined.withColumn(name, coalesce("component_id", "id")).drop("component_id")


def _document_weight() -> Column:
    return (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")


def _get_bucket_followers(
    distinct_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return every bucket member (`bucket`, `id`, `weight`) except the bucket's `leader`, which has the smallest id."""
    members = config.with_buckets(distinct_sketches).select(
        "bucket", "id", _document_weight()
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("id").alias("leader")
    )
    colliding_members = salted_join(
        members, materialize(buckets.filter(col("size") > 1)), "bucket"
    )
    return materialize(
        colliding_members.filter(col("id") != col("leader")).drop("size")
    )


def _materialize_candidates(
    followers: DataFrame, distinct_sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Materialize the sketch and text of each document that shares a bucket, to avoid rescanning the corpus."""
    candidate_ids = followers.select(
        explode(array("id", "leader")).alias("id")
    ).distinct()
    sketches = Lookup.stored(
        distinct_sketches.join(candidate_ids, "id").select(
            "id", "text_hash", "n_shingles", "registers"
        )
    )
    candidates = texts.join(sketches.hinted(), ["id", "text_hash"])
    return materialize(candidates.dropDuplicates(["id", "text_hash"]).drop("text_hash"))


def _build_cluster_buckets(clusters: DataFrame) -> DataFrame:
    """Build a two-group bucket per cluster: its most central members, and those outside its largest component."""
    components = clusters.groupBy("bucket", "group").count().groupBy("bucket")
    largest = components.agg(
        count("*").alias("n"), F.max(struct("count", "group"))["group"].alias("largest")
    )
    members = clusters.withColumn("part", hash_salt("id"))
    members = Lookup.stored(largest.filter("n > 1")).join_by_part(
        members, ["bucket"], "part"
    )
    centrality_rank = row_number().over(
        Window.partitionBy("bucket").orderBy(desc("centrality"), xxhash64("id"))
    )
    central_members = members.withColumn("place", centrality_rank).filter(
        col("place") <= PANEL_SIZE
    )
    groups = enumerate(
        [central_members, members.filter(col("group") != col("largest"))]
    )
    leaders, outliers = (
        df.select("bucket", "id", _document_weight(), lit(group_id).alias("group"))
        for group_id, df in groups
    )
    return materialize(leaders.union(outliers))


def _find_dense_cluster_edges(
    dense_candidates: DataFrame, components: Lookup, config: SimilarityConfig
) -> DataFrame:
    """Return edges that connect all near duplicates in `dense_candidates`, regardless of how many bands they share."""
    clusters = Crowds.of(dense_candidates, config.shingle_sets, config.threshold)
    candidates = dense_candidates.drop("group")
    central_edges = materialize(
        _links(
            _build_cluster_buckets(clusters.circles),
            _with_component(candidates, components),
            config,
        )
    )
    components = Lookup.stored(
        smallest_reachable(central_edges.union(components.table))
    )
    members = clusters.rare.union(
        clusters.circles.select(*clusters.rare.columns)
    ).select("bucket", "id", _document_weight())
    return _links(
        _with_component(members, components, "group"),
        _with_component(candidates, components),
        config,
    ).union(central_edges)


def _find_follower_edges(
    followers: DataFrame,
    candidates: DataFrame,
    components: Lookup,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the edges between followers that the leader comparisons left in different `components`."""
    members = _with_component(followers, components, "group").withColumn(
        "part", hash_salt("id")
    )
    is_dense = ((count("*") > CROWD_SIZE) & (F.min("group") < F.max("group"))).alias(
        "is_crowded"
    )
    dense_buckets = Lookup.stored(
        members.groupBy("bucket").agg(is_dense).filter("is_crowded").select("bucket")
    )
    dense_groups = Lookup.stored(
        dense_buckets.join_by_part(members, ["bucket"], "part")
        .select("group")
        .distinct()
    )
    if (min_group := dense_groups.table.agg(F.min("group")).first()[0]) is None:
        return _links(
            members, _with_component(candidates, components), config, in_bands=True
        )

    dense_candidates = _with_component(candidates, components, "group").withColumn(
        "part", hash_salt("id")
    )
    dense_candidates = materialize(
        dense_groups.join_by_part(dense_candidates, ["group"], "part").drop("part")
    )
    # Put all dense cluster members in one group, so that within bands they are only compared with other documents.
    group_mapping = dense_groups.subset(
        lit(True), "group", lit(min_group).alias("crowd")
    )
    members = group_mapping.join_by_part(members, ["group"], "part", "left").withColumn(
        "group", coalesce("crowd", "group")
    )
    band_edges = _links(
        members, _with_component(candidates, components), config, in_bands=True
    )
    return band_edges.union(
        _find_dense_cluster_edges(dense_candidates, components, config)
    )


def find_near_duplicate_texts(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every document (`doc_id`, `text`).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle. Two texts are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    `component_id` is the smallest id in the connected component, and that document is marked as `kept`.

    Null texts and texts without words match nothing, and long texts are not truncated. Rows with a null id are
    dropped. Rows that share an id are deduplicated, keeping the one with the most shingles. Other columns are ignored.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"), sanitized_text()
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    rows = texts.withColumn("sketch", config.sketch_column()).select(
        "id", struct("sketch.*", "text_hash").alias("row")
    )
    sketches = materialize(
        rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")
    )
    distinct_sketches = collapse_duplicates(sketches)
    followers = _get_bucket_followers(distinct_sketches, config)
    candidates = _materialize_candidates(followers, distinct_sketches, texts)

    # Build one two-group bucket per leader: the leader itself, and its followers from all bands.
    follower_rows = followers.select(
        col("leader").alias("bucket"), "id", "weight"
    ).distinct()
    leader_rows = candidates.select(col("id").alias("bucket"), "id", _document_weight())
    leader_buckets = follower_rows.union(leader_rows).withColumn(
        "group", (col("id") == col("bucket")).cast("long")
    )
    leader_components = Lookup.stored(
        smallest_reachable(
            _links(
                leader_buckets, candidates.withColumn("component", col("id")), config
            )
        )
    )
    components = smallest_reachable(
        _find_follower_edges(followers, candidates, leader_components, config).union(
            leader_components.table
        )
    )
    labelled = expand_duplicates(
        sketches, distinct_sketches.select("id", "fingerprint", "size"), components
    )
    return labelled.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )
