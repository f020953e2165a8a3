"""Join the n-grams of all documents to a sharded weight table, and sum the matched weights per document.

The texts are never shuffled, and n-grams are never exploded into individual rows:

1. A scan splits its documents into blocks. A size-capped Bloom filter drops the n-grams that cannot be in the
   table. Each block sends one compressed row per shard: an inverted index from that shard's n-grams to documents.
2. Each shard joins those requests to its part of the table, and returns one partial sum per document. It is
   replicated for each batch of blocks, so neither a frequent n-gram nor a large corpus increases the task size.
3. The partial sums are aggregated per block.

The requests are larger than the texts, so a large corpus is processed in several passes, each of which frees its
shuffle files before the next begins. The table is bucketed, and is only shuffled when it has to be replicated.

Weights are stored in fixed point, so a text's total does not depend on the block it was assigned to.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from wattledger.llm.arrays import run_ids, release_memory, run_bounds, sort_hashes
from wattledger.llm.packing import (
    pack,
    pack_signed,
    pack_sorted,
    unpack,
    unpack_signed,
    unpack_sorted,
)
from wattledger.llm.selection import MAX_BUCKETS_SETTING
from wattledger.llm.staging import KEY_BITS, SHARDS_PER_TASK, StagingArea, Step
from wattledger.llm.texts import SLICE_BYTES, split_text_batches, sanitized_text
from wattledger.partitions import target_task_count
from wattledger.scratch import materialize, shuffles_freed
from wattledger.sources.folders import small_batches

UNIT = 2.0**-20
SHARD_ENTRIES = 400_000
# Entries per 64-bit word of the Bloom filter, and its 32 MB size cap. Past the cap, only the false positive rate grows.
ENTRIES_PER_WORD, MAX_SCREEN_BITS = 5, 22
SLICES_PER_BLOCK = 5
# Sorting needs several times the keys' memory, so a block sorts them in 2 ** RANGE_BITS key ranges, one at a time.
RANGE_BITS = 3
# Shards are replicated so that each replica serves about this many bytes of text.
TEXT_BYTES_PER_TASK = 64 << 20
# Every pass scans the corpus and the table, so the number of passes is capped. Past the cap, they get larger instead.
TEXT_BYTES_PER_WAVE, MAX_WAVES = 96 << 20, 7


class ExplodedKeys(NamedTuple):
    """N-gram `keys` (one column per position), with each text's position count (`lengths`) and initial sum (`start`)."""

    keys: np.ndarray
    lengths: np.ndarray
    start: np.ndarray


def _bits_needed(count: float) -> int:
    return math.ceil(math.log2(max(count, 1)))


def _shard_bounds(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the offset of each shard in the sorted keys. A key's highest bits are its shard id."""
    return np.searchsorted(
        keys, np.arange((1 << shard_bits) + 1) << KEY_BITS - shard_bits
    )


def _bloom_masks(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each key sets in its Bloom filter word."""
    return reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in range(0, 24, 6))
    )


def _build_inverted_index(
    keys: list[np.ndarray], rows: list[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their postings, both sorted. A posting is encoded as key rank * `n_rows` + row."""
    sorted_keys, order = sort_hashes(np.concatenate(keys))
    bounds = run_bounds(sorted_keys)
    postings = run_ids(np.diff(bounds))
    postings *= n_rows
    postings += np.concatenate(rows)[order]
    postings.sort(kind="stable")
    return sorted_keys[bounds[:-1]], postings


def _prefilter_keys(
    exploded: ExplodedKeys, first_row: int, screen: np.ndarray, range_bits: int
) -> Iterator[tuple]:
    """Yield (key range id, keys, row indices) for the keys that pass the Bloom filter `screen`."""
    rows = (run_ids(exploded.lengths) + first_row).astype(
        np.min_scalar_type(first_row + len(exploded.lengths))
    )
    for keys in exploded.keys:
        may_match = (
            _bloom_masks(keys) & ~screen[keys >> KEY_BITS - _bits_needed(len(screen))]
            == 0
        )
        range_ids = (keys >> KEY_BITS - range_bits).astype(np.uint8)
        for range_id in range(1 << range_bits):
            selected = np.flatnonzero(may_match & (range_ids == range_id))
            yield range_id, keys[selected], rows[selected]


def _build_shard_requests(
    slices: Sequence[pa.RecordBatch],
    explode_fn: Callable,
    screen: np.ndarray,
    shard_bits: int,
) -> pa.Table:
    """Build a block's lookup requests, one per shard. One of them also holds the block's `rows`, without the text."""
    range_bits = min(RANGE_BITS, shard_bits)
    keys = defaultdict(list)
    rows = defaultdict(list)
    metadata_batches = []
    n_rows = 0
    for batch in slices:
        exploded = explode_fn(batch["text"])
        for range_id, range_keys, range_rows in _prefilter_keys(
            exploded, n_rows, screen, range_bits
        ):
            keys[range_id].append(range_keys)
            rows[range_id].append(range_rows)
        metadata = batch.drop_columns(["text", "_row"]).append_column(
            "length", pa.array(exploded.lengths)
        )
        metadata_batches.append(
            metadata.append_column("total", pa.array(exploded.start))
        )
        n_rows += len(batch)
        del exploded
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), metadata_batches[0].schema
    ) as stream:
        stream.write(pa.Table.from_batches(metadata_batches))

    packed_keys = []
    packed_postings = []
    shards_per_range = 1 << shard_bits - range_bits
    for range_id in range(1 << range_bits):
        distinct_keys, postings = _build_inverted_index(
            keys.pop(range_id), rows.pop(range_id), n_rows
        )
        bounds = _shard_bounds(distinct_keys, shard_bits)[
            range_id * shards_per_range : (range_id + 1) * shards_per_range + 1
        ]
        packed_keys += pack_sorted(distinct_keys, bounds)
        packed_postings += pack_sorted(
            postings, np.searchsorted(postings, bounds * n_rows)
        )
    block_id = slices[0]["_row"][0].as_py()
    shards = range(1 << shard_bits)
    metadata_shard = hash((block_id, n_rows)) % len(shards)
    return pa.table(
        {
            "block": [block_id] * len(shards),
            "shard": list(shards),
            "n_rows": [n_rows] * len(shards),
            "keys": packed_keys,
            "uses": packed_postings,
            "rows": [
                sink.getvalue().to_pybytes() if shard == metadata_shard else None
                for shard in shards
            ],
        }
    )


def _lookup_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each request's keys in the shard, and return the `sums` of the matched weights per row."""
    # Append a sentinel larger than any key, so that every search result is a valid index.
    shard_keys = np.concatenate([*unpack_sorted(shard["keys"]), [1 << KEY_BITS]])
    weights = np.concatenate([*unpack_signed(shard["weights"]), [0]])
    sums = []
    unpacked = zip(
        unpack_sorted(requests["keys"]),
        unpack_sorted(requests["uses"]),
        requests["n_rows"].to_pylist(),
    )
    for keys, postings, n_rows in unpacked:
        indices, (rank, row) = np.searchsorted(shard_keys, keys), np.divmod(
            postings, n_rows
        )
        matched_weights = weights[indices] * (shard_keys[indices] == keys)
        sums += pack(
            np.bincount(row, matched_weights[rank - rank[:1]], n_rows).astype(np.int64),
            [0, n_rows],
        )
    release_memory()
    return requests.select(["block", "rows"]).append_column(
        "sums", pa.array(sums, pa.binary())
    )


def _sum_responses(replies: pa.Table) -> pa.Table:
    rows = pa.ipc.open_stream(replies["rows"].drop_null()[0].as_py()).read_all()
    totals = rows["total"].to_numpy() + UNIT * sum(unpack(replies["sums"]))
    return rows.drop_columns("total").append_column("total", pa.array(totals))


def build_weights_step(n_entries: int) -> Step:
    """Return the staging step for a weight table of about `n_entries` entries."""
    return Step.of("weights", 1 << _bits_needed(n_entries / SHARD_ENTRIES))


def build_weight_chunks(step: Step, keys: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Pack table entries into chunks for the step from `build_weights_step`. Keys are 62-bit hashes; duplicates add up."""
    keys, order = sort_hashes(keys)
    quantized = np.rint(weights[order] / UNIT).astype(np.int64)
    shard_bits = _bits_needed(step.shards)
    bounds = np.unique(_shard_bounds(keys, shard_bits))
    shard_ids = keys[bounds[:-1]] >> KEY_BITS - shard_bits
    return step.addressed(
        shard_ids, pack_sorted(keys, bounds), pack_signed(quantized, bounds)
    )


@dataclass(frozen=True)
class ShardedWeights:
    """A weight table stored as 2 ** `shard_bits` `shards`, with a broadcast Bloom filter (`screen`) of all its keys."""

    shards: DataFrame
    shard_bits: int
    screen: Broadcast

    @classmethod
    def store(
        cls, staging: StagingArea, n_entries: int, location: str
    ) -> "ShardedWeights":
        """Merge the chunks staged for `build_weights_step(n_entries)` into a bucketed table in a new directory."""
        spark = staging.spark
        step = build_weights_step(n_entries)
        shard_bits = _bits_needed(step.shards)
        bloom_bits = max(
            min(_bits_needed(n_entries / ENTRIES_PER_WORD), MAX_SCREEN_BITS), shard_bits
        )

        def merge_chunks(chunks: pa.Table) -> pa.Table:
            keys, quantized = (
                pc.list_element(chunks["columns"], column) for column in (0, 1)
            )
            keys, order = sort_hashes(np.concatenate(list(unpack_sorted(keys))))
            starts = run_bounds(keys)[:-1]
            keys = keys[starts]
            weights = np.add.reduceat(
                np.concatenate(list(unpack_signed(quantized)))[order], starts
            )
            bloom_filter = np.zeros(1 << bloom_bits - shard_bits, np.int64)
            bounds = np.array([0, len(keys)])
            np.bitwise_or.at(
                bloom_filter,
                (keys >> KEY_BITS - bloom_bits) % len(bloom_filter),
                _bloom_masks(keys),
            )
            packed = {
                "keys": pack_sorted(keys, bounds),
                "weights": pack_signed(weights, bounds),
            }
            return pa.table(
                {
                    "shard": keys[:1] >> KEY_BITS - shard_bits,
                    **packed,
                    "screen": [bloom_filter.tobytes()],
                }
            )

        schema = "shard long, keys binary, weights binary, screen binary"
        table_name = f"weights_{uuid.uuid4().hex}"
        n_buckets = max(
            step.shards // SHARDS_PER_TASK, min(step.shards, target_task_count(spark))
        )
        n_buckets = min(n_buckets, int(spark.conf.get(MAX_BUCKETS_SETTING)))
        spark.createDataFrame([], schema).limit(0).write.bucketBy(
            n_buckets, "shard"
        ).saveAsTable(table_name, "parquet", path=location)
        try:
            with shuffles_freed(spark):
                for grouped_chunks in staging.take_shards(step):
                    grouped_chunks.applyInArrow(merge_chunks, schema).write.insertInto(
                        table_name
                    )
            shards = spark.table(table_name)
        finally:
            # The table is external, so dropping it keeps the data files.
            spark.sql(f"DROP TABLE {table_name}")
        bloom_parts = np.zeros((step.shards, 1 << bloom_bits - shard_bits), np.int64)
        for shard, bloom_bytes in shards.select("shard", "screen").toLocalIterator():
            bloom_parts[shard] = np.frombuffer(bloom_bytes, np.int64)
        return cls(
            shards.drop("screen"),
            shard_bits,
            spark.sparkContext.broadcast(bloom_parts.ravel()),
        )

    def totals(
        self,
        docs: DataFrame,
        keep_cols: Sequence[str],
        explode_fn: Callable[[pa.Array], ExplodedKeys],
    ) -> DataFrame:
        """Materialize each row's `keep_cols`, the `length` of its exploded `text` and its `total` weight."""
        size = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
        )
        n_passes = min(1 + size // TEXT_BYTES_PER_WAVE, MAX_WAVES)
        pass_id = pmod(xxhash64(*keep_cols, "text"), lit(n_passes))
        with shuffles_freed(docs.sparkSession), small_batches(
            docs.sparkSession, SLICE_BYTES
        ):
            results = (
                self._totals(
                    docs.filter(pass_id == n), size // n_passes, keep_cols, explode_fn
                )
                for n in range(n_passes)
            )
            return reduce(DataFrame.union, map(materialize, results))

    def _totals(
        self, docs: DataFrame, size: int, keep_cols: Sequence[str], explode_fn: Callable
    ) -> DataFrame:
        """Compute `totals` for a single pass over about `size` bytes of text."""
        bloom_filter = self.screen
        shard_bits = self.shard_bits

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slices in batched(split_text_batches(batches), SLICES_PER_BLOCK):
                yield from _build_shard_requests(
                    slices, explode_fn, bloom_filter.value, shard_bits
                ).to_batches()
                release_memory()

        # A pass keeps only a fraction of each partition, so coalesce partitions to fill each task's blocks.
        n_tasks = max(
            math.ceil(size / TEXT_BYTES_PER_TASK),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        # Sort deterministically so that a retried task produces the same blocks.
        rows = (
            docs.select(*keep_cols, sanitized_text())
            .coalesce(n_tasks)
            .sortWithinPartitions(xxhash64(*keep_cols, "text"))
        )
        schema = (
            "block long, shard long, n_rows long, keys binary, uses binary, rows binary"
        )
        requests = rows.withColumn("_row", monotonically_increasing_id()).mapInArrow(
            build_requests, schema
        )
        shards, group_cols = self.shards, ["shard"]
        if (n_batches := 1 + size // (TEXT_BYTES_PER_TASK << shard_bits)) > 1:
            requests = requests.withColumn(
                "batch", pmod(F.hash("block"), lit(n_batches))
            )
            shards = shards.withColumn(
                "batch", explode(sequence(lit(0), lit(n_batches - 1)))
            )
            group_cols.append("batch")
        cogrouped = requests.groupBy(*group_cols).cogroup(shards.groupBy(*group_cols))
        responses = cogrouped.applyInArrow(
            _lookup_weights, "block long, rows binary, sums binary"
        ).groupBy("block")
        return responses.applyInArrow(
            _sum_responses,
            ", ".join([*map(" ".join, rows.dtypes[:-1]), "length long, total double"]),
        )
