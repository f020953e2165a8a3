"""Join the n-grams of all documents to a count table sharded by n-gram, and aggregate the counts per document.

One row per n-gram would shuffle about twenty times the corpus size, so the join is pre-aggregated and columnar:

1. Documents are hash-partitioned into blocks of a few megabytes. Each block is exploded into its distinct n-grams
   and sends one compressed request row to each shard. A frequent n-gram costs only one entry per block.
2. Each shard sums its requests into its partition of the count table and returns the counts in request order.
3. Each block is cogrouped with its replies, and the counts are aggregated per document.

With a very large number of shards, each request would shrink to a single n-gram. Requests are then routed in several
hops: a relay merges the requests from a group of blocks to a range of shards and forwards them as a single sender.

A block's n-grams do not depend on its row order, so any stage can be recomputed after a failure.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm.arrays import lengths_to_offsets, release_memory, run_bounds
from wattledger.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from wattledger.partitions import target_partition_count

BLOCK_BYTES = 6 << 20
# Maximum number of request rows that a block or relay splits its n-grams into.
MAX_FAN_OUT = 10_000

_REQUEST_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)
_REPLY_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "values": pa.binary()}
)


def _build_requests(
    sender_id: int, routing_keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Split sorted routing keys and their counts into one request per key range of width `span`."""
    offsets = run_bounds(routing_keys // span)
    shards = routing_keys[offsets[:-1]] // span
    return pa.table(
        [
            [sender_id] * len(shards),
            shards,
            pack_sorted(routing_keys, offsets),
            pack(counts, offsets),
        ],
        _REQUEST_SCHEMA,
    )


class _MergedRequests:
    """A batch of requests merged into sorted distinct routing keys (`places`) and their summed `counts`."""

    def __init__(self, requests: pa.Table):
        key_arrays = list(unpack_sorted(requests["gaps"]))
        self._senders = requests.select(["block", "shard"])
        self._bounds = lengths_to_offsets(list(map(len, key_arrays)))
        self.places, self._entries = np.unique(
            np.concatenate(key_arrays), return_inverse=True
        )
        self.counts = np.bincount(
            self._entries, np.concatenate(list(unpack(requests["counts"])))
        ).astype(np.int64)

    def reply(self, values: np.ndarray) -> pa.Table:
        """Build one reply per request, containing the values for the keys it requested."""
        return pa.table(
            [*self._senders.columns, pack(values[self._entries], self._bounds)],
            _REPLY_SCHEMA,
        )


def _answer(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.reply(merged.counts)


def _decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode one sender's replies into an array of values in routing key order."""
    return np.concatenate(
        [np.empty(0, np.int64), *unpack(replies.sort_by("shard")["values"])]
    )


@dataclass(frozen=True)
class NgramJoin:
    """The partitioning of an n-gram join, and the function that explodes a block into keys from 0 to 2 ** 62."""

    explode: Callable[[pa.Table], np.ndarray]
    blocks: int
    shards: int
    relays: int

    @classmethod
    def sized_for(
        cls, docs: DataFrame, explode: Callable[[pa.Table], np.ndarray]
    ) -> "NgramJoin":
        """Size the join from the total bytes of `text`, so that block and shard sizes do not grow with the corpus."""
        total_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
        )
        n_blocks = target_partition_count(docs.sparkSession, total_bytes / BLOCK_BYTES)
        # Use a prime shard count. A key's shard is the remainder, and its slot within the shard is the quotient.
        n_shards = next(
            n
            for n in count(n_blocks)
            if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
        )
        return cls(
            explode,
            n_blocks,
            n_shards,
            next(n for n in count() if MAX_FAN_OUT ** (n + 1) >= n_shards),
        )

    @property
    def _fan_out(self) -> int:
        return math.ceil(self.shards ** (1 / (self.relays + 1)))

    def _span(self, remaining_hops: int = 0) -> int:
        """Return the width of the key range that a request covers with `remaining_hops` relay hops left."""
        return ((1 << 62) // self.shards + 1) * min(
            self._fan_out**remaining_hops, self.shards
        )

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Convert n-gram keys to routing keys, which sort by shard and then by slot."""
        slots, routing_keys = np.divmod(keys, self.shards)
        routing_keys *= self._span()
        routing_keys += slots
        return routing_keys

    def _blocks(self, rows: DataFrame) -> GroupedData:
        return rows.withColumn(
            "block", pmod(xxhash64(*rows.columns), lit(self.blocks))
        ).groupBy("block")

    def _route(self, requests: DataFrame, remaining_hops: int) -> DataFrame:
        """Route requests to their shards through `remaining_hops` relay hops and return the replies."""
        if not remaining_hops:
            return requests.groupBy("shard").applyInArrow(
                _answer, from_arrow_schema(_REPLY_SCHEMA)
            )
        fan_out = self._fan_out

        def forward_requests(batch: pa.Table) -> pa.Table:
            merged = _MergedRequests(batch)
            return _build_requests(
                batch["block"][0].as_py() // fan_out,
                merged.places,
                merged.counts,
                self._span(remaining_hops - 1),
            )

        def distribute_replies(batch: pa.Table, replies: pa.Table) -> pa.Table:
            return _MergedRequests(batch).reply(_decode_replies(replies))

        def group_by_relay(
            df: DataFrame, block_expr: str, shard_expr: str
        ) -> GroupedData:
            return df.withColumns(
                {"blocks": expr(block_expr), "shards": expr(shard_expr)}
            ).groupBy("blocks", "shards")

        grouped_requests = group_by_relay(requests, f"block div {fan_out}", "shard")
        replies = self._route(
            grouped_requests.applyInArrow(
                forward_requests, from_arrow_schema(_REQUEST_SCHEMA)
            ),
            remaining_hops - 1,
        )
        cogrouped = grouped_requests.cogroup(
            group_by_relay(replies, "block", f"shard div {fan_out}")
        )
        return cogrouped.applyInArrow(
            distribute_replies, from_arrow_schema(_REPLY_SCHEMA)
        )

    def with_own_counts(
        self, rows: DataFrame, total: Callable, schema: str
    ) -> DataFrame:
        """Join each n-gram to its occurrence count across all of `rows`, and aggregate each block with `total`.

        `total(block, indices, counts)` returns the result rows for a block. `indices` has the same shape as the
        block's n-grams and holds each one's index into `counts`; equal n-grams share an index.
        """

        def request_counts(block: pa.Table) -> pa.Table:
            routing_keys = np.sort(self._places(self.explode(block)), axis=None)
            offsets = run_bounds(routing_keys)
            return _build_requests(
                block["block"][0].as_py(),
                routing_keys[offsets[:-1]],
                np.diff(offsets),
                self._span(self.relays),
            )

        def aggregate_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            routing_keys = self._places(self.explode(block))
            order = np.argsort(routing_keys, axis=None)
            offsets = run_bounds(routing_keys.ravel()[order])
            indices = np.empty(routing_keys.shape, np.int32)
            indices.ravel()[order] = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            del routing_keys, order, offsets
            totals = total(block, indices, _decode_replies(replies))
            release_memory()
            return totals

        blocks = self._blocks(rows)
        replies = self._route(
            blocks.applyInArrow(request_counts, from_arrow_schema(_REQUEST_SCHEMA)),
            self.relays,
        )
        return blocks.cogroup(replies.groupBy("block")).applyInArrow(
            aggregate_block, schema
        )
