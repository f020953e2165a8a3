"""Tests for building the lookup requests that a block of documents sends to a sharded weight table."""

import tracemalloc

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import sort_hashes
from wattledger.llm.packing import (
    pack_signed,
    pack_small,
    unpack_signed,
    unpack_small,
    unpack_sorted,
)
from wattledger.llm.sharded_weights import KEY_BITS, ExplodedKeys, _build_shard_requests


def test_shard_requests_cover_all_keys_with_bounded_peak_memory():
    keys = np.random.default_rng(0).integers(1 << KEY_BITS, size=(5, 3, 50_000))
    exploded = (
        ExplodedKeys(batch_keys, np.full(100, 500), np.zeros(100))
        for batch_keys in keys
    )
    batches = [pa.record_batch({"text": [""] * 100, "_row": range(100)})] * len(keys)
    tracemalloc.start()
    try:
        requests = _build_shard_requests(
            batches, lambda _: next(exploded), screen=np.array([-1]), shard_bits=5
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        np.concatenate(list(unpack_sorted(requests["keys"]))), np.unique(keys)
    )
    assert peak_bytes < 3 * keys.nbytes


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([3, 1 << 61, 2, -5, 3, 0, (1 << 61) - 1, 1])
    sorted_hashes, order = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()


def test_packing_round_trips_mixed_small_and_large_values():
    segments = [
        [0, 255, 256, -1],
        [(1 << 32) - 2, (1 << 32) - 1, 1 << 32, 7],
        [-(1 << 63)],
    ]
    values = np.concatenate(segments)
    offsets = np.array([0, 4, 8, 9])
    assert [
        segment.tolist() for segment in unpack_small(pack_small(values, offsets))
    ] == segments
    assert [
        segment.tolist()
        for segment in unpack_signed(pa.array(pack_signed(values, offsets)))
    ] == segments
