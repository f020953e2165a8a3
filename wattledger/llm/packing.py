"""Compress segments of integer arrays into bytes, so that one shuffle row can hold many thousands of values."""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Header of a `pack_small` segment: bytes per value, then the number of values.
_HEADER_FORMAT = "<BI"


def pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each segment of 64-bit values one byte plane at a time, since each plane has its own distribution."""
    planes = values.view(np.uint8).reshape(len(values), 8)
    compressor = zstandard.ZstdCompressor(level=1)
    segments = []
    for start, stop in zip(offsets, offsets[1:]):
        stream = compressor.compressobj(size=planes[start:stop].size)
        chunks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in np.ascontiguousarray(planes[start:stop].T)
        ]
        segments.append(b"".join([*chunks, stream.flush()]))
    return segments


def unpack(packed: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Decode the segments encoded by `pack`."""
    decompressor = zstandard.ZstdDecompressor()
    for segment in packed.to_pylist():
        planes = np.frombuffer(decompressor.decompress(segment), np.uint8).reshape(
            8, -1
        )
        yield np.ascontiguousarray(planes.T).view(np.int64).ravel()


def pack_small(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Like `pack`, but for values that mostly fit in four bytes.

    Larger values are replaced with a zero sentinel and appended to their segment at full width.
    """
    values = values.view(np.uint64)
    compressor = zstandard.ZstdCompressor(level=1)
    segments = []
    is_large = values >= (1 << 32) - 1
    small_values = (values.astype(np.uint32) + 1) * ~is_large
    width = max(int(small_values.max(initial=0)).bit_length() + 7 >> 3, 1)
    planes = np.ascontiguousarray(small_values.view(np.uint8).reshape(-1, 4).T[:width])
    for start, stop in zip(offsets, offsets[1:]):
        overflow = values[start:stop][is_large[start:stop]].tobytes()
        stream = compressor.compressobj(size=planes[:, start:stop].size + len(overflow))
        chunks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes[:, start:stop]
        ]
        header = struct.pack(_HEADER_FORMAT, width, stop - start)
        segments.append(
            b"".join([header, *chunks, stream.compress(overflow), stream.flush()])
        )
    return segments


def unpack_small(packed: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Decode the segments encoded by `pack_small`."""
    decompressor = zstandard.ZstdDecompressor()
    for segment in packed:
        width, length = struct.unpack_from(_HEADER_FORMAT, segment)
        data = decompressor.decompress(segment[struct.calcsize(_HEADER_FORMAT) :])
        values = np.zeros(length, np.int64)
        for byte_index in range(width):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, length, byte_index * length
            )
        values -= 1
        if overflow := data[width * length :]:
            values[values < 0] = np.frombuffer(overflow, np.int64)
        yield values


def pack_signed(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Zigzag-encode signed values so that their high bytes stay zero, then compress them with `pack_small`."""
    return pack_small(values << 1 ^ values >> 63, offsets)


def unpack_signed(packed: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Decode the segments encoded by `pack_signed`."""
    return (
        (zigzag.view(np.uint64) >> 1).view(np.int64) ^ -(zigzag & 1)
        for zigzag in unpack_small(packed.to_pylist())
    )


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Delta-encode each segment of ascending values, then compress it with `pack`."""
    starts = offsets[offsets < len(values)]
    deltas = np.diff(values, prepend=0)
    deltas[starts] = values[starts]
    return pack(deltas, offsets)


def unpack_sorted(packed: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Decode the segments encoded by `pack_sorted`."""
    return map(np.cumsum, unpack(packed))
