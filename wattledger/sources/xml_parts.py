"""Executor-side helpers for a workbook's XML parts, which may decompress to a thousand times the file size.

Parts of any size are parsed incrementally, and unselected elements are discarded immediately. Only data that cannot
be streamed stays in memory: the current tag, its text, its ancestors and the parser's interned names.
"""

import zlib
from bisect import bisect_right
from collections.abc import Collection, Iterable, Iterator
from typing import BinaryIO
from xml.parsers import expat

_CHUNK_BYTES = 1 << 16
_BLOCK_BYTES, _UNPACKED_BYTES = 1 << 18, 32 << 20


def estimate_memory_bytes(texts: Collection[str]) -> int:
    """Return an upper bound on the memory used by the strings, in bytes."""
    return 4 * sum(map(len, texts)) + 128 * len(texts)


class Outline(dict):
    """The elements to parse from a part, as a tree of element names without namespace prefixes."""

    __slots__ = ("has_text", "reported_as")

    def __init__(self, elements: Iterable[str] = (), texts: Iterable[str] = ()):
        """Build the tree from the paths to emit (`elements`) and the paths that supply their text (`texts`)."""
        self.reported_as, self.has_text = None, False
        for path in elements:
            self._at(path).reported_as = path.rpartition("/")[2]
        for path in texts:
            self._at(path).has_text = True

    def _at(self, path: str) -> "Outline":
        name, _, rest = path.partition("/")
        child = self.setdefault(name, Outline())
        return child._at(rest) if rest else child


def read_elements(
    stream: BinaryIO, outline: Outline, memory_limit: int
) -> Iterator[tuple[str, dict[str, str], str]]:
    """Yield (name, attributes, text collected since the previous element) as each element in the outline closes.

    Raises `MemoryError` if the buffered data exceeds approximately `memory_limit` bytes.
    """
    skip_node, node, stack, text_buffer, completed = Outline(), outline, [], [], []

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        nonlocal node
        child = (
            node[name] if name in node else node.get(name.rpartition(":")[2], skip_node)
        )
        stack.append((node, child.reported_as and attributes))
        node = child

    def handle_end(_: str) -> None:
        nonlocal node
        name = node.reported_as
        node, attributes = stack.pop()
        if name:
            completed.append((name, attributes, "".join(text_buffer)))
            text_buffer.clear()

    def handle_text(text: str) -> None:
        if node.has_text:
            text_buffer.append(text)

    def reject_doctype(*_) -> None:
        raise ValueError("a part declares a document type, which the format forbids")

    parser = expat.ParserCreate()
    parser.buffer_text, parser.StartDoctypeDeclHandler = True, reject_doctype
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (handle_start, handle_end, handle_text)
    bytes_read = last_check_offset = 0
    while True:
        chunk = stream.read(_CHUNK_BYTES)
        parser.Parse(chunk, not chunk)
        yield from completed
        completed.clear()
        if not chunk:
            return
        bytes_read += len(chunk)
        # The memory check is linear in the number of buffered items, so parse at least that many bytes between checks.
        if bytes_read - last_check_offset >= max(
            len(text_buffer) + len(parser.intern), _CHUNK_BYTES
        ):
            partial_tag_bytes, open_tag_bytes = (
                bytes_read - parser.CurrentByteIndex,
                estimate_memory_bytes([max(["", *parser.intern], key=len)]),
            )
            if (
                4 * partial_tag_bytes
                + open_tag_bytes * len(stack)
                + 2 * estimate_memory_bytes(parser.intern)
                + estimate_memory_bytes(text_buffer)
                > memory_limit
            ):
                raise MemoryError(
                    "one of its tags or texts is too long, or its tags are too deep or too varied"
                )
            last_check_offset = bytes_read


class CompressedStrings:
    """An indexed sequence of any number of XML strings, compressed in memory to roughly their size on disk."""

    def __init__(self, texts: Iterable[str]):
        self._packed = bytearray()
        self._offsets = [0]
        self._firsts = [0]
        self._last = []
        self._unpacked = {}
        self._unpacked_size = 0
        block_size = 0
        for text in texts:
            self._last.append(text)
            if (block_size := block_size + 4 * len(text) + 64) >= _BLOCK_BYTES:
                self._packed += zlib.compress("\0".join(self._last).encode())
                self._offsets.append(len(self._packed))
                self._firsts.append(self._firsts[-1] + len(self._last))
                self._last, block_size = [], 0

    def __getitem__(self, index: int) -> str:
        if index >= self._firsts[-1]:
            return self._last[index - self._firsts[-1]]
        if index < 0:
            raise IndexError(f"there is no text {index}")
        block = bisect_right(self._firsts, index) - 1
        if block not in self._unpacked:
            if self._unpacked_size > _UNPACKED_BYTES:
                self._unpacked, self._unpacked_size = {}, 0
            compressed = self._packed[self._offsets[block] : self._offsets[block + 1]]
            self._unpacked[block] = zlib.decompress(compressed).decode().split("\0")
            self._unpacked_size += estimate_memory_bytes(self._unpacked[block])
        return self._unpacked[block][index - self._firsts[block]]
