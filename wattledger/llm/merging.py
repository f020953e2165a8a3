"""Byte-pair encoding (BPE) merges for a single piece of any length, using a heap and a linked list."""

import os
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush

# Sentinel for a position whose symbol was removed by a merge, and for the boundaries of a piece.
REMOVED_SYMBOL = -1


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_merge_table(
    merges: Iterable[Sequence[int]], n_symbols: int
) -> list[dict[int, int]]:
    """Index (left, right, merged) triples as `table[left][right]`. The last entry is for `REMOVED_SYMBOL`."""
    table = [{} for _ in range(n_symbols + 1)]
    for left, right, merged in merges:
        table[left][right] = merged
    return table


def merge_in_place(symbols: list[int], table: list[dict[int, int]]) -> int:
    """Merge the lowest-ranked adjacent pair, leftmost first, until none is left. Return the number of merges.

    A merged symbol's id is also its rank. It takes the left position, and the right one becomes `REMOVED_SYMBOL`.
    """
    n = len(symbols)
    symbols.append(REMOVED_SYMBOL)
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))
    heap = [
        rank * n + pos
        for pos in range(n - 1)
        if (rank := table[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        merged, pos = divmod(heappop(heap), n)
        second_pos = next_pos[pos]
        if table[symbols[pos]].get(symbols[second_pos]) != merged:
            continue
        symbols[pos], symbols[second_pos] = merged, REMOVED_SYMBOL
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        n_merges += 1
        if (rank := table[symbols[left]].get(merged)) is not None:
            heappush(heap, rank * n + left)
        if (rank := table[merged].get(symbols[right])) is not None:
            heappush(heap, rank * n + pos)
    return n_merges
