"""Byte-pair merging of one word with a heap and a linked list."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush


def merge_pairs(parts: Sequence, rank: Callable) -> list:
    """Merge neighbouring ``parts`` (all str or all bytes) until no pair has a rank.

    ``rank(joined)`` gives the merge order of a joined pair, or None.  The
    lowest rank merges first, the leftmost of equal ones.  A heap holds the
    candidate pairs and two index lists link the parts still alive, so a
    word of n parts takes O(n log n) steps however long it is.  A pair that
    has changed since it was pushed is recognised by its length and skipped.
    """
    parts = list(parts)
    n = len(parts)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        joined = parts[i] + parts[i + 1]
        order = rank(joined)
        if order is not None:
            heap.append((order, i, len(joined)))
    heapify(heap)
    while heap:
        _, i, size = heappop(heap)
        left = parts[i]
        j = after[i]
        if left is None or j == n or len(left) + len(parts[j]) != size:
            continue
        left = parts[i] = left + parts[j]
        parts[j] = None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            joined = left + parts[k]
            order = rank(joined)
            if order is not None:
                heappush(heap, (order, i, len(joined)))
        h = before[i]
        if h >= 0:
            joined = parts[h] + left
            order = rank(joined)
            if order is not None:
                heappush(heap, (order, h, len(joined)))
    return [p for p in parts if p is not None]


class BoundedCache(dict):
    """Remembers ``make(word)`` for the words used last.

    Once ``limit`` words are held they become the older generation, from which
    words still in use move back.  So at most twice that many stay in a
    worker's memory; results never depend on it.
    """

    def __init__(self, make: Callable, limit: int = 100_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value
