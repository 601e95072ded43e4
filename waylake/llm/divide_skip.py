"""T-occurrence search over the inverted index of a size-bounded block of documents.

Implements DivideSkip (Li, Lu and Lu, ICDE 2008) with weighted posting lists. Shingles that occur
in exactly the same documents share one list, whose weight is the number of those shingles.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# Cost ratio from the paper. Sets the total weight of the long lists, which are probed, not merged.
_MU = 0.0085

WeightedList = tuple[list[int], int]


class ShingleSet(NamedTuple):
    """A set's ``size``, with the keys and weights of the posting lists shared with other sets."""

    size: int
    keys: Sequence[int]
    weights: Sequence[int]


def merge_skip(
    posting_lists: Sequence[WeightedList], threshold: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding ``(id, total weight)`` for each id that meets ``threshold``."""
    heap = [(ids[0], list_idx) for list_idx, (ids, _) in enumerate(posting_lists)]
    heapify(heap)
    while heap:
        min_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap)[1])
            weight += posting_lists[popped[-1]][1]
        if weight >= threshold:
            yield min_id, weight
            next_id = min_id + 1
        else:
            # Skip ids below the heap minimum: the popped lists alone cannot meet the threshold.
            while heap and weight + posting_lists[heap[0][1]][1] < threshold:
                popped.append(heappop(heap)[1])
                weight += posting_lists[popped[-1]][1]
            if not heap:
                return
            next_id = heap[0][0]
        for list_idx in popped:
            ids = posting_lists[list_idx][0]
            if ids[-1] >= next_id:
                heappush(heap, (ids[bisect_left(ids, next_id)], list_idx))


def divide_skip(
    posting_lists: Sequence[WeightedList],
    threshold: int,
    min_weight: Callable[[int], int],
) -> Iterator[int]:
    """Yield ids whose total weight meets ``min_weight(id)``, which must be >= ``threshold``."""
    short_lists = sorted(
        (entry for entry in posting_lists if entry[0]), key=lambda entry: len(entry[0])
    )
    if sum(weight for _, weight in short_lists) < threshold:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_MU * math.log2(len(short_lists[-1][0])) + 1)
    )
    long_lists, long_weight = [], 0
    while long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    for candidate, weight in merge_skip(short_lists, threshold - long_weight):
        slack = weight + long_weight - min_weight(candidate)
        for ids, list_weight in reversed(long_lists):
            if slack < 0:
                break
            if ids[-1] < candidate or ids[bisect_left(ids, candidate)] != candidate:
                slack -= list_weight
        if slack >= 0:
            yield candidate


def required_overlap(size: int, other_size: int, percent: int) -> int:
    """Return the minimum intersection size for a Jaccard similarity of at least ``percent``."""
    return -(-percent * (size + other_size) // (100 + percent))


class BlockIndex:
    """Inverted index over shingle sets, each identified by its position in ``sets``."""

    def __init__(self, sets: Sequence[ShingleSet], percent: int):
        self._sets, self._percent = sets, percent
        self._smallest = min(shingle_set.size for shingle_set in sets)
        self._lists = defaultdict(list)
        for set_id, shingle_set in enumerate(sets):
            for key in shingle_set.keys:
                self._lists[key].append(set_id)

    def all_links(self) -> Iterator[tuple[int, int]]:
        """Yield every pair of similar sets, lower id first. This empties the index."""
        for set_id in range(len(self._sets)):
            self._remove(set_id)
            yield from ((set_id, other_id) for other_id in self._search(set_id))

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Pair each connected component's first set with its other sets. This empties the index.

        Each match is removed from the index immediately and later used as a query. This finds every
        reachable set while keeping the cost of a near-duplicate cluster linear in its size.
        """
        visited = set()
        for root in range(len(self._sets)):
            if root in visited:
                continue
            self._remove(root)
            stack = [root]
            while stack:
                for set_id in self._search(stack.pop()):
                    self._remove(set_id)
                    visited.add(set_id)
                    stack.append(set_id)
                    yield root, set_id

    def _remove(self, set_id: int) -> None:
        for key in self._sets[set_id].keys:
            ids = self._lists[key]
            del ids[bisect_left(ids, set_id)]

    def _search(self, set_id: int) -> list[int]:
        query, percent = self._sets[set_id], self._percent
        min_candidate_size = max(self._smallest, -(-percent * query.size // 100))
        matches = divide_skip(
            [
                (self._lists[key], weight)
                for key, weight in zip(query.keys, query.weights)
            ],
            required_overlap(query.size, min_candidate_size, percent),
            lambda other_id: required_overlap(
                query.size, self._sets[other_id].size, percent
            ),
        )
        return list(matches)
