"""Set operations on posting lists: ascending sequences of distinct ids.

All operations use galloping (exponential) search: probe ahead in doubling steps, then binary search. Skipping or
copying a run of n ids takes about 2 log n comparisons, so combining a short list with a long one is cheap.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Sequence

Postings = Sequence[int]


def galloping_search(ids: Postings, target: int, start: int = 0) -> int:
    """Return the first index at or after ``start`` whose id is at least ``target``, or ``len(ids)`` if none is."""
    probe, step = start, 1
    while probe < len(ids) and ids[probe] < target:
        start = probe + 1
        probe = probe + step
        step = 2 * step
    return bisect_left(ids, target, start, min(probe, len(ids)))


def union(posting_lists: Iterable[Postings]) -> list[int]:
    """Return the union by k-way merge. Each step copies ids from the list with the smallest head, up to the next."""
    cursors = sorted(
        (ids[0], list_index, 0, ids)
        for list_index, ids in enumerate(posting_lists)
        if ids
    )
    merged = []
    while cursors:
        _, list_index, start, ids = heapq.heappop(cursors)
        stop = galloping_search(ids, cursors[0][0], start) if cursors else len(ids)
        merged += ids[start:stop]
        # Deduplicate: if another list has the same head, skip it here and let that list emit it.
        stop = max(stop, start + 1)
        if stop < len(ids):
            heapq.heappush(cursors, (ids[stop], list_index, stop, ids))
    return merged


def difference(ids: Postings, other_ids: Postings) -> list[int]:
    """Return the ids that are not in ``other_ids``, advancing the two cursors alternately."""
    result, start, other_pos = [], 0, 0
    while start < len(ids):
        other_pos = galloping_search(other_ids, ids[start], other_pos)
        stop = (
            galloping_search(ids, other_ids[other_pos], start)
            if other_pos < len(other_ids)
            else len(ids)
        )
        result += ids[start:stop]
        start = max(stop, start + 1)
    return result


def intersection(ids: Postings, other_ids: Postings) -> list[int]:
    """Return the ids that are in both lists."""
    return difference(ids, difference(ids, other_ids))
