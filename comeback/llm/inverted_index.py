"""T-occurrence search over one shard of an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from fractions import Fraction
from itertools import pairwise

import numpy as np

from comeback.llm.arrays import offsets_to_row_indices, run_offsets

# Cost of a binary search probe relative to a heap operation, taken from the paper.
PROBE_COST = 0.0085

# Documents per page. The heap orders posting lists by page, so that one step merges a run of postings.
PAGE = 512

NOBODY = np.empty(0, np.int64)


class InvertedIndex:
    """Maps each shingle in a shard to a sorted posting list of the documents that contain it."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        """Index a ragged array of shingles. ``sizes`` also counts the shingles unique to each document."""
        order = np.argsort(shingles, kind="stable")
        self._sizes = sizes
        self._bounds = run_offsets(shingles[order])
        self._shingles = shingles[order[self._bounds[:-1]]]
        self._postings = offsets_to_row_indices(offsets)[order]
        # Encode all (list, document) pairs in one sorted array, so that a lookup is a single binary search.
        self._entries = (
            offsets_to_row_indices(self._bounds) * len(sizes) + self._postings
        )
        # Shingles from a shared passage have identical posting lists. Use only the first, weighted by their count.
        packed, seen = self._postings.tobytes(), {}
        posting_lists = (
            packed[start:stop]
            for start, stop in pairwise(
                (self._bounds * self._postings.itemsize).tolist()
            )
        )
        self._first_equal = np.array(
            [
                seen.setdefault(postings, list_id)
                for list_id, postings in enumerate(posting_lists)
            ]
        )

    def search(
        self, shingles: np.ndarray, size: int, threshold: Fraction, stop_index: int
    ) -> np.ndarray:
        """Return the document indices below ``stop_index`` whose Jaccard similarity to the query meets ``threshold``."""
        positions = np.searchsorted(self._shingles, shingles).clip(
            max=len(self._shingles) - 1
        )
        list_ids, weights = np.unique(
            self._first_equal[positions[self._shingles[positions] == shingles]],
            return_counts=True,
        )
        lengths = (
            np.searchsorted(self._entries, list_ids * len(self._sizes) + stop_index)
            - self._bounds[list_ids]
        )
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]
        lengths = lengths[longest_first]

        min_overlap = math.ceil(threshold * size)
        if weights.sum() < min_overlap:
            return NOBODY
        is_long = np.cumsum(weights) < min_overlap / (
            PROBE_COST * math.log2(lengths[0]) + 1
        )
        long_weight = int(weights[is_long].sum())
        starts = self._bounds[list_ids[~is_long]]
        min_short_weight = min_overlap - long_weight
        candidates, overlaps = self._merge_skip(
            starts, starts + lengths[~is_long], weights[~is_long], min_short_weight
        )

        def meets_threshold(documents: np.ndarray, overlap: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size + self._sizes[documents] - overlap) * threshold.numerator
            )

        can_match = meets_threshold(
            candidates, np.minimum(overlaps + long_weight, self._sizes[candidates])
        )
        candidates = candidates[can_match]
        overlaps = overlaps[can_match]
        return candidates[
            meets_threshold(
                candidates,
                overlaps
                + weights[is_long] @ self._probe(list_ids[is_long], candidates),
            )
        ]

    def _merge_skip(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        weights: np.ndarray,
        min_weight: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents whose total weight in the short lists is at least ``min_weight``, and those totals."""
        postings = memoryview(self._postings)
        cursors = zip(starts.tolist(), stops.tolist(), weights.tolist(), strict=True)
        heap = sorted(
            (postings[pos] // PAGE, pos, stop, weight) for pos, stop, weight in cursors
        )
        candidates, overlaps = [NOBODY], [NOBODY]
        while True:
            popped, popped_weight = [], 0
            while heap and (popped_weight < min_weight or heap[0][0] == popped[-1][0]):
                popped.append(heapq.heappop(heap))
                popped_weight += popped[-1][3]
            if popped_weight < min_weight:
                return np.concatenate(candidates), np.concatenate(overlaps)
            # No earlier page can reach the minimum weight, so advance all popped lists to this page.
            page_start = popped[-1][0] * PAGE
            counts = np.zeros(PAGE, np.int64)
            for _, pos, stop, weight in popped:
                start = bisect_left(postings, page_start, pos, stop)
                end = bisect_left(postings, page_start + PAGE, start, stop)
                counts[self._postings[start:end] - page_start] += weight
                if end < stop:
                    heapq.heappush(heap, (postings[end] // PAGE, end, stop, weight))
            hits = np.flatnonzero(counts >= min_weight)
            candidates.append(page_start + hits)
            overlaps.append(counts[hits])

    def _probe(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of which posting lists contain which documents, using binary search."""
        keys = list_ids[:, None] * len(self._sizes) + documents
        return (
            self._entries[
                np.searchsorted(self._entries, keys).clip(max=len(self._entries) - 1)
            ]
            == keys
        )
