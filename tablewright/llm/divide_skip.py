"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A text that shares T shingles with a query occurs in T of the query's posting lists. Excluding the L longest
lists, it must occur T - L times in the short ones. These are merged with a heap, skipping texts that can
no longer reach that threshold, and only the remaining candidates are looked up in the long lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from tablewright.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# Cost of one binary search step relative to one merge step; the value is taken from the paper.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each of ``n_shingles`` shingle ids to a sorted list of text ids. ``offsets`` delimit each text's shingles."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, n_shingles: int
    ) -> None:
        self._n_texts = len(offsets) - 1
        self._starts = lengths_to_offsets(np.bincount(shingles, minlength=n_shingles))
        self._postings = np.sort(
            shingles * self._n_texts + offsets_to_segment_ids(offsets)
        )
        self._texts = memoryview(self._postings % self._n_texts)

    def search(
        self, query: np.ndarray, required: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield, in ascending order, the candidate text ids that have their ``required`` overlap with ``query``.

        ``required`` and ``is_candidate`` have one entry per text. The caller may clear candidate flags
        during iteration, and the merge then skips those texts as well.
        """
        if not is_candidate.any():
            return
        lengths = self._starts[query + 1] - self._starts[query]
        min_overlap = int(required[is_candidate].min())
        longest_first = query[np.argsort(-lengths)[: np.count_nonzero(lengths)]]
        if len(longest_first) < min_overlap:
            return
        n_long = min(
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_lists = np.sort(longest_first[:n_long])
        for text, occurrences in self._merge_skip(
            longest_first[n_long:], min_overlap - n_long, is_candidate
        ):
            n_missing = required[text] - occurrences
            if n_missing <= n_long and self._probe(long_lists, text) >= n_missing:
                yield text

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(text id, count)`` for each candidate that occurs in at least ``min_count`` of the posting lists."""
        heap, target = [], 0
        cursors = list(
            zip(self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist())
        )
        while is_candidate[target:].any():
            target += int(is_candidate[target:].argmax())
            for pos, end in cursors:
                if (pos := bisect_left(self._texts, target, pos, end)) < end:
                    heappush(heap, (self._texts[pos], pos, end))
            if len(heap) < min_count:
                return
            text = heap[0][0]
            cursors = [heappop(heap)[1:] for _ in range(min_count - 1)]
            # Ids below the new heap minimum occur only in the popped lists, so they cannot reach min_count.
            target = heap[0][0]
            if target == text:
                while heap and heap[0][0] == text:
                    cursors.append(heappop(heap)[1:])
                if is_candidate[text]:
                    yield text, len(cursors)
                target += 1

    def _probe(self, list_ids: np.ndarray, text: int) -> int:
        """Count the given posting lists that contain the text id, using binary search."""
        search_keys = list_ids * self._n_texts + text
        return np.count_nonzero(
            self._postings.take(
                np.searchsorted(self._postings, search_keys), mode="clip"
            )
            == search_keys
        )
