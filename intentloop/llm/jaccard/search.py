"""T-occurrence search within one cell of documents using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from intentloop.llm.arrays import (
    flatten_lists,
    counts_to_offsets,
    offsets_to_row_indices,
    find_sorted_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)

# The paper's coefficient for how much of the threshold is allocated to the long posting lists.
_MU = 0.0085

# After merging with a component of this size, it is cheaper to filter it out of the posting lists
# and restart than to continue the scan.
_RESTART_THRESHOLD = 8


def merge_skip(
    lists: list[list[int]], weights: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding (value, total weight) for the values that reach `threshold`."""
    heap = [(values[0], list_idx, 0) for list_idx, values in enumerate(lists) if values]
    heapq.heapify(heap)
    while heap:
        value, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= threshold:
            yield value, weight
            target = value + 1
        else:
            # Lists whose combined weight is below the threshold can skip to the next list's head.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(heapq.heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                return
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(lists[list_idx], target, position)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx, position))


class Cell:
    """An inverted index over a bounded number of documents, identified by row position.

    `asks` marks the probe documents and `answers` marks those that can be returned as matches. If
    two documents have both flags, only the later one probes for the earlier one.
    """

    def __init__(self, rows: pa.Table, percent: int):
        self.percent = percent
        self.ids, self.sizes, self.asks, self.answers = (
            rows[name].to_numpy()
            for name in ("doc_id", "n_shingles", "asks", "answers")
        )
        list_ids, self.offsets = flatten_lists(rows["list_ids"].combine_chunks())
        self.weights, _ = flatten_lists(rows["weights"].combine_chunks())
        order = np.argsort(list_ids, kind="stable")
        self.members = offsets_to_row_indices(self.offsets)[order]
        self.starts = run_offsets(list_ids[order])
        self.lengths = np.diff(self.starts)
        self.lists = np.empty(len(order), np.int64)
        self.lists[order] = offsets_to_row_indices(self.starts)
        self.postings = self.lists[order] * len(self.ids) + self.members
        self.shared = row_sums(
            self.weights * (self.lengths[self.lists] > 1), self.offsets
        )

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield (probe, match, overlap) for every matching pair of documents."""
        for probe, eligible in self._searches():
            for match, overlap in self._partners(probe, eligible):
                yield probe, match, overlap

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Give connected documents their smallest label, skipping pairs that already share one."""
        labels = labels.copy()
        for probe, eligible in self._searches():
            while (eligible := eligible & (labels != labels[probe])).any():
                for match, _ in self._partners(probe, eligible):
                    merged = (labels == labels[probe]) | (labels == labels[match])
                    labels[merged] = min(labels[probe], labels[match])
                    if (
                        np.count_nonzero((merged & eligible)[match:])
                        >= _RESTART_THRESHOLD
                    ):
                        eligible[:match] = False
                        break
                else:
                    break
        return labels

    def _searches(self) -> Iterator[tuple[int, np.ndarray]]:
        searchable = self.answers & ~self.asks
        for probe in np.flatnonzero(self.asks).tolist():
            yield probe, searchable & (self.ids != self.ids[probe])
            searchable[probe] = self.answers[probe]

    def _partners(self, probe: int, eligible: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (document, overlap) in row order for the eligible documents that match `probe`."""
        min_overlap = -(
            -(self.sizes + self.sizes[probe]) * self.percent // (100 + self.percent)
        )
        eligible = eligible & (
            min_overlap <= np.minimum(self.shared, self.shared[probe])
        )
        if not eligible.any():
            return
        threshold = int(min_overlap[eligible].min())
        entries = slice(self.offsets[probe], self.offsets[probe + 1])
        longest_first = np.argsort(-self.lengths[self.lists[entries]], kind="stable")
        lists = self.lists[entries][longest_first]
        weights = self.weights[entries][longest_first]
        long_budget = threshold / (_MU * math.log2(self.lengths[lists[0]]) + 1)
        n_long = int(
            np.searchsorted(
                np.cumsum(weights), min(long_budget, threshold - 1), "right"
            )
        )
        long_keys = lists[:n_long] * len(self.ids)
        long_weights = weights[:n_long]
        long_total = int(long_weights.sum())
        short_lists = self._narrowed(lists[n_long:], eligible)
        for candidate, overlap in merge_skip(
            short_lists, weights[n_long:].tolist(), threshold - long_total
        ):
            if overlap + long_total >= min_overlap[candidate]:
                overlap += int(
                    long_weights[
                        find_sorted_indices(self.postings, long_keys + candidate) >= 0
                    ].sum()
                )
                if overlap >= min_overlap[candidate]:
                    yield candidate, overlap

    def _narrowed(self, lists: np.ndarray, eligible: np.ndarray) -> list[list[int]]:
        """Filter each posting list to its eligible documents."""
        members = self.members[concat_ranges(self.starts[lists], self.lengths[lists])]
        eligible_indices = np.flatnonzero(eligible[members])
        offsets = np.searchsorted(
            eligible_indices, counts_to_offsets(self.lengths[lists])
        ).tolist()
        members = members[eligible_indices].tolist()
        return [members[start:stop] for start, stop in zip(offsets, offsets[1:])]
