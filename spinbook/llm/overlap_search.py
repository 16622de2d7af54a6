"""T-occurrence search within one block of sets using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from spinbook.llm.batches import lengths_to_offsets, concat_ranges

# DivideSkip probes T / (MU * log2(max list length) + 1) posting lists and merges the rest.
MU = 0.0085


class InvertedIndex:
    """Maps each token to a posting list of the sets that contain it, stored as runs of consecutive set ids.

    With near-duplicates, a posting list covers almost every set, so cost scales with its gaps rather than its length.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._size = len(sets)
        self._tokens, list_ids, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # All posting lists share one sorted array. A padding slot after each stops runs from merging across lists.
        self._stride = self._size + 1
        postings = np.sort(
            list_ids * self._stride
            + np.repeat(np.arange(self._size), [len(s) for s in sets])
        )
        self._starts = postings[np.diff(postings, prepend=-2) != 1]
        self._ends = postings[np.diff(postings, append=-2) != 1] + 1

    def search(
        self, tokens: np.ndarray, min_overlap: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of ``eligible`` sets with at least ``min_overlap`` of the distinct ``tokens``.

        A set in ``min_overlap`` posting lists is still in at least ``min_overlap - L`` after excluding the L longest.
        Merging the short lists therefore finds all candidates, and only those are looked up in the long lists.
        """
        list_ids = self._lists_of(tokens)
        if len(list_ids) < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        num_long_lists = min(
            min_overlap - 1,
            int(min_overlap / (MU * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        overlaps = self._merge(list_ids[num_long_lists:])
        is_candidate = eligible & (overlaps >= min_overlap - num_long_lists)
        overlaps += self._probe(list_ids[:num_long_lists], is_candidate)
        matches = np.flatnonzero(is_candidate & (overlaps >= min_overlap))
        return matches, overlaps[matches]

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sets that contain any of ``tokens``."""
        return self._probe(self._lists_of(tokens), np.ones(self._size, bool)) > 0

    def _lists_of(self, tokens: np.ndarray) -> np.ndarray:
        positions = self._tokens.searchsorted(tokens)
        return positions[self._tokens.searchsorted(tokens, "right") > positions]

    def _merge(self, list_ids: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each set by heap-merging their run boundaries."""
        first_runs = self._starts.searchsorted(list_ids * self._stride)
        run_counts = (
            self._starts.searchsorted((list_ids + 1) * self._stride) - first_runs
        )
        runs = concat_ranges(first_runs, run_counts)
        start_events = 2 * (self._starts[runs] % self._stride) + 1
        end_events = 2 * (self._ends[runs] % self._stride)
        events = np.column_stack([start_events, end_events]).ravel().tolist()
        events_by_list = (
            events[start:end]
            for start, end in pairwise(lengths_to_offsets(2 * run_counts).tolist())
        )
        merged = np.fromiter(heapq.merge(*events_by_list), np.int64)
        active_runs = lengths_to_offsets(2 * (merged & 1) - 1)
        return np.repeat(
            active_runs, np.diff(merged >> 1, prepend=0, append=self._size)
        )

    def _probe(self, list_ids: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each candidate, using binary search per candidate run."""
        boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        low, high = (
            (list_ids[:, None] * self._stride + side).ravel()
            for side in (boundaries[::2], boundaries[1::2])
        )
        first_runs = self._ends.searchsorted(low, "right")
        run_counts = self._starts.searchsorted(high) - first_runs
        runs = concat_ranges(first_runs, run_counts)
        starts = (
            np.maximum(self._starts[runs], np.repeat(low, run_counts)) % self._stride
        )
        ends = np.minimum(self._ends[runs], np.repeat(high, run_counts)) % self._stride
        return np.cumsum(
            np.bincount(starts, minlength=self._stride)
            - np.bincount(ends, minlength=self._stride)
        )[:-1]
