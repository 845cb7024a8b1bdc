"""Batched top-k retrieval within one shard, using range maximum queries over its posting lists.

Summing the maximum impact of each query term within a document interval gives an upper bound on
every score in that interval. Intervals with the highest bounds are split first. Each is split at a
pivot, the document with its highest single impact, which is scored at the same time. Intervals
whose bound is below the query's current top-k threshold are pruned.
"""

from typing import NamedTuple

import numpy as np

from sheafline.llm.words import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)


class SparseTables:
    """Sparse tables for constant-time range maximum queries on each posting list.

    The lists are concatenated, longest first. Level ``j`` stores the maximum of the ``2**j`` values
    starting at each position, and only covers lists with at least that many values.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        levels, width = [values], 1
        while n_covered := sizes[sizes >= 2 * width].sum():
            prev_level = levels[-1][: n_covered - width + 1]
            levels.append(np.maximum(prev_level[:-width], prev_level[width:]))
            width *= 2
        self._level_starts = sizes_to_offsets([len(level) for level in levels])
        self._cells = np.concatenate(levels)

    def highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the maximum of each range. Ranges must be non-empty and lie within one list."""
        level = np.frexp(end - start)[1] - 1
        offset = self._level_starts[level]
        return np.maximum(
            self._cells[offset + start], self._cells[offset + end - (1 << level)]
        )


class Hits(NamedTuple):
    """Scored documents as parallel arrays of query index, position in the shard and score."""

    query: np.ndarray
    place: np.ndarray
    score: np.ndarray


class _Intervals(NamedTuple):
    """Document intervals, each with ``n_ranges`` posting ranges, one per term it contains."""

    query: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    n_ranges: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> "_Intervals":
        range_mask = np.repeat(mask, self.n_ranges)
        return _Intervals(
            *(field[mask] for field in self[:4]),
            self.first[range_mask],
            self.end[range_mask],
        )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run of equal values."""
    starts = find_run_starts(groups)
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )


class ImpactLists:
    """Posting lists of the given ``sizes``, longest first, each sorted by position (``places``)."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self._offsets = sizes_to_offsets(sizes)
        self._list_keys = offsets_to_segment_ids(self._offsets) << 32
        self._keys = np.append(self._list_keys + places, np.iinfo(np.int64).max)
        self._impacts = np.append(impacts, 0)
        # Break impact ties by hash so that a run of duplicates tends to split near its middle.
        by_impact = np.lexsort((mix64(places.astype(np.uint64)), impacts))
        self._ranked_impacts = impacts[by_impact]
        self._ranked_places = places[by_impact]
        ranks = np.empty(len(by_impact), np.int32)
        ranks[by_impact] = np.arange(len(by_impact))
        self._tables = SparseTables(ranks, sizes)
        self.n_scored = 0

    def search(
        self, list_ids: np.ndarray, n_lists: np.ndarray, thresholds: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top ``k`` documents that score at least its threshold.

        ``list_ids`` concatenates the posting list ids of all queries. A document's score is the sum
        of its impacts in the query's lists, and ties go to the lower position.
        """
        thresholds, top_k = thresholds.copy(), Hits(*np.zeros((3, 0), np.int64))
        ranges = self._offsets[list_ids], self._offsets[list_ids + 1]
        pending = self._bounded(np.arange(len(n_lists)), n_lists, *ranges, thresholds)
        while len(pending.query):
            # Each iteration splits the half of each query's intervals with the highest bounds.
            by_bound = np.lexsort((-pending.bound, pending.query))
            queries = pending.query[by_bound]
            is_selected = np.empty(len(by_bound), bool)
            is_selected[by_bound] = (
                2 * _rank_within_groups(queries) < np.bincount(queries)[queries]
            )
            selected = pending.where(is_selected)

            pivot_keys = self._list_keys[selected.first] + np.repeat(
                selected.pivot, selected.n_ranges
            )
            pivot_idx = self._keys.searchsorted(pivot_keys)
            has_term = self._keys[pivot_idx] == pivot_keys
            scores = np.add.reduceat(
                self._impacts[pivot_idx] * has_term,
                sizes_to_offsets(selected.n_ranges)[:-1],
            )
            self.n_scored += len(scores)
            top_k = _merge_top_k(
                top_k, Hits(selected.query, selected.pivot, scores), thresholds, k
            )

            halves = (
                self._bounded(selected.query, selected.n_ranges, start, end, thresholds)
                for start, end in (
                    (selected.first, pivot_idx),
                    (pivot_idx + has_term, selected.end),
                )
            )
            remaining = pending.where(
                ~is_selected & (pending.bound >= thresholds[pending.query])
            )
            pending = _Intervals(
                *map(np.concatenate, zip(remaining, *halves, strict=True))
            )
        return top_k

    def _bounded(
        self,
        query: np.ndarray,
        n_ranges: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        thresholds: np.ndarray,
    ) -> _Intervals:
        """Build intervals from posting ranges, pruning those whose bound is below the threshold."""
        non_empty = start < end
        n_ranges = np.add.reduceat(
            non_empty, sizes_to_offsets(n_ranges)[:-1], dtype=np.int64
        )
        query = query[n_ranges > 0]
        n_ranges = n_ranges[n_ranges > 0]
        start = start[non_empty]
        end = end[non_empty]
        offsets = sizes_to_offsets(n_ranges)[:-1]
        max_ranks = self._tables.highest(start, end)
        bound = np.add.reduceat(self._ranked_impacts[max_ranks], offsets)
        pivot = self._ranked_places[np.maximum.reduceat(max_ranks, offsets)]
        return _Intervals(query, bound, pivot, n_ranges, start, end).where(
            bound >= thresholds[query]
        )


def _merge_top_k(top_k: Hits, candidates: Hits, thresholds: np.ndarray, k: int) -> Hits:
    """Merge candidates into each query's top ``k``, raising its threshold in place once full."""
    meets_threshold = candidates.score >= thresholds[candidates.query]
    if not meets_threshold.any():
        return top_k
    merged = Hits(
        *(
            np.concatenate((old, new[meets_threshold]))
            for old, new in zip(top_k, candidates)
        )
    )
    order = np.lexsort((merged.place, -merged.score, merged.query))
    ranks = _rank_within_groups(merged.query[order])
    kth_idx = order[ranks == k - 1]
    thresholds[merged.query[kth_idx]] = merged.score[kth_idx]
    return Hits(*(column[order[ranks < k]] for column in merged))
