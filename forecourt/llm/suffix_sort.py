"""Sparse suffix sorting of a byte array using hash comparisons.

A binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes in a
logarithmic number of steps, and the next byte determines their order. A mergesort uses this comparison,
with all merges at each level vectorized together. The result is then verified against the actual bytes,
and the sort is retried with a different hash base if there was a collision.
"""

from itertools import count

import numpy as np

from forecourt.llm.batches import expand_ranges, run_bounds
from forecourt.llm.hashing import DEFAULT_HASH_BASE, PrefixHashes

# Some pairs of 1,024-byte strings collide modulo 2**64 for every base, so keep hashed substrings shorter than that.
_MAX_STEP = 256


class Suffixes:
    """The suffixes ``data[start:stop]``, identified by their index in ``starts``."""

    def __init__(
        self,
        data: bytes,
        starts: np.ndarray,
        stops: np.ndarray,
        base: int = DEFAULT_HASH_BASE,
    ):
        self.data = data
        self.starts = starts
        self.stops = stops
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        self._bases = (
            pow(DEFAULT_HASH_BASE, attempt, 1 << 64) * base % (1 << 64)
            for attempt in count()
        )
        self._rehash()

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort within each run of equal ``groups``. Return the order and each suffix's LCP length with the next.

        The LCP length is -1 for the last suffix in a group.
        """
        adjacent = np.flatnonzero(groups[1:] == groups[:-1])
        while True:
            order = self._mergesort(run_bounds(groups))
            first = order[adjacent]
            second = order[adjacent + 1]
            lcp = np.full(len(order), -1)
            lcp[adjacent] = self.common_extension(first, second)
            if (
                self._byte_after(first, lcp[adjacent])
                <= self._byte_after(second, lcp[adjacent])
            ).all():
                return order, lcp
            self._rehash()

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length. Collisions can only overestimate it, so comparing the bytes verifies it."""
        while True:
            lengths = self._hashed_extension(first, second)
            candidates = zip(
                self.starts[first].tolist(),
                self.starts[second].tolist(),
                lengths.tolist(),
            )
            if all(
                self.data[a : a + n] == self.data[b : b + n] for a, b, n in candidates
            ):
                return lengths
            self._rehash()

    def _rehash(self) -> None:
        self._hashes = PrefixHashes(self._bytes, next(self._bases))

    def _hashed_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        a, b = self.starts[first], self.starts[second]
        limits = np.minimum(self.stops[first] - a, self.stops[second] - b)
        lengths = np.zeros(len(a), np.int64)
        step = _MAX_STEP
        while step:
            extended = np.minimum(lengths + step, limits)
            is_match = self._hashes.of(a + lengths, a + extended) == self._hashes.of(
                b + lengths, b + extended
            )
            lengths = np.where(is_match, extended, lengths)
            if step < _MAX_STEP or not (is_match & (extended < limits)).any():
                step //= 2
        return lengths

    def _byte_after(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the byte at offset ``lengths`` in each suffix, or -1 at its end, which sorts before every byte."""
        positions = self.starts[suffixes] + lengths
        return np.where(
            positions < self.stops[suffixes],
            self._bytes[positions].astype(np.int16),
            -1,
        )

    def _mergesort(self, bounds: np.ndarray) -> np.ndarray:
        """Run a bottom-up mergesort, using binary search to rank each suffix of a right run within the left run."""
        group, order = expand_ranges(bounds[:-1], bounds[1:])
        offsets, width = order - bounds[group], 1
        while (right := np.flatnonzero(offsets & width)).size:
            left_start = right - offsets[right] % (2 * width)
            low, high = left_start.copy(), left_start + width
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                pivots = order[middle]
                targets = order[right[active]]
                lcp = self._hashed_extension(pivots, targets)
                is_after = self._byte_after(pivots, lcp) <= self._byte_after(
                    targets, lcp
                )
                low[active[is_after]], high[active[~is_after]] = (
                    middle[is_after] + 1,
                    middle[~is_after],
                )
            merged = np.full(len(order), -1)
            # Ranks only decrease after a hash collision. The result must still be a permutation so it can be verified.
            merged[np.maximum.accumulate(low) + offsets[right] % width] = order[right]
            merged[merged < 0] = order[offsets & width == 0]
            order, width = merged, 2 * width
        return order


def find_repeats_around_anchors(
    data: bytes,
    bounds: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    min_length: int,
    base: int = DEFAULT_HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least ``min_length`` bytes extend left and right from each segment's anchor.

    Segment ``i`` is ``data[bounds[i]:bounds[i + 1]]``. A match is a common substring of two segments in the
    same run of equal ``groups``, aligned at their ``anchors``. Both lengths are 0 if there is no match.

    Sorting the reversed text before the anchors yields the sets of segments that share a left context. Within
    a set, suffixes starting at that context sort in the same order as those starting at the anchors, so each
    one's longest match is with an adjacent suffix.
    """
    reversed_prefixes = Suffixes(
        data[::-1], len(data) - anchors, len(data) - bounds[:-1], base
    )
    left_order, left_lcp = reversed_prefixes.sort(groups)
    suffixes = Suffixes(data, anchors, bounds[1:], base)
    ranks = np.argsort(suffixes.sort(groups)[0])

    starts, stops, depths = _find_lcp_intervals(left_lcp)
    intervals, members = expand_ranges(starts, stops)
    members = left_order[members]
    members = members[np.lexsort((ranks[members], intervals))]
    adjacent = np.flatnonzero(intervals[1:] == intervals[:-1])
    pairs = np.stack((members[adjacent], members[adjacent + 1]))
    left_lengths = depths[intervals[adjacent]]
    right_lengths = suffixes.common_extension(*pairs)

    extents = np.zeros((2, len(anchors)), np.int64)
    is_match = left_lengths + right_lengths >= min_length
    for side, lengths in zip(extents, (left_lengths, right_lengths)):
        np.maximum.at(side, pairs[:, is_match].ravel(), np.tile(lengths[is_match], 2))
    return extents[0], extents[1]


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the start, stop and LCP length of each maximal range of two or more sorted suffixes sharing a prefix."""
    intervals, open_intervals = [], [(0, -1)]
    for index, depth in enumerate(lcp.tolist()):
        start = index
        while open_intervals[-1][1] > depth:
            start, closed_depth = open_intervals.pop()
            intervals.append((start, index + 1, closed_depth))
        if open_intervals[-1][1] < depth:
            open_intervals.append((start, depth))
    return np.array(intervals, np.int64).reshape(-1, 3).T
