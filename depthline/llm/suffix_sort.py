"""Vectorised suffix sorting using mergesort with prefix-hash comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
Every step processes a whole array of comparisons at once.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from depthline.llm.arrays import run_indices, concat_ranges, run_offsets

HASH_BASE = 0x9E3779B97F4A7C15

_PAIR_BATCH_SIZE = 1 << 12

# Element-wise less-than comparison of suffixes, given two arrays of start offsets.
Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class HashedText:
    """Bytes with prefix hashes. Suffixes are compared on ``depth`` bytes and must be no shorter."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE):
        self.data = data
        self.depth = depth
        self.base = base
        self._powers = _powers_of(base, len(data))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._prefixes[1:])

    def substring_hashes(self, length: int) -> np.ndarray:
        """Return the rolling hash of every substring of ``length`` bytes."""
        sums = self._prefixes[length:] - self._prefixes[:-length]
        return sums * _powers_of(pow(self.base, -1, 1 << 64), len(sums))

    def common_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair. A hash collision causes an overestimate."""
        lcp = np.full(len(a), self.depth)
        unequal = np.flatnonzero(~self._agreement(a, b)(self.depth))
        matches = self._agreement(a[unequal], b[unequal])
        lengths = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            candidates = np.minimum(lengths + (1 << bit), self.depth)
            lengths = np.where(matches(candidates), candidates, lengths)
        lcp[unequal] = lengths
        return lcp

    def precedes_by_hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether suffixes at ``a`` sort before those at ``b``, in O(log depth) steps."""
        offsets = np.minimum(self.common_extensions(a, b), self.depth - 1)
        return self.data[a + offsets] < self.data[b + offsets]

    def difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare bytewise and return the signed difference at the first mismatch, or 0 if none."""
        windows = sliding_window_view(self.data, self.depth)
        offsets = np.empty(len(a), np.int64)
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            offsets[batch] = (windows[a[batch]] != windows[b[batch]]).argmax(axis=1)
        return self.data[a + offsets].astype(np.int16) - self.data[b + offsets]

    def _agreement(
        self, a: np.ndarray, b: np.ndarray
    ) -> Callable[[np.ndarray | int], np.ndarray]:
        """Return a predicate for whether n-byte substrings at ``a`` and ``b`` have equal hashes."""
        prefixes = self._prefixes
        power_a = self._powers[a]
        power_b = self._powers[b]
        prefix_diff = prefixes[a] * power_b - prefixes[b] * power_a
        return (
            lambda n: prefixes[a + n] * power_b - prefixes[b + n] * power_a
            == prefix_diff
        )


def sort_suffixes(
    text: HashedText, suffixes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by bucket and then bytes, and a mask of those equal to the next.

    The order is verified by comparing adjacent suffixes bytewise. If a hash collision corrupted it,
    the suffixes are re-sorted with bytewise comparisons, so the result never depends on the hash.
    """
    keys = _prefix_sort_keys(text, suffixes, buckets)
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    runs = run_offsets(keys)
    ties = np.flatnonzero(keys[1:] == keys[:-1])
    for precedes in (text.precedes_by_hash, lambda a, b: text.difference(a, b) < 0):
        _mergesort(suffixes, runs[:-1], np.diff(runs), precedes)
        difference = text.difference(suffixes[ties], suffixes[ties + 1])
        if not (difference > 0).any():
            break
    equals_next = np.zeros(len(suffixes), bool)
    equals_next[ties] = difference == 0
    return suffixes, equals_next


def _powers_of(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _prefix_sort_keys(
    text: HashedText, suffixes: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Pack each suffix's bucket and as many leading bytes as fit into an int64 sort key."""
    bits = 8 * min(text.depth, (63 - int(buckets.max(initial=0)).bit_length()) // 8)
    padded = np.concatenate([text.data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text.data), ">u8", padded, strides=(1,))[suffixes]
    return buckets << bits | (words >> np.uint64(64 - bits)).astype(np.int64)


def _mergesort(
    items: np.ndarray, starts: np.ndarray, sizes: np.ndarray, precedes: Comparator
) -> None:
    """Sort multiple ranges of an array in place, batching all merges of the same run width."""
    width = 1
    while (unsorted := sizes > width).any():
        starts, sizes = starts[unsorted], sizes[unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        group = run_indices(n_merges)
        offset = 2 * width * concat_ranges(0, n_merges)
        first = starts[group] + offset
        right_size = np.minimum(sizes[group] - offset - width, width)
        left_indices = first[:, None] + np.arange(width)
        left = items[left_indices]
        right = items[concat_ranges(first + width, right_size)]
        left_indices += _compute_merge_ranks(
            left, items, first + width, right_size, precedes
        )
        indices = concat_ranges(first, width + right_size)
        items[indices] = -1
        items[left_indices] = left
        items[indices[items[indices] < 0]] = right
        width *= 2


def _compute_merge_ranks(
    left: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    precedes: Comparator,
) -> np.ndarray:
    """For each item in a sorted left run, count the smaller items in the matching right run.

    Midpoints are ranked first and bound the binary search for the items between them, so each merge
    takes a linear number of comparisons.
    """
    width = stride = left.shape[1]
    ranks = np.zeros((len(left), width + 2), np.int64)
    ranks[:, -1] = sizes
    while stride:
        columns = np.arange(stride, width + 1, 2 * stride)
        targets = left[:, columns - 1].ravel()
        base = np.repeat(starts, len(columns))
        low = ranks[:, columns - stride].ravel()
        high = ranks[:, np.minimum(columns + stride, width + 1)].ravel()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = precedes(items[base[active] + middle], targets[active])
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        ranks[:, columns] = low.reshape(len(left), -1)
        stride //= 2
    return ranks[:, 1:-1]
