"""NumPy helpers for the work inside a task."""

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start, followed by where the last one ends."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edges)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. On short arrays this is much faster than ``np.unique``."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words in which every bit affects all others (SplitMix64)."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of sequences, each extended by one more hashed item."""
    return splitmix64(hashes * _GOLDEN_GAMMA + following)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    counts = (lengths + 7) >> 3
    done = 8 * concat_ranges(0, counts)
    left = np.repeat(lengths, counts) - done
    excess = (8 * np.maximum(8 - left, 0)).view(np.uint64)
    parts = chain(
        splitmix64(words[np.repeat(starts, counts) + done] << excess),
        left.view(np.uint64),
    )
    return np.add.reduceat(parts, lengths_to_offsets(counts)[:-1])


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every node that these links touch, and the smallest node that it can reach by them."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(ends, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, higher := root[root]):
            root = higher
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return nodes, nodes[root]


def sigmoid(values: np.ndarray | float) -> np.ndarray | float:
    """Log-odds as probabilities, without overflow."""
    return np.exp(-np.logaddexp(0, -values))
