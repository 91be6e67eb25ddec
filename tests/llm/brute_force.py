"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, groupby


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    num_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
    return frozenset(tuple(words[n : n + shingle_size]) for n in range(num_shingles))


def is_similar(a: frozenset, b: frozenset) -> bool:
    if not a or 100 * min(len(a), len(b)) < 80 * max(len(a), len(b)):
        return False
    intersection_size = len(a & b)
    return 100 * intersection_size >= 80 * (len(a) + len(b) - intersection_size)


def get_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in components
    ]


def near_duplicates(rows: Sequence[tuple], shingle_size: int) -> Counter:
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = get_component_ids(
        ids, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )
    return Counter(
        (i, len(shingles), root, i == root)
        for i, shingles, root in zip(ids, shingle_sets, component_ids)
    )


def repeats(texts: Sequence[str | None], min_length: int) -> list[tuple[tuple, bytes]]:
    """Return each text's repeated byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[n : n + min_length]
        for data in encoded
        for n in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for n in range(len(data) - min_length + 1):
            if ngram_counts[data[n : n + min_length]] > 1:
                repeat_mask[n : n + min_length] = b"\1" * min_length
        runs = [
            (is_repeated, list(run))
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
        ]
        spans = tuple((run[0], run[-1] + 1) for is_repeated, run in runs if is_repeated)
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results
