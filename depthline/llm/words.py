"""Word tokenization and shingling with 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depthline.llm.arrays import (
    chain,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique,
)
from depthline.llm.batches import to_bytes_and_offsets, chunk_slices

ASCII_WHITE_SPACE = b" \t\n\v\f\r"


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on separator bytes and return the word hashes and per-text offsets into them."""
    data, offsets = to_bytes_and_offsets(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    return hash_spans(data, starts, ends + 1 - starts), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle containing all of them. A text
    with no words yields none.
    """
    sets = []
    for chunk in chunk_slices(texts):
        hashes, offsets = word_hashes(pc.ascii_lower(texts[chunk]), ASCII_WHITE_SPACE)
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
        starts = concat_ranges(offsets[:-1], counts)
        text_ends = np.repeat(offsets[1:], counts)
        shingles = hashes[starts]
        for step in range(1, shingle_size):
            next_hashes = hashes.take(starts + step, mode="clip")
            shingles = chain(shingles, next_hashes * (starts + step < text_ends))
        sets += [
            sorted_unique(shingles[a:b])
            for a, b in pairwise(lengths_to_offsets(counts).tolist())
        ]
    return sets
