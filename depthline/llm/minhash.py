"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is added to a posting list for every ``(coordinate, value)`` of its signature. Two
   nodes *collide* once per shared list, and are a candidate pair with at least ``T`` collisions.
3. Each node skips its ``T - 1`` longest lists, as in the DivideSkip merge of Li, Lu and Lu,
   "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008). A candidate
   pair must still collide in the remaining prefix, so frequent phrases add no cost.
4. The prefix lists are merged. Collisions are counted on the signatures, and entries that are
   already connected are skipped.
5. Within each connected component of candidates, pairs are verified on the full shingle sets.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.arrays import lengths_to_offsets, run_indices, splitmix64
from depthline.llm.batches import (
    matrix_to_binary,
    binary_to_matrix,
    rebatch_by_size,
    list_array,
)
from depthline.llm.frames import Lookup, nest_row, prepare_for_udf, unnest_row
from depthline.llm.linking import Tiles, link_groups
from depthline.llm.words import shingle_sets
from depthline.session import checkpoint_to_shared_storage

_SIGNATURE_SCHEMA = (
    "key struct<no_id: boolean, doc_id: long, text_hash: long>,"
    " n_shingles long, digest binary, signature array<long>, sketch binary"
)
_SHINGLES_PER_BLOCK = 500_000
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents are linked if their shingle sets (n-grams of ``words`` words) have a Jaccard
    similarity of at least ``percent``. ``miss_rate`` bounds the false negative rate for pairs
    exactly at the threshold; more similar pairs are missed far less often. ``block_size`` does not
    affect the results.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_size: int = 512

    @property
    def match_threshold(self) -> int:
        """The highest collision threshold that keeps false negatives within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, digest, MinHash signature and sketch.

        The sketch holds the low byte of each signature value.
        """
        permutations = splitmix64(
            np.arange(self.coordinates, dtype=np.uint64)
        ) | np.uint64(1)
        for batch in rebatch_by_size(batches, "text"):
            sets = shingle_sets(batch["text"], self.words)
            sizes = np.array([len(shingles) for shingles in sets])
            shingles, starts = (
                np.concatenate(sets),
                lengths_to_offsets(sizes)[:-1][sizes > 0],
            )
            min_hashes = [
                np.minimum.reduceat(shingles * factor, starts)
                for factor in permutations
            ]
            signatures = np.zeros((len(sets), self.coordinates), np.int64)
            signatures[sizes > 0] = np.array(min_hashes).view(np.int64).T
            offsets = self.coordinates * np.arange(len(sets) + 1)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sizes,
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "signature": list_array(signatures.ravel(), offsets),
                    "sketch": matrix_to_binary(signatures.astype(np.uint8)),
                }
            )

    def matches(self, tiles: Tiles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs by merging many posting lists in lockstep.

        Each step compares one entry of every list with the later entries of that list. Sketches can
        only overestimate the number of collisions, so they introduce no false negatives.
        """
        sketches = binary_to_matrix(tiles.rows["sketch"])
        sizes = tiles.rows["n_shingles"].to_numpy()
        _, labels = np.unique(tiles.rows["label"].to_numpy(), return_inverse=True)
        components = np.arange(len(labels))
        tile_ids = run_indices(tiles.end - tiles.start)
        pending = np.flatnonzero(np.arange(len(labels)) >= tiles.right_start[tile_ids])
        threshold = self.match_threshold
        for step in count():
            pivots = tiles.start[tile_ids[pending]] + step
            is_active = (pivots < tiles.left_end[tile_ids[pending]]) & (
                pivots < pending
            )
            pivots = pivots[is_active]
            pending = pending[is_active]
            if not len(pending):
                return
            is_unlinked = components[labels[pivots]] != components[labels[pending]]
            a, b = pivots[is_unlinked], pending[is_unlinked]
            min_size = np.minimum(sizes[a], sizes[b])
            max_size = np.maximum(sizes[a], sizes[b])
            passes_size_filter = 100 * min_size >= self.percent * max_size
            a = a[passes_size_filter]
            b = b[passes_size_filter]
            is_match = (sketches[a] == sketches[b]).sum(axis=1) >= threshold
            a, b = a[is_match], b[is_match]
            min_component = np.minimum(components[labels[a]], components[labels[b]])
            np.minimum.at(
                components, labels[np.concatenate([a, b])], np.tile(min_component, 2)
            )
            yield a, b

    def confirmed(self, tiles: Tiles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs in each tile whose exact Jaccard similarity meets the threshold."""
        sets = shingle_sets(tiles.rows["text"], self.words)
        sizes = np.array([len(shingles) for shingles in sets])
        for left, right in tiles.sides():
            tile_sets = sets[left.start : right.stop]
            intersection = _intersection_sizes(
                tile_sets, left.stop - left.start, right.start - left.start
            )
            union = sizes[left, None] + sizes[right] - intersection
            a, b = np.nonzero(100 * intersection >= self.percent * union)
            yield a + left.start, b + right.start


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group ``(doc_id, text)`` rows into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row. The
    component id is the smallest document id in the component, and the document with that id is
    marked as kept. Words are split on ASCII whitespace.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Duplicate rows get the same result, while rows that share only their id are separate documents.
    Null ids sort last, so they are kept only if the component has no non-null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("leader.doc_id")
    return _assign_representatives(documents, minhash).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with its columns unchanged.

    If different texts share the smallest id, the text hash breaks the tie. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    duplicate_keys = Lookup.of(
        _assign_representatives(documents, minhash)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1)),
        row_bytes=128,
    )
    rows = nest_row(documents, key=_document_key())
    unique_rows = duplicate_keys.join_to(rows, "key", "anti")
    repeated_representatives = Lookup.of(
        duplicate_keys.table.filter("leads"), row_bytes=128
    )
    if not repeated_representatives.count:
        return unnest_row(unique_rows)
    return unnest_row(
        unique_rows.union(
            repeated_representatives.join_to(rows, "key", "semi").dropDuplicates(
                ["key"]
            )
        )
    )


def _document_key() -> Column:
    """Build a composite key that identifies a document and sorts by id with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_representatives(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its component's smallest key)."""
    texts = prepare_for_udf(documents).select(_document_key().alias("key"), "text")
    signatures = checkpoint_to_shared_storage(
        texts.mapInArrow(minhash.sign, _SIGNATURE_SCHEMA)
    )
    first_values = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    )
    nodes = checkpoint_to_shared_storage(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), *first_values)
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = link_groups(_prefix_postings(nodes, minhash), minhash.matches)
    components = link_groups(
        _join_candidate_texts(candidates, nodes, texts, minhash), minhash.confirmed
    )

    members = (
        components.join_to(nodes, "node", "left", skewed=False)
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .withColumn("root", F.coalesce("root", "node"))
    )
    min_keys = Lookup.of(
        members.groupBy("root").agg(F.min("key").alias("leader")), row_bytes=128
    )
    representatives = Lookup.of(
        min_keys.join_to(members, "root").select("digest", "leader"), row_bytes=128
    )
    return representatives.join_to(signatures, "digest", "left").select(
        "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
    )


def _prefix_postings(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Build prefix-filtered postings, dropping singleton lists and each node's longest lists."""
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    ).select("node", F.xxhash64("coordinate", "value").alias("group"))
    lengths = checkpoint_to_shared_storage(
        postings.groupBy("group").count().filter(F.col("count") > 1)
    )
    lists_by_length = F.sort_array(F.collect_list(F.struct("count", "group")))["group"]
    prefix_length = F.size("lists") - (minhash.match_threshold - 1)
    prefixes = checkpoint_to_shared_storage(
        postings.join(lengths.hint("shuffle_hash"), "group")
        .groupBy("node")
        .agg(lists_by_length.alias("lists"))
        .filter(prefix_length > 0)
        .select("node", F.slice("lists", 1, prefix_length).alias("lists"))
        .join(nodes.select("node", "n_shingles", "sketch").hint("merge"), "node")
    )
    load = F.lit(1 / minhash.block_size).alias("load")
    return prefixes.select(
        F.explode("lists").alias("group"), "node", load, "n_shingles", "sketch"
    )


def _join_candidate_texts(
    candidates: Lookup, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Join one text to each candidate node, with its candidate component as ``group``."""
    load = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / minhash.block_size)
    )
    candidate_nodes = candidates.join_to(nodes, "node", skewed=False).select(
        "key",
        F.col("root").alias("group"),
        "node",
        F.least(load, F.lit(0.5)).alias("load"),
    )
    candidate_texts = Lookup.of(candidate_nodes, row_bytes=128).join_to(texts, "key")
    return checkpoint_to_shared_storage(candidate_texts.drop("key").distinct())


def _intersection_sizes(
    sets: list[np.ndarray], left_end: int, right_start: int
) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets[:left_end]`` and ``sets[right_start:]``."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = run_indices(np.array([len(elements) for elements in sets]))[
        is_shared[element_ids]
    ]
    columns = np.cumsum(is_shared)[element_ids[is_shared[element_ids]]] - 1
    intersections = np.zeros((left_end, len(sets) - right_start), np.int64)
    n_shared = int(is_shared.sum())
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, n_shared, chunk_size):
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence[:left_end] @ incidence[right_start:].T).astype(
            np.int64
        )
    return intersections
