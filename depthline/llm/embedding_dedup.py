"""Near-duplicate detection for embeddings, prefiltered by binary codes with a known error bound.

The codes and their estimator are from Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors
with a Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024).

1. Deduplicate identical vectors into nodes, each with a binary code and a correction factor.
2. Bucket each node by every random spherical cap containing it, shuffling codes, not vectors.
3. Within a cap, select a pair as a candidate if the upper confidence bound of its estimated cosine
   similarity reaches the threshold.
4. Compute exact similarities only within the connected components of the candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.arrays import find_component_roots, lengths_to_offsets, splitmix64
from depthline.llm.batches import matrix_to_binary, binary_to_matrix, list_array
from depthline.llm.frames import Lookup
from depthline.llm.linking import (
    Tiles,
    components,
    link_groups,
    map_tiles,
    assign_outlier_tiles,
)
from depthline.llm.vectors import (
    validate_vectors,
    directions,
    to_scaled_matrix,
    row_norms,
    random_rotation,
)
from depthline.session import checkpoint_to_shared_storage

_ENCODED_SCHEMA = (
    "node long, code binary, factor float, levels binary, step float, caps array<long>"
)
_MAX_QUANTIZATION_LEVEL = 15
_ROW_BATCH_SIZE = 1 << 12
_CAP_BATCH_SIZE = 1 << 9


@dataclass(frozen=True)
class BinaryCodes:
    """Binary quantization and candidate search for near-duplicate embeddings.

    Vectors match if their cosine similarity is at least ``threshold``. A pair exactly at the
    threshold shares no cap with probability ``miss_rate``, and falls outside the confidence bound
    about as often. A code has ``min_bits`` bits or one per dimension, whichever is more.
    ``block_size`` does not affect results.
    """

    threshold: float = 0.9
    miss_rate: float = 1e-6
    min_bits: int = 128
    block_size: int = 1024
    seed: int = 0

    def rotation(self, dimensions: int) -> np.ndarray:
        """Return a matrix that zero-pads vectors to the code length and randomly rotates them."""
        num_bits = 8 * math.ceil(max(dimensions, self.min_bits) / 8)
        return random_rotation(num_bits, self.seed)[:dimensions]

    def encode(self, rotated: np.ndarray) -> dict[str, pa.Array]:
        """Quantize rotated unit vectors.

        ``code`` holds the sign bits, and ``factor`` is the cosine similarity between a vector and
        its signs. ``levels`` holds an unbiased 4-bit quantization, used when the vector is on the
        query side of an estimate.
        """
        step = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        dither = (
            splitmix64(rotated.astype(np.float32).view(np.uint32).astype(np.uint64))
            / 2.0**64
        )
        levels = rotated / step[:, None] + _MAX_QUANTIZATION_LEVEL / 2 + dither
        levels = levels.clip(0, _MAX_QUANTIZATION_LEVEL).astype(np.uint8)
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return {
            "code": matrix_to_binary(np.packbits(rotated > 0, axis=1)),
            "factor": pa.array(factor.astype(np.float32)),
            "levels": matrix_to_binary(levels[:, ::2] << 4 | levels[:, 1::2]),
            "step": pa.array(step.astype(np.float32)),
        }

    def estimate(
        self, encoded: pa.RecordBatch, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased pairwise cosine estimates and their standard errors at the threshold."""
        signs = (
            2
            * np.unpackbits(binary_to_matrix(encoded["code"]), axis=1).astype(
                np.float32
            )
            - 1
        )
        packed = binary_to_matrix(queries["levels"])
        levels = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(queries), -1)
        factor = encoded["factor"].to_numpy()[:, None]
        step = queries["step"].to_numpy()
        dequantized = (levels - np.float32(_MAX_QUANTIZATION_LEVEL / 2)) * step[:, None]
        num_bits = signs.shape[1]
        code_variance = (
            np.maximum(1 - factor**2, 0) * (1 - self.threshold**2) / (num_bits - 1)
        )
        estimates = signs / (factor * math.sqrt(num_bits)) @ dequantized.T
        return estimates, np.sqrt(code_variance + step**2 / 4) / factor

    def candidates(self, tiles: Tiles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's pairs whose upper bound reaches the threshold in both directions."""
        z_score = -NormalDist().inv_cdf(self.miss_rate / 2)

        def may_match(code_slice: slice, query_slice: slice) -> np.ndarray:
            estimates, std_errors = self.estimate(
                tiles.rows[code_slice], tiles.rows[query_slice]
            )
            return estimates + z_score * std_errors >= self.threshold

        for left, right in tiles.sides():
            forward = may_match(left, right)
            a, b = np.nonzero(
                forward & (forward if left == right else may_match(right, left)).T
            )
            a, b = a + left.start, b + right.start
            yield a[a < b], b[a < b]

    def cap_height(self, caps: int) -> float:
        """Binary search for the highest Gaussian projection cutoff that meets ``miss_rate``."""
        std_dev = math.sqrt(max(1 - self.threshold**2, 1e-12))
        normal = NormalDist()
        grid_offsets = [(i + 0.5) / 50 for i in range(400)]

        def collision_probability(height: float) -> float:
            return sum(
                normal.pdf(x) * normal.cdf((self.threshold * x - height) / std_dev) / 50
                for x in (height + offset for offset in grid_offsets)
            )

        low, high = -3.0, 6.0
        while high - low > 1e-3:
            mid = (low + high) / 2
            meets_target = caps * math.log1p(-collision_probability(mid)) <= math.log(
                self.miss_rate
            )
            low, high = (mid, high) if meets_target else (low, mid)
        return low

    def caps_of(self, unit_vectors: np.ndarray, caps: int, height: float) -> pa.Array:
        """Return the ids of the spherical caps that contain each unit vector.

        Cap directions are regenerated in batches on every call, so the memory they use does not
        grow with the number of caps.
        """
        unit_vectors = unit_vectors.astype(np.float32)
        rng = np.random.default_rng(self.seed + 1)
        hits = []
        for start in range(0, caps, _CAP_BATCH_SIZE):
            batch_size = min(_CAP_BATCH_SIZE, caps - start)
            cap_axes = rng.standard_normal(
                (batch_size, unit_vectors.shape[1]), np.float32
            )
            row_ids, cap_ids = np.divmod(
                np.flatnonzero(unit_vectors @ cap_axes.T >= height), batch_size
            )
            hits.append(row_ids * caps + start + cap_ids)
        row_ids, cap_ids = np.divmod(np.sort(np.concatenate(hits)), caps)
        return list_array(
            cap_ids,
            lengths_to_offsets(np.bincount(row_ids, minlength=len(unit_vectors))),
        )


def find_embedding_duplicates(
    embeddings: DataFrame, codes: BinaryCodes = BinaryCodes()
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row. ``n_links``
    counts the other rows whose cosine similarity, in double precision, reaches the threshold.
    ``component_id`` is the smallest id in the component, and ``kept`` is true for that id.

    Rows without a valid vector (see :func:`validate_vectors`) match nothing, and duplicate rows
    match each other. Null ids sort last, so they are kept only if the component has no other id.
    Other columns are ignored, and empty input produces an empty result.
    """
    vectors_df, dimensions = validate_vectors(embeddings)
    nodes = checkpoint_to_shared_storage(
        vectors_df.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # This cap count roughly balances the cost of bucketing vectors against comparing them.
    caps = 64 + 24 * math.isqrt(nodes.count())
    encode = partial(
        _encode_batches, codes, codes.rotation(dimensions), caps, codes.cap_height(caps)
    )
    encoded_df = checkpoint_to_shared_storage(
        nodes.select("node", "vector").mapInArrow(encode, _ENCODED_SCHEMA)
    )
    load = F.lit(1 / codes.block_size)
    bucketed_df = (
        encoded_df.withColumn("group", F.explode("caps"))
        .withColumn("load", load)
        .drop("caps")
    )
    candidates = link_groups(bucketed_df, codes.candidates).join_to(
        nodes, "node", skewed=False
    )
    edges = _find_exact_edges(
        candidates.withColumnRenamed("root", "group").withColumn("load", load), codes
    )

    link_counts = Lookup.of(edges.groupBy("node").agg(F.sum("links").alias("links")))
    roots = components(edges.select("node", "root"))
    nodes_with_counts = link_counts.join_to(nodes, "node", "left", skewed=False)
    members = (
        roots.join_to(nodes_with_counts, "node", "left", skewed=False)
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("root", F.coalesce("root", "node"))
        .filter(F.col("n_links") > 0)
    )
    component_ids = Lookup.of(
        members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    results = component_ids.join_to(members, "root").select(
        "vector", "n_links", "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        Lookup.of(results, row_bytes=96 + 16 * dimensions)
        .join_to(vectors_df, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _encode_batches(
    codes: BinaryCodes,
    rotation: np.ndarray,
    caps: int,
    height: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch[start : start + _ROW_BATCH_SIZE]
            unit_vectors = directions(to_scaled_matrix(chunk["vector"], len(rotation)))
            cap_ids = codes.caps_of(unit_vectors, caps, height)
            encoded = codes.encode(unit_vectors @ rotation)
            yield pa.record_batch({"node": chunk["node"], **encoded, "caps": cap_ids})


def _find_exact_edges(members: DataFrame, codes: BinaryCodes) -> DataFrame:
    """Return verified ``(node, root, links)`` edges, where ``links`` is a partial count per node.

    In a group larger than one block, members within half the threshold angle of the centroid are
    guaranteed to match each other, so they are counted without pairwise comparison.
    """
    members = checkpoint_to_shared_storage(members)
    group_loads = members.groupBy("group").agg(F.sum("load").alias("total"))
    oversized_df = Lookup.of(group_loads.filter(F.col("total") > 1)).join_to(
        members, "group", "semi"
    )
    centroids = (
        oversized_df.select("group", F.posexplode(_l2_normalize(F.col("vector"))))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
        )
        .withColumn("centre", _l2_normalize(F.col("centre")))
    )
    products = F.zip_with(_l2_normalize(F.col("vector")), "centre", lambda x, y: x * y)
    is_core = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) >= (
        math.sqrt((1 + codes.threshold) / 2) + 1e-9
    )
    joined_df = Lookup.of(centroids, 64 + 8 * F.size("centre")).join_to(
        members, "group", "left"
    )
    flagged_df = joined_df.withColumn("stray", ~is_core.eqNullSafe(True)).drop("centre")

    core_df = flagged_df.filter(~F.col("stray"))
    core_stats = core_df.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    core_edges = Lookup.of(core_stats).join_to(core_df, "group")
    compare = partial(_compare_tiles, codes.threshold)
    outlier_edges = map_tiles(
        assign_outlier_tiles(flagged_df), compare, "node long, root long, links long"
    )
    return checkpoint_to_shared_storage(
        outlier_edges.union(
            core_edges.select("node", "root", F.col("rows") - F.col("copies"))
        )
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, in double precision."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda norm, x: F.hypot(norm, x),
        lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm)),
    )


def _compare_tiles(threshold: float, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    nodes = tiles.rows["node"].to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    vectors = to_scaled_matrix(tiles.rows["vector"], len(tiles.rows["vector"][0]))
    norms = row_norms(vectors)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in tiles.sides():
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        a, b = np.nonzero(similarities >= threshold)
        a, b = a + left.start, b + right.start
        a, b = a[a < b], b[a < b]
        np.add.at(link_counts, np.append(a, b), copies[np.append(b, a)])
        matched_indices, component_roots = find_component_roots(a, b)
        roots[matched_indices] = component_roots
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
