"""Approximate cosine nearest neighbour search using multi-index hashing of learned binary codes.

The codes come from iterative quantisation (Gong and Lazebnik, 2011), and the index from Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm.arrays import lengths_to_offsets, run_indices, concat_ranges
from depthline.llm.batches import rebatch_by_group
from depthline.llm.vectors import (
    validate_vectors,
    directions,
    to_scaled_matrix,
    row_norms,
    random_rotation,
)
from depthline.session import checkpoint_to_shared_storage

_SEARCH_RESULT_SCHEMA = "query long, query_id long, vec_id long, score double"
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class MultiIndexHashing:
    """Parameters for building and probing the index.

    The rotation is fitted on at most ``max_sample`` vectors, sampled by hash; all vectors are
    indexed. A task holds a shard of about ``shard_rows`` vectors and ``block_queries`` queries. A
    query's Hamming radius grows until a vector as close as its current results would fall within it
    with probability ``recall``.
    """

    recall: float = 0.95
    substring_bits: int = 13
    shard_rows: int = 16_384
    block_queries: int = 16_384
    max_sample: int = 10_000


@dataclass(frozen=True)
class Quantiser:
    """Quantises a unit vector to one bit per dimension: its signs after centring and rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_iterations: int = 30) -> "Quantiser":
        """Fit the centre, then iteratively refine the rotation to minimise quantisation error."""
        unit_vectors = directions(sample)
        centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
        centred = unit_vectors - centre
        rotation = random_rotation(len(centre), seed=0)
        for _ in range(n_iterations):
            u, _, vt = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = u @ vt
        return cls(centre, rotation)

    def rotated(self, matrix: np.ndarray) -> np.ndarray:
        """Return the centred, rotated unit vectors whose signs form the binary codes."""
        return directions(directions(matrix) - self.centre) @ self.rotation


class MultiIndex:
    """An index that splits binary codes into substrings, with one lookup table per substring."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self.bits = codes.shape[1]
        self._columns = np.array_split(
            np.arange(self.bits), -(-self.bits // substring_bits)
        )
        self._keys = self._substrings(codes)
        self._tables = []
        for keys, columns in zip(self._keys, self._columns):
            values = np.arange(1 << len(columns))
            flip_masks = [
                values[np.bitwise_count(values) == n] for n in range(substring_bits + 1)
            ]
            sizes = np.bincount(keys, minlength=len(values))
            self._tables.append(
                (np.argsort(keys), lengths_to_offsets(sizes), sizes, flip_masks)
            )

    def shells(self, code: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of all rows at Hamming distance 0, 1, 2, ... from ``code``.

        Each step increases the search radius of one table by one bit. The search is exact: by the
        pigeonhole principle, a code not found in ``r + 1`` steps differs in more than ``r`` bits.
        """
        keys = self._substrings(code[None])
        distance = np.full(self._keys.shape[1], -1, np.int16)
        for radius in range(self.bits + 1):
            n_flips, table_index = divmod(radius, len(self._tables))
            rows, starts, sizes, flip_masks = self._tables[table_index]
            probes = keys[table_index] ^ flip_masks[n_flips]
            candidates = rows[concat_ranges(starts[probes], sizes[probes])]
            unseen = candidates[distance[candidates] < 0]
            distance[unseen] = np.bitwise_count(
                self._keys.take(unseen, axis=1) ^ keys
            ).sum(axis=0)
            yield np.flatnonzero(distance == radius)

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        keys = [
            codes[:, columns] @ (1 << np.arange(len(columns)))
            for columns in self._columns
        ]
        return np.array(keys, np.int32)


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 5,
    index: MultiIndexHashing = MultiIndexHashing(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query row.

    Takes ``(vec_id, embedding)`` rows and returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    Every query block is searched against every index shard, and candidates within a query's Hamming
    radius are ranked by ``score``, their exact cosine similarity. Ties go to the smaller id, with
    null ids last. A query with fewer than ``k`` candidates returns all of them.

    Rows without a valid vector (see :func:`validate_vectors`) are skipped. A query excludes only
    its own row, so duplicate rows match each other, and each gets its own results. Other columns
    are ignored, and empty input gives an empty result.
    """
    flagged = embeddings.select("vec_id", "embedding", is_query.alias("asks"))
    vectors, dimensions = validate_vectors(flagged, "asks")
    valid_vectors = vectors.filter(F.col("vector").isNotNull())
    rows = checkpoint_to_shared_storage(
        valid_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    sample = (
        rows.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(index.max_sample)
        .toArrow()
    )
    quantiser = Quantiser.fit(
        to_scaled_matrix(sample["vector"].combine_chunks(), dimensions)
    )

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("node"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    n_shards = n_rows // index.shard_rows + 1
    n_blocks = n_queries // index.block_queries + 1
    n_partitions = min(n_shards * n_blocks, _MAX_TASKS)
    index_rows = rows.withColumns(
        {"asks": F.lit(False), "shard": hash_to_bucket(n_shards)}
    )
    query_rows = rows.filter("asks").withColumn("block", hash_to_bucket(n_blocks))
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id")
    )
    return (
        index_rows.withColumn("block", explode_buckets(n_blocks))
        .unionByName(query_rows.withColumn("shard", explode_buckets(n_shards)))
        .withColumn("tile", F.col("shard").cast("long") * n_blocks + F.col("block"))
        .repartitionById(n_partitions, (F.col("tile") % n_partitions).cast("int"))
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_search_tiles, quantiser, index, k), _SEARCH_RESULT_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _search_tiles(
    quantiser: Quantiser,
    index: MultiIndexHashing,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["tile"]):
        for start, end in pairwise(offsets):
            tile = batch[start:end]
            queries = tile.filter(tile["asks"])
            rows = tile.filter(pc.invert(tile["asks"]))
            if queries and rows:
                yield _Shard(rows.sort_by("vec_id"), quantiser, index).search(
                    queries, k
                )


class _Shard:
    """A shard of vectors sorted by id, with an index over their binary codes."""

    def __init__(
        self, rows: pa.RecordBatch, quantiser: Quantiser, index: MultiIndexHashing
    ):
        self._rows, self._quantiser = rows, quantiser
        self._nodes = rows["node"].to_numpy()
        self._vectors = to_scaled_matrix(rows["vector"], len(quantiser.centre))
        self._norms, self._rotated = row_norms(self._vectors), quantiser.rotated(
            self._vectors
        )
        self._index = MultiIndex(self._rotated > 0, index.substring_bits)
        self._deviations = NormalDist().inv_cdf(index.recall)

    def search(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        vectors = to_scaled_matrix(queries["vector"], len(self._quantiser.centre))
        query_arrays = (
            queries["node"].to_numpy(),
            vectors,
            row_norms(vectors),
            self._quantiser.rotated(vectors),
        )
        rows, scores = zip(*(self._nearest(*query, k) for query in zip(*query_arrays)))
        query_indices = run_indices(np.array([len(neighbours) for neighbours in rows]))
        return pa.record_batch(
            {
                "query": queries["node"].take(query_indices),
                "query_id": queries["vec_id"].take(query_indices),
                "vec_id": self._rows["vec_id"].take(np.concatenate(rows)),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self, node: int, vector: np.ndarray, norm: float, rotated: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        neighbours = np.empty(0, np.int64)
        scores = np.empty(0)
        max_radius = math.inf
        for radius, rows in enumerate(self._index.shells(rotated > 0)):
            if len(rows := rows[self._nodes[rows] != node]):
                # Unlike a matrix product, this gives identical rows bitwise-identical scores.
                cosines = (self._vectors[rows] * vector).sum(axis=1) / (
                    self._norms[rows] * norm
                )
                neighbours = np.append(neighbours, rows)
                scores = np.append(scores, cosines)
                top_k = np.lexsort((neighbours, -scores))[:k]
                neighbours = neighbours[top_k]
                scores = scores[top_k]
                if len(neighbours) == k:
                    max_radius = self._radius_for(
                        (self._rotated[neighbours] @ rotated).min()
                    )
            if radius >= max_radius:
                break
        return neighbours, scores

    def _radius_for(self, cosine: float) -> float:
        """Estimate the Hamming radius needed to reach the target recall at this cosine similarity.

        Each bit differs between two vectors with probability equal to their angle divided by pi.
        """
        p_flip = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        bits = self._index.bits
        return bits * p_flip + self._deviations * math.sqrt(
            bits * p_flip * (1 - p_flip)
        )
