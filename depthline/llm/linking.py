"""Find connected components of similar group members without materializing every pair.

Each group is split into *blocks* that fit in a task, and a *tile* compares one block with itself or
with another. Tiles emit only the spanning edges needed to connect their matches.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.llm.arrays import find_component_roots
from depthline.llm.batches import rebatch_by_group
from depthline.llm.frames import Lookup
from depthline.plans.graph import connected_components
from depthline.session import checkpoint_to_shared_storage

EDGES_PER_TASK = "spark.depthline.linksPerTask"

_EDGE_SCHEMA = "node long, root long"
_TILE_KEY = ("group", "low", "high")


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles, with the row offsets of each tile's left and right blocks."""

    rows: pa.RecordBatch
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield the left and right slices of each tile that has at least one pair.

        The two slices are equal for a single-block tile.
        """
        bounds = np.column_stack(
            [self.start, self.left_end, self.right_start, self.end]
        )
        for start, left_end, right_start, end in bounds.tolist():
            if start < left_end and right_start < end and end - start > 1:
                yield slice(start, left_end), slice(right_start, end)


# Yields the row indices of matching pairs. It may skip pairs already connected by a shared `label`.
Linker = Callable[[Tiles], Iterable[tuple[np.ndarray, np.ndarray]]]


def link_groups(members: DataFrame, linker: Linker) -> Lookup:
    """Return ``(node, root)`` for every node that ``linker`` connects to another within a group.

    ``members`` must have ``group``, ``node``, ``load`` (the fraction of a block that the row fills)
    and any columns the linker needs. It is read several times, so it should be checkpointed.

    In a multi-block group, each member is first hashed to two blocks. This connects a cluster of
    similar members of any size at linear cost. Then only the members outside the group's largest
    component are compared with all others, so no connection is missed.
    """
    block_counts = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("blocks"))
    oversized_groups = Lookup.of(block_counts.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.array(
        *(
            F.pmod(F.xxhash64("group", "node", F.lit(seed)), num_blocks)
            for seed in (0, 1)
        )
    )
    tiled_df = (
        oversized_groups.join_to(members, "group", "left")
        .withColumn("block", F.explode(F.array_distinct(block_ids)))
        .withColumns(
            {"low": F.col("block"), "high": F.col("block"), "label": F.col("node")}
        )
        .drop("blocks")
    )
    roots = components(_find_spanning_edges(tiled_df, linker))
    if not oversized_groups.count:
        return roots

    oversized_df = roots.join_to(
        oversized_groups.join_to(members, "group", "semi"), "node", "left", skewed=False
    )
    oversized_df = oversized_df.withColumn("label", F.coalesce("root", "node")).drop(
        "root"
    )
    largest_component = F.max(F.struct("count", "label"))["label"].alias("core")
    component_sizes = oversized_df.groupBy("group", "label").count().groupBy("group")
    core_labels = Lookup.of(
        component_sizes.agg(largest_component, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    if not core_labels.count:
        return roots
    flagged_df = core_labels.join_to(oversized_df, "group").withColumn(
        "stray", F.col("label") != F.col("core")
    )
    return components(
        roots.table.union(
            _find_spanning_edges(assign_outlier_tiles(flagged_df.drop("core")), linker)
        )
    )


def assign_outlier_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles to compare outliers with the rest of their group.

    Two members of a group are compared exactly once if either is an outlier (``stray``).
    """
    outlier_blocks, core_blocks = (
        F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))
        for condition in (F.col("stray"), ~F.col("stray"))
    )
    block_counts = members.groupBy("group").agg(
        outlier_blocks.alias("strays"), core_blocks.alias("cores")
    )
    num_outlier_blocks = F.col("strays")
    num_core_blocks = F.col("cores")
    node_hash = F.xxhash64("node")
    block = F.when(F.col("stray"), F.pmod(node_hash, num_outlier_blocks)).otherwise(
        num_outlier_blocks + F.pmod(node_hash, num_core_blocks)
    )
    num_tiles = F.when(F.col("stray"), num_outlier_blocks + num_core_blocks).otherwise(
        num_outlier_blocks
    )
    return (
        Lookup.of(block_counts.filter(num_outlier_blocks > 0))
        .join_to(members, "group")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("stray", "strays", "cores", "other")
    )


def map_tiles(
    tiled_df: DataFrame, func: Callable[[Tiles], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Repartition rows by tile and apply ``func`` to batches of complete tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE_KEY):
            low, high, block = (
                batch[name].to_numpy() for name in ("low", "high", "block")
            )
            start, end = offsets[:-1], offsets[1:]
            left_size, right_size = (
                np.add.reduceat(block == side, start) for side in (low, high)
            )
            yield from func(
                Tiles(batch, start, start + left_size, end - right_size, end)
            )

    partitioned_df = (
        tiled_df.drop("load")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )
    return partitioned_df.mapInArrow(process_partition, schema)


def components(edges: DataFrame) -> Lookup:
    """Compute the connected components of ``(node, root)`` edges.

    Returns ``(node, root)`` for every endpoint, where ``root`` is its component's smallest node.
    Edges are first contracted locally in tasks of at most ``spark.depthline.linksPerTask`` edges,
    which leaves little or no work for the iterations over the full graph.
    """
    edge_lookup = Lookup.of(edges)
    num_tasks = math.ceil(
        edge_lookup.count / int(edges.sparkSession.conf.get(EDGES_PER_TASK, "1000000"))
    )
    star_edges = edge_lookup.table.repartition(max(num_tasks, 1)).mapInArrow(
        _contract_edges, _EDGE_SCHEMA
    )
    if num_tasks > 1:
        leaves = connected_components(
            checkpoint_to_shared_storage(star_edges), "node", "root"
        )
        star_edges = leaves.union(
            leaves.select(F.col("root").alias("node"), "root").distinct()
        )
    return Lookup.of(star_edges)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        node, root = find_component_roots(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"node": node, "root": root})


def _find_spanning_edges(tiled_df: DataFrame, linker: Linker) -> DataFrame:
    def find_tile_edges(tiles: Tiles) -> Iterator[pa.RecordBatch]:
        labels = tiles.rows["label"].to_numpy()
        star_edges = [
            find_component_roots(labels[left], labels[right])
            for left, right in linker(tiles)
            if len(left)
        ]
        if star_edges:
            node, root = find_component_roots(*np.concatenate(star_edges, axis=1))
            yield pa.record_batch({"node": node, "root": root}).filter(node != root)

    return map_tiles(tiled_df.drop("node"), find_tile_edges, _EDGE_SCHEMA)
