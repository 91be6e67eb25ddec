"""Clustering of symbols by return correlation.

Each pair is correlated over its overlapping minutes only, and as few as ten can be enough, so no
index can prune candidate pairs. Correlations are therefore computed as matrix products in tiles of
bounded size and never materialized as rows. A tile emits only each symbol's edge count and one
symbol it is connected to. Spark then merges these into clusters using connected components.

Each tile processes one day at a time, so neither the tile count nor memory use grows with the
length of the history.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.times import DAY, MINUTE, bucket_number, minute_number
from depthline.operators.market import MIN_OBSERVATIONS, compute_minute_returns
from depthline.plans.graph import connected_components
from depthline.plans.shaping import get_shuffle_partitions
from depthline.session import checkpoint_to_shared_storage

MIN_CORRELATION = 0.65
BLOCK_SYMBOLS = 1024

_MINUTES_PER_DAY = DAY // MINUTE
# A variance below this fraction of the sum of squares is rounding error on a constant series.
_ROUNDING_SHARE = 1e-12
# Exponents (i, j) of the moments sum(x**i * y**j), where x and y are two symbols' returns.
_POWERS = ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1))


def correlation_clusters(
    rollups: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_minutes: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Return each symbol's cluster, cluster size and edge count.

    A cluster is identified by its smallest symbol.
    """
    edges = checkpoint_to_shared_storage(
        _find_correlation_edges(rollups, min_correlation, min_minutes)
    )
    roots = connected_components(edges, "symbol", "peer").toDF("symbol", "root")
    members = (
        rollups.select("symbol")
        .unionByName(edges.select("symbol", "link_count"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.coalesce(F.min("root"), "symbol").alias("cluster_symbol"),
            F.zeroifnull(F.sum("link_count")).alias("link_count"),
        )
    )
    non_root_counts = roots.groupBy(F.col("root").alias("cluster_symbol")).agg(
        F.count("*").alias("others")
    )
    return members.join(non_root_counts, "cluster_symbol", "left").select(
        "symbol",
        "cluster_symbol",
        (F.zeroifnull("others") + 1).alias("cluster_size"),
        "link_count",
    )


def tiled_returns(
    rollups: DataFrame, min_minutes: int = MIN_OBSERVATIONS
) -> tuple[DataFrame, int]:
    """Group minute returns by symbol and day, and replicate them to each of the symbol's tiles.

    Symbols with at least ``min_minutes`` returns are hash-partitioned into blocks, and ``place``
    is a symbol's index within its block. A tile compares a block with itself or another block.
    Returns the tiled DataFrame and the size of the largest block.
    """
    point = F.struct(
        F.pmod(minute_number(), F.lit(_MINUTES_PER_DAY)).alias("minute"), "log_return"
    )
    returns_by_day = checkpoint_to_shared_storage(
        compute_minute_returns(rollups)
        .groupBy("symbol", bucket_number("minute_bucket", DAY).alias("day"))
        .agg(F.collect_list(point).alias("points"))
        .select("symbol", "day", "points.minute", "points.log_return")
    )
    counts = returns_by_day.groupBy("symbol").agg(
        F.sum(F.size("minute")).alias("returns")
    )
    symbols = counts.where(F.col("returns") >= min_minutes).select("symbol")
    parallelism = rollups.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(symbols.count() / BLOCK_SYMBOLS, math.sqrt(parallelism)))
    block_assignments = checkpoint_to_shared_storage(
        symbols.withColumn(
            "block", F.pmod(F.hash("symbol"), F.lit(num_blocks))
        ).withColumn(
            "place",
            F.row_number().over(Window.partitionBy("block").orderBy("symbol")) - 1,
        )
    )
    tiled_df = (
        returns_by_day.join(block_assignments, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
    )
    return (
        tiled_df.drop("other"),
        (block_assignments.agg(F.max("place")).first()[0] or 0) + 1,
    )


def _find_correlation_edges(
    rollups: DataFrame, min_correlation: float, min_minutes: int
) -> DataFrame:
    tiled_df, block_size = tiled_returns(rollups, min_minutes)

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (left, right), tile in groupby(rows, attrgetter("left", "right")):
            yield _correlate_tile(
                tile, block_size, left == right, min_correlation, min_minutes
            )

    return (
        tiled_df.repartition(
            get_shuffle_partitions(rollups.sparkSession), "left", "right"
        )
        .sortWithinPartitions("left", "right", "day")
        .mapInPandas(correlate_partition, "symbol string, peer string, link_count long")
    )


def _correlate_tile(
    tile: Iterator[tuple],
    block_size: int,
    is_diagonal: bool,
    min_correlation: float,
    min_minutes: int,
) -> pd.DataFrame:
    """Find correlation edges between two blocks or within one, aggregated to one row per symbol."""
    symbols = np.empty(block_size if is_diagonal else 2 * block_size, object)
    left = slice(block_size)
    right = slice(-block_size, None)
    sums = np.zeros((len(_POWERS), block_size, block_size))
    for _, day_rows in groupby(tile, attrgetter("day")):
        # Missing minutes are zero for every power, so only overlapping minutes contribute.
        return_powers = np.zeros((3, len(symbols), _MINUTES_PER_DAY))
        for row in day_rows:
            symbol_index = row.place + block_size * (row.block != row.left)
            symbols[symbol_index] = row.symbol
            return_powers[:, symbol_index, row.minute] = (
                row.log_return ** np.arange(3)[:, None]
            )
        for total, (left_power, right_power) in zip(sums, _POWERS):
            total += (
                return_powers[left_power, left] @ return_powers[right_power, right].T
            )

    adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
    adjacency[left, right] = (sums[0] >= min_minutes) & (
        _correlations(sums) >= min_correlation
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    peers = symbols[_label_components(adjacency)]
    edges = pd.DataFrame(
        {"symbol": symbols, "peer": peers, "link_count": adjacency.sum(axis=1)}
    )
    return edges[edges["link_count"] > 0]


def _correlations(sums: np.ndarray) -> np.ndarray:
    """Compute Pearson correlations over overlapping minutes, with NaN for constant series."""
    count, x, y, xx, yy, xy = sums

    def scaled_stddev(total: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        variance = count * sum_squares - total**2
        return np.sqrt(
            np.where(variance > _ROUNDING_SHARE * count * sum_squares, variance, np.nan)
        )

    return (count * xy - x * y) / (scaled_stddev(x, xx) * scaled_stddev(y, yy))


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
