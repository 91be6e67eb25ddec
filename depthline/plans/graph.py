"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in the longest path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.session import checkpoint_to_shared_storage

# Maximum number of buckets that one node's edges are distributed across.
_NUM_SALT_BUCKETS = 4096


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node."""
    parent_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    parent_edges = parent_edges.distinct()
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint_to_shared_storage(
            _small_star(_large_star(parent_edges))
        )
    return parent_edges


def with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the node's smallest neighbour, to each ``(node, other)`` edge.

    The root of a large component ends up with an edge to every member, so the edges are salted.
    Only one partial minimum per non-empty salt bucket is shuffled to the node's final task.
    """
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("other"), F.lit(_NUM_SALT_BUCKETS))
    )
    partial_mins = salted.groupBy("node", "salt").agg(F.min("other").alias("least"))
    node_mins = partial_mins.withColumn(
        "least", F.min("least").over(Window.partitionBy("node"))
    )
    return salted.join(node_mins, ["node", "salt"]).drop("salt")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node either points to a single root or has only incoming edges."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    unconverged = by_node.agg(
        F.count("*").alias("degree"), F.min("other").alias("least")
    ).filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
    return unconverged.isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_min_neighbour(_symmetrize_edges(edges))
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("least", "node").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_min_neighbour(edges.withColumnRenamed("root", "other"))
        .select(
            F.explode(F.array("node", "other")).alias("node"),
            F.col("least").alias("root"),
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
