"""Tests that a high-degree node does not cause partition skew."""

from pyspark.sql import functions as F

from depthline.plans.graph import with_min_neighbour


def test_hub_edges_are_distributed_across_all_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    node = F.when(F.col("id") < 30_000, 0).otherwise(F.col("id"))
    edges_df = spark.range(5, 40_000).select(
        node.alias("node"), F.col("id").alias("other")
    )
    result_df = with_min_neighbour(edges_df).withColumn("task", F.spark_partition_id())
    hub_min_neighbour = F.when(F.col("node") == 0, F.col("least"))
    partition_stats = (
        result_df.groupBy("task")
        .agg(F.count("*"), F.collect_set(hub_min_neighbour))
        .collect()
    )
    assert sum(row_count for _, row_count, _ in partition_stats) == 39_995
    assert all(
        row_count < 6000 and min_neighbours == [5]
        for _, row_count, min_neighbours in partition_stats
    )
