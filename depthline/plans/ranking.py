"""Top-N rows and exact medians for potentially very large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.plans.timeline import Timeline, cumulative_window

_BINS_PER_DOUBLING = 16


def get_top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``n``
    rows per key.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def get_latest_n_per_key(df: DataFrame, timeline: Timeline, n: int) -> DataFrame:
    """Return the latest ``n`` rows per key; ``position`` is 1 for the most recent."""
    newest_first = [F.desc(name) for name in timeline.order]
    return get_top_n_per_key(timeline.timed(df), timeline.key, newest_first, n)


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact median of the finite doubles in ``value_col`` per key, keeping its name.

    The built-in median holds a whole group in one task's memory. This uses a log-scale histogram
    to find the one or two narrow bins that contain the median, then sorts only the distinct
    values in those bins.
    """
    value = F.col(value_col)
    magnitude = F.floor(F.log2(F.abs(value)) * _BINS_PER_DOUBLING)
    binned = df.filter(value.isNotNull()).select(
        key, value_col, F.struct(F.signum(value), magnitude).alias("_bin")
    )

    def contains_median(preceding_count: Column) -> Column:
        median_rank = F.col("_total") / 2
        return (preceding_count <= median_rank) & (
            median_rank <= preceding_count + F.col("_count")
        )

    by_key = Window.partitionBy(key)
    median_bins = (
        binned.groupBy(key, "_bin")
        .agg(F.count("*").alias("_count"), F.min(value_col).alias("_low"))
        .withColumn(
            "_below", F.sum("_count").over(by_key.orderBy("_low")) - F.col("_count")
        )
        .withColumn("_total", F.sum("_count").over(by_key))
        .filter(contains_median(F.col("_below")))
        .select(key, "_bin", "_below", "_total")
    )
    bin_window = cumulative_window(Window.partitionBy(key, "_bin").orderBy(value_col))
    return (
        binned.groupBy(key, "_bin", value_col)
        .agg(F.count("*").alias("_count"))
        .join(median_bins, [key, "_bin"])
        .withColumn(
            "_before",
            F.col("_below") + F.sum("_count").over(bin_window) - F.col("_count"),
        )
        .filter(contains_median(F.col("_before")))
        .groupBy(key)
        .agg(F.avg(value_col).alias(value_col))
    )
