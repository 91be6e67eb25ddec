"""Helpers for partitioning, size estimation and query plan tuning."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES_PER_TASK = "spark.depthline.bytesPerTask"
SMALLEST_SHARE_BYTES = 1 << 19

# Catalyst's default size estimate for a source without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive, reused columns without letting Catalyst inline them.

    Predicate pushdown inlines a projected expression everywhere a filter references it, which
    would parse the same JSON repeatedly. Generator output is never inlined, so the columns are
    wrapped in a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    struct_col = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def repartition_for_reuse(df: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` so that several branches of a plan can reuse the exchange.

    Spark reuses an exchange only if all branches read the same columns and rows. The generator
    stops their projections and filters from being pushed below it.

    Spark chooses the number of partitions unless that could be fewer than ``tasks``.
    """
    spark = df.sparkSession
    use_default = tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    shuffled = df.repartition(*keys) if use_default else df.repartition(tasks, *keys)
    non_key_cols = {name: F.col(name) for name in df.columns if name not in keys}
    return with_columns_no_inline(shuffled, **non_key_cols)


class RowNumbering(NamedTuple):
    """A row number expression and the exclusive end of its allocated range."""

    column: Column
    end: int


def allocate_row_numbers(df: DataFrame, first: int) -> RowNumbering:
    """Count rows per partition and allocate consecutive row numbers starting at ``first``."""
    partition_id = F.spark_partition_id()
    counts = dict(
        df.select(partition_id.alias("part")).groupBy("part").count().collect()
    )
    sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    local_index = F.monotonically_increasing_id() % (1 << 33)
    offsets = F.lit(list(accumulate(sizes, initial=first)))
    return RowNumbering(
        offsets[partition_id] + local_index, first + sum(counts.values())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks are needed for each to process ``spark.depthline.bytesPerTask``.

    Spark sizes tasks by compressed bytes, but sorted or cached rows take 10 to 30 times as much
    space. Sources of unknown size are ignored, so on their own they yield a single task.
    """
    bytes_per_task = int(df.sparkSession.conf.get(BYTES_PER_TASK, str(8 << 20)))
    # Catalyst estimates a join as the product of its sides, so cap the estimate at the source size.
    size_bytes = min(estimate_size_bytes(df), _estimate_source_bytes(df))
    return max(1, math.ceil(size_bytes / bytes_per_task))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a source DataFrame across all cores if its splits would use at most half of them.

    A small batch is often a single file, whose books would otherwise be parsed on one core. Large
    inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_for_write(
    df: DataFrame, *keys: Column | str, order: Sequence[Column | str]
) -> DataFrame:
    """Repartition before a write, similarly to :func:`ensure_min_parallelism`.

    Each partition becomes a file, so a small batch is hash-partitioned by ``keys`` over fewer
    cores, or left unchanged. A batch too large for one task is always range-partitioned by
    ``order``, because a single split or key may hold most of the data.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, estimate_size_bytes(df) // SMALLEST_SHARE_BYTES)
    if (tasks := estimate_task_count(df)) > 1:
        return df.repartitionByRange(
            max(num_partitions, tasks, df.rdd.getNumPartitions()), *order
        )
    if num_partitions > 1 and 2 * df.rdd.getNumPartitions() <= num_partitions:
        return df.repartition(num_partitions, *keys)
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, as shown by ``explain("cost")``, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
