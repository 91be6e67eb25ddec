"""DataFrame helpers shared by the corpus operators."""

import math
import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.plans.shaping import estimate_size_bytes, get_shuffle_partitions
from depthline.session import cached, checkpoint_to_shared_storage

MAX_BROADCAST_BYTES = "spark.depthline.maxBroadcastBytes"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_PARTITION_BYTES = 1 << 18
_MAX_PARTITION_BYTES = 1 << 22


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table for joins, with its row count and estimated size in bytes."""

    table: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame, row_bytes: Column | int = 64) -> "Lookup":
        """Materialize and checkpoint a DataFrame, coalescing by size to avoid small files.

        ``row_bytes`` is an upper bound on the in-memory size of a row.
        """
        with cached(df) as cached_df:
            count, size = cached_df.agg(
                F.count("*"), F.zeroifnull(F.sum(F.lit(row_bytes)))
            ).first()
            return cls(
                checkpoint_to_shared_storage(
                    cached_df.coalesce(size // _MAX_PARTITION_BYTES + 1)
                ),
                count,
                size,
            )

    def join_to(
        self, df: DataFrame, key: str, how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Join ``df`` with this table on the right: ``inner``, ``left``, ``semi`` or ``anti``.

        The table is broadcast if its size is at most ``spark.depthline.maxBroadcastBytes``, 32 MiB
        by default. Otherwise both sides are shuffled and hot keys are salted. Detecting hot keys
        takes an extra pass over ``df``; use ``skewed=False`` to skip it when skew is not possible.
        """
        if self.size <= int(
            df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(32 << 20))
        ):
            return df.join(F.broadcast(self.table), key, how)
        num_salts = _compute_salt_counts(df, key) if skewed else None
        if num_salts is None:
            return df.join(self.table.hint("merge"), key, how)
        # Salt by partition id: a hot key's rows may be identical, but they span several partitions.
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id()), num_salts)
        )
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
            "_salt"
        )


def _compute_salt_counts(df: DataFrame, key: str) -> Column | None:
    """Return the number of salts for each join key, or None if no salting is needed.

    Rows are counted in four hash buckets per shuffle partition, so no key is shuffled or collected.
    A bucket gets one salt per average partition's worth of rows, which grows the other side of the
    join by at most about 25%.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(key), F.lit(4 * num_partitions)).cast("int")
    counts = dict(df.groupBy(bucket).count().collect())
    avg_rows = sum(counts.values()) / num_partitions
    hot_buckets = {
        bucket_id: math.ceil(count / avg_rows)
        for bucket_id, count in counts.items()
        if count > avg_rows
    }
    if not hot_buckets:
        return None
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_buckets)), F.lit(list(hot_buckets.values()))
    )
    return F.coalesce(F.try_element_at(salt_counts, bucket), F.lit(1))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Tune the partitioning and Arrow batch size of a text DataFrame for Python UDFs.

    Inputs of a few megabytes are repartitioned across the cores; larger ones already have enough
    splits. Arrow batches are limited to 4 MiB unless the session already sets a limit, because
    every task holds several off-heap copies of a batch.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, "4m")
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    num_partitions = min(cores, size // _MIN_PARTITION_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size < cores * _MAX_PARTITION_BYTES
        else df
    )


def sanitize_text(column: str) -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def number_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, a sanitized non-null ``text`` and a unique ``doc_number`` for each row.

    Numbers are unique even if ids are duplicated. Each partition is sorted first, so a retried
    task assigns the same numbers.
    """
    return (
        prepare_for_udf(documents)
        .select(F.col("doc_id").cast("long"), sanitize_text("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("doc_number", F.monotonically_increasing_id())
    )


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unnest_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing same-named columns."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def uniform(*seeds: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def sample_training_data(
    examples: DataFrame, max_rows: int, max_bytes: int, stratum: Column
) -> DataFrame:
    """Return a stratified sample of distinct ``(text, label)`` rows with a ``draw`` sort key.

    Sampling is hash-based, so it is reproducible. Every stratum gets an equal quota of ``max_rows``
    rows and ``max_bytes`` bytes of text, and is downsampled to meet both in expectation. A stratum
    within its quota is kept in full, and texts are never truncated.
    """
    totals = (
        examples.groupBy(stratum)
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .collect()
    )
    downsample_factors = (
        F.when(
            stratum == name,
            len(totals) * max(num_rows / max_rows, num_bytes / max_bytes),
        )
        for name, num_rows, num_bytes in totals
    )
    return (
        examples.filter(
            uniform("text", "label") * F.coalesce(*downsample_factors, F.lit(0.0)) < 1
        )
        .select("text", "label", F.xxhash64("label", "text").alias("draw"))
        .distinct()
    )
