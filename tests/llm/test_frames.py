"""Tests that joins to a lookup table too large to broadcast spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from depthline.llm.frames import MAX_BROADCAST_BYTES, Lookup
from tests.llm.building import collect_row_counts

NUM_ROWS = 6000


@pytest.fixture
def rows(spark, configure):
    """Return skewed rows: a third share one key and a third are null. Disables broadcast and AQE."""
    configure(MAX_BROADCAST_BYTES, -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=32).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark) -> Lookup:
    return Lookup.of(spark.range(0, NUM_ROWS, 2).select(F.col("id").alias("key"), "id"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    assert collect_row_counts(lookup.join_to(rows, "key", how)) == collect_row_counts(
        rows.join(lookup.table, "key", how)
    )


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(rows, lookup):
    def get_max_partition_size(skewed: bool) -> int:
        joined = lookup.join_to(rows, "key", "left", skewed)
        return max(collect_row_counts(joined.select(F.spark_partition_id())).values())

    assert get_max_partition_size(skewed=False) >= NUM_ROWS / 3
    assert get_max_partition_size(skewed=True) < NUM_ROWS / 6


def test_empty_table(rows, lookup):
    assert lookup.join_to(rows.limit(0), "key").collect() == []
