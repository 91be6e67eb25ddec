"""Many-to-one joins against a computed lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.session import checkpoint_to_shared_storage

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table with one row per key, avoiding skew from hot keys.

    Spark cannot predict the size of an aggregate and would shuffle ``df`` before finding out, so
    the lookup is materialized and counted first. A small lookup is broadcast. Otherwise ``df`` is
    salted with a hash of ``spread_by`` and the lookup is replicated to every salt bucket.
    """
    lookup = checkpoint_to_shared_storage(lookup)
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), key, "left")
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS)))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")
