"""Upserts implemented as a full outer join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_rows(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``stored``, updating rows that match on key and inserting the rest.

    Columns missing from ``updates`` keep their stored value and are null in inserted rows. Keys
    must be unique and non-null on both sides.
    """
    update_cols = [
        name for name in stored.columns if name in updates.columns and name not in key
    ]
    update_structs = updates.select(*key, F.struct(*update_cols).alias("_update"))

    def merge_column(name: str) -> Column:
        if name not in update_cols:
            return F.col(name)
        update = F.col("_update")
        return F.when(update.isNull(), F.col(name)).otherwise(update[name]).alias(name)

    return stored.join(update_structs, list(key), "full").select(
        *map(merge_column, stored.columns)
    )
