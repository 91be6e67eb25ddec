"""Hourly archive tables, retained after their source ticks and rollups expire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.times import DAY
from depthline.operators.history import compute_hourly_rollups
from depthline.operators.sketches import build_imbalance_summaries
from depthline.plans.merging import upsert_rows
from depthline.sources.table import Layout, Table

_HOUR_KEY = ("symbol", "hour_start")


def archive_hourly_rollups(rollups: DataFrame, path: str) -> Table:
    """Aggregate minute rollups into the hourly table at ``path``."""
    return _upsert_hourly_rows(
        compute_hourly_rollups(rollups), path, coverage="minute_count"
    )


def archive_imbalance_summaries(ticks: DataFrame, path: str) -> Table:
    """Summarize tick imbalance into the hourly table at ``path``."""
    return _upsert_hourly_rows(
        build_imbalance_summaries(ticks), path, coverage="tick_count"
    )


def _upsert_hourly_rows(hourly_df: DataFrame, path: str, coverage: str) -> Table:
    """Upsert hourly rows, skipping any with less coverage than the archived row after a purge."""

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        archived = existing.select(*_HOUR_KEY, F.col(coverage).alias("_archived"))
        updates = incoming.join(archived, list(_HOUR_KEY), "left").filter(
            F.col(coverage) >= F.zeroifnull("_archived")
        )
        return upsert_rows(existing, updates, _HOUR_KEY)

    layout = Layout(hourly_df.schema, time="hour_start", key=_HOUR_KEY, period=DAY)
    table = Table(hourly_df.sparkSession, path, layout).create()
    table.upsert(hourly_df, merge=merge)
    return table
