"""Maintenance jobs that refresh rollups and enforce table retention."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.times import MINUTE, ceil_datetime
from depthline.operators.filters import ROLLUP_RETENTION, TICK_RETENTION, lookback_start
from depthline.operators.rollups import (
    merge_partial_rollups,
    compute_partial_rollups,
    upsert_rollups,
    with_measures,
    with_rollup_ids,
)
from depthline.plans.shaping import repartition_for_reuse
from depthline.schemas import ROLLUP_KEY
from depthline.session import concurrently
from depthline.sources.store import Store
from depthline.sources.table import READER_GRACE_PERIOD, PartitionId


def recompute_rollups(store: Store, since: datetime) -> None:
    """Recompute and upsert rollups from stored ticks for minutes starting at or after ``since``.

    Partially purged minutes are skipped, because their existing rollups were computed from more
    ticks than remain.
    """
    first_minute = ceil_datetime(
        max(since, store.ticks.complete_since or since), MINUTE
    )
    partials = compute_partial_rollups(
        store.ticks.read(since=first_minute), MINUTE, _max_tick_id("tick_id")
    )
    store.rollups.upsert(with_measures(partials), merge=upsert_rollups)


def merge_ticks_into_rollups(
    store: Store, ticks: DataFrame, partitions: set[PartitionId] | None = None
) -> None:
    """Incrementally merge the latest batch of ticks into minute rollups, reading no other ticks.

    Each rollup records its highest tick ID, so this is idempotent and safe after a backfill.
    Minutes before the rollup table's ``complete_since`` are skipped, as are imported rollups that
    have no partial aggregates and whose ticks have been purged.

    ``partitions`` are the ticks' hourly partitions, if known. Their rollups use the same ones.
    """
    minute = F.col("minute_bucket")
    window = Window.partitionBy(*ROLLUP_KEY)
    cannot_rebuild = F.col("tick_count").isNull() & (
        minute < F.lit(store.ticks.complete_since)
    )

    def merge(existing: DataFrame, partials: DataFrame) -> DataFrame:
        is_new = F.col("rollup_id").isNull()
        new_max_id = F.max(F.when(is_new, F.col("last_tick_id"))).over(window)
        old_max_id = F.max(F.when(~is_new, F.col("last_tick_id"))).over(window)
        can_update = ~F.bool_or(cannot_rebuild.eqNullSafe(True)).over(window)
        combined = with_rollup_ids(existing).unionByName(
            partials, allowMissingColumns=True
        )
        combined = repartition_for_reuse(combined, *ROLLUP_KEY).withColumns(
            {
                "revised": new_max_id.isNotNull()
                & (old_max_id.isNull() | (old_max_id < new_max_id))
                & can_update,
                "stored_id": F.max("rollup_id").over(window),
            }
        )
        merged = merge_partial_rollups(
            combined.filter(F.col("revised") & F.col("tick_count").isNotNull()),
            ROLLUP_KEY,
            _max_tick_id("last_tick_id"),
            F.max("stored_id").alias("rollup_id"),
        )
        unchanged = combined.filter(~F.col("revised") & ~is_new).select(
            existing.columns
        )
        return unchanged.unionByName(with_rollup_ids(with_measures(merged)))

    partials = compute_partial_rollups(ticks, MINUTE, _max_tick_id("tick_id"))
    if since := store.rollups.complete_since:
        partials = partials.filter(minute >= F.lit(since))
        if partitions:
            first_hour = store.rollups.layout.period_of(since)
            partitions = {hour for hour in partitions - {None} if hour >= first_hour}
    store.rollups.upsert(partials, merge=merge, periods=partitions)


def refresh_rollups(store: Store, as_of: datetime) -> None:
    """Recompute the current minute, plus the previous one to pick up late-arriving ticks."""
    recompute_rollups(store, lookback_start(as_of, MINUTE))


def backfill_rollups(
    store: Store, as_of: datetime, lookback: timedelta = TICK_RETENTION
) -> None:
    """Backfill missing rollups and replace stale ones after downtime."""
    recompute_rollups(store, lookback_start(as_of, lookback))


def purge_store(
    store: Store,
    as_of: datetime,
    tick_retention: timedelta = TICK_RETENTION,
    rollup_retention: timedelta = ROLLUP_RETENTION,
    grace: timedelta = READER_GRACE_PERIOD,
) -> None:
    """Remove expired rows from the stored tables. Quarantined books use the rollup retention.

    Files written by this run are deleted once they have been unreferenced for ``grace``.
    """
    retention = {
        store.ticks: tick_retention,
        store.rollups: rollup_retention,
        store.quarantine: rollup_retention,
    }
    purge_tasks = (
        partial(table.expire, as_of - ttl) for table, ttl in retention.items()
    )
    with store.writing:
        concurrently(store.spark, *purge_tasks)
        for table in retention:
            table.reclaim(grace)


def _max_tick_id(column: str) -> Column:
    return F.max(column).alias("last_tick_id")
