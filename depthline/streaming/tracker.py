"""The tracker: the single long-running job that keeps a store up to date."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depthline.jobs.ingest import ingest_books
from depthline.jobs.upkeep import (
    merge_ticks_into_rollups,
    purge_store,
    recompute_rollups,
)
from depthline.operators.filters import TICK_RETENTION, lookback_start
from depthline.sources.feeds import read_books
from depthline.sources.store import Store
from depthline.sources.table import LoadId
from depthline.streaming.runner import schedule_while_active, start_stream

_log = logging.getLogger(__name__)

PURGE_INTERVAL = timedelta(minutes=10)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def start_tracker(
    source: str,
    store: Store,
    clock: Clock = utc_now,
    every: timedelta | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Initialize the store, backfill the last hour, and start streaming snapshots from ``source``.

    Each micro-batch stores its ticks and merges them into the per-minute rollups, however late
    they are. Both steps are idempotent, so the job can safely stop at any point. A purge runs
    every ten minutes between micro-batches and, if ``every`` is set, also while the source is idle.
    """
    started_at = clock()
    store.create()
    if store.ticks.complete_since is None:
        # A previous writer may have purged ticks older than the retention period.
        store.ticks.trust_from(lookback_start(started_at, TICK_RETENTION))
    if store.rollups.complete_since is None:
        store.rollups.trust_from(store.ticks.complete_since)
    recompute_rollups(store, store.ticks.complete_since)
    last_purged_at = started_at

    def purge_if_due() -> None:
        nonlocal last_purged_at
        with store.writing:
            if (now := clock()) - last_purged_at >= PURGE_INTERVAL:
                purge_store(store, now)
                _log_leftovers(store)
                last_purged_at = now

    def process_batch(books: DataFrame, load: LoadId) -> None:
        with store.writing:
            ingested = ingest_books(store, books, load)
            merge_ticks_into_rollups(store, ingested.rows, ingested.periods)
            purge_if_due()

    books = read_books(store.spark, source, fmt, streaming=True)
    query = start_stream(
        books, process_batch, f"{store.root}/checkpoints/tracker", every
    )
    if every is not None:
        schedule_while_active(query, every, purge_if_due)
    return query


def run_tracker(
    source: str,
    store: Store,
    clock: Clock = utc_now,
    every: timedelta | None = None,
    fmt: str = "parquet",
    stopped_at: datetime | None = None,
) -> None:
    """Run the tracker until ``source`` is drained (or until stopped, with ``every``), then purge.

    To replay a recorded period, pass a clock fixed at its start time and set ``stopped_at`` to
    its end time.
    """
    start_tracker(source, store, clock, every, fmt).awaitTermination()
    purge_store(store, stopped_at or clock(), grace=timedelta(0))
    _log_leftovers(store)


def _log_leftovers(store: Store) -> None:
    for name, table in store.tables.items():
        if unused_paths := table.leftovers():
            _log.info(
                "%d unused paths in %s; `depthline purge` lists them",
                len(unused_paths),
                name,
            )
