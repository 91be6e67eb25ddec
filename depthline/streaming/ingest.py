"""Streaming ingestion of order books into tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depthline import schemas
from depthline.jobs.ingest import ingest_books
from depthline.sources.store import Store
from depthline.sources.table import Layout, Table
from depthline.streaming.runner import start_stream

UNIQUE_SNAPSHOTS = Layout(
    schemas.SNAPSHOTS_SCHEMA, time="received_at", key=("seq",)
).by_minute()


def stream_ticks(
    books: DataFrame,
    store: Store,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a stream of order books as ticks and quarantine the rejected books."""
    return start_stream(
        books, partial(ingest_books, store.create()), checkpoint, trigger_interval
    )


def stream_unique_snapshots(
    snapshots: DataFrame,
    target: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate snapshots into a ``UNIQUE_SNAPSHOTS`` table, however late duplicates arrive."""
    return start_stream(
        snapshots, target.create().append_new, checkpoint, trigger_interval
    )
