"""Ingest order books into the store as ticks."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.json_text import encode_side
from depthline.functions.levels import SIDES
from depthline.operators.ticks import validate_books, split_validated_books
from depthline.plans.shaping import (
    RowNumbering,
    allocate_row_numbers,
    repartition_for_write,
)
from depthline.session import cached, concurrently
from depthline.sources.feeds import read_books, read_message_books
from depthline.sources.files import HadoopDirectory
from depthline.sources.store import Store
from depthline.sources.table import AppendResult, LoadId
from depthline.streaming.runner import start_stream


def append_ticks(
    store: Store, ticks: DataFrame, load: LoadId, ids: RowNumbering | None = None
) -> AppendResult:
    """Append ticks with their retained levels as JSON and IDs above any previously assigned.

    ``source_id`` keeps the source book's ID, which is stable across redeliveries. Pass ``ids`` if
    row numbers have already been allocated starting at the table's ``next_serial``.
    """
    ids = ids or allocate_row_numbers(ticks, store.ticks.next_serial)
    with_ids = ticks.sortWithinPartitions("source_id").withColumn("tick_id", ids.column)
    encoded = with_ids.withColumns({side: encode_side(side) for side in SIDES})
    return store.ticks.append(encoded, load, next_serial=ids.end)


def ingest_books(store: Store, books: DataFrame, load: LoadId) -> AppendResult:
    """Append valid books as ticks and quarantine invalid ones with a rejection reason.

    Books are validated once; a large load is read twice, first to balance the partitions. Both
    tables record the load ID, so a retry writes only to a table that has not committed it.
    """
    # Ticks with equal timestamps get IDs in source_id order, regardless of partitioning.
    keys = ("symbol", F.coalesce("ts", "received_at"))
    # Malformed records have no source ID, symbol or timestamp; only the payload distinguishes them.
    payload = F.col("payload") if "payload" in books.columns else F.lit(None)
    repartitioned = repartition_for_write(
        books, *keys, order=("source_id", *keys, F.xxhash64("received_at", payload))
    )
    with cached(validate_books(repartitioned)) as validated:
        ticks, rejected = split_validated_books(validated)
        # Counting rows here materializes the cache, so the writers do not both run validation.
        ids = allocate_row_numbers(ticks, store.ticks.next_serial)
        result, _ = concurrently(
            store.spark,
            lambda: append_ticks(store, ticks, load, ids),
            lambda: store.quarantine.append(rejected, load),
        )
    return result


def ingest_snapshots(store: Store, path: str, fmt: str = "parquet") -> None:
    """Ingest snapshot files that have not already been loaded from ``path``."""
    _ingest_new_files(store, read_books, path, fmt)


def ingest_feed_messages(store: Store, path: str, fmt: str = "parquet") -> None:
    """Ingest new raw feed message files, quarantining malformed messages with their payload."""
    _ingest_new_files(store, read_message_books, path, fmt)


def _ingest_new_files(
    store: Store, read_fn: Callable[..., DataFrame], path: str, fmt: str
) -> None:
    """Stream all available files, using a checkpoint keyed by the path's normalized URI."""
    uri = HadoopDirectory(store.spark, path).uri
    checkpoint = (
        f"{store.root}/checkpoints/load-{hashlib.sha256(uri.encode()).hexdigest()[:32]}"
    )
    books = read_fn(store.spark, uri, fmt, streaming=True)
    start_stream(
        books, partial(ingest_books, store.create()), checkpoint
    ).awaitTermination()
