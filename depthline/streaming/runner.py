"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

import logging
import threading
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depthline.functions.times import to_micros
from depthline.plans.shaping import get_shuffle_partitions
from depthline.session import cached
from depthline.sources.table import LoadId

_log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, LoadId], object]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, with a load ID for idempotent table writes.

    ``every`` sets the trigger interval, and the query runs until stopped. Without it, the query
    processes all available data and terminates.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint counts as a new writer.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, LoadId(query_id or checkpoint, batch_id))

    writer = stream.writeStream.foreachBatch(on_batch).outputMode("update")
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{to_micros(every)} microseconds")
    return writer.start(checkpointLocation=checkpoint)


def start_stateful_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Like :func:`start_stream`, for a stream that aggregates in Spark's state store.

    State is committed only when a micro-batch is evaluated, so each batch is fully materialized
    once, even if it is a replay whose output has already been written.
    """

    def materialize_and_handle(batch: DataFrame, load: LoadId) -> None:
        # Spark fails to cache a batch that reports an output ordering; coalescing clears it.
        with cached(
            batch.coalesce(get_shuffle_partitions(batch.sparkSession))
        ) as updates:
            if updates.count():
                handler(updates, load)

    return start_stream(stream, materialize_and_handle, checkpoint, every)


def schedule_while_active(
    query: StreamingQuery, every: timedelta, task: Callable[[], object]
) -> None:
    """Run ``task`` on a timer until the query ends, since an idle stream triggers no micro-batches.

    The task runs concurrently with the micro-batches. Failures are logged and the task is retried.
    """

    def run_periodically() -> None:
        time.sleep(every.total_seconds())
        while query.isActive:
            try:
                task()
            except Exception:
                _log.exception("A chore of stream %s failed", query.id)
            time.sleep(every.total_seconds())

    threading.Thread(target=run_periodically, daemon=True).start()
