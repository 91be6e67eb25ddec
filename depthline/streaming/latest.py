"""Streaming jobs that publish the latest ticks for each symbol as they change."""

import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline import schemas
from depthline.operators.delivery import get_active_subscriptions
from depthline.operators.latest import DEFAULT_LIMIT, get_latest_tick_per_symbol
from depthline.operators.presentation import tick_payload
from depthline.plans.timeline import TICK_ORDER
from depthline.schemas import INT, LONG, METRICS, STRING, select_fields, build_schema
from depthline.sources.table import Layout, LoadId, Table
from depthline.streaming.runner import (
    schedule_while_active,
    start_stateful_stream,
    start_stream,
)

_TICK_COLUMNS = ("symbol", "tick_id", "ts")
_TAPE_COLUMNS = (*_TICK_COLUMNS, "best_bid", "best_ask", "spread", "imbalance")

CHANGE_LOG = Layout(
    build_schema(*select_fields(schemas.TICKS_SCHEMA, *_TICK_COLUMNS, *METRICS)),
    time="ts",
)

DELIVERIES = Layout(
    build_schema(
        *select_fields(schemas.TICKS_SCHEMA, *_TICK_COLUMNS),
        subscriber_id=LONG,
        payload=STRING,
    ),
    time="ts",
)

_LATEST_MESSAGES = Layout(
    build_schema(*select_fields(DELIVERIES.schema, *_TICK_COLUMNS, "payload")),
    key=("symbol",),
)

_LAST_SENT = Layout(
    build_schema(*select_fields(DELIVERIES.schema, "subscriber_id", "ts", "tick_id")),
    key=("subscriber_id",),
)

TAPES = Layout(
    build_schema(*select_fields(schemas.TICKS_SCHEMA, *_TAPE_COLUMNS), position=INT),
    key=("symbol", "position"),
)


def get_latest_tick_changes(ticks: DataFrame) -> DataFrame:
    """Return a stream that emits each symbol's latest tick only when it changes.

    The state is one row per symbol, and ticks are partially aggregated before the shuffle. Update
    mode would re-emit an unchanged row after a late tick, so the state records the micro-batch in
    which its tick first arrived, and only rows from the current micro-batch are emitted.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    value_columns = [name for name in ticks.columns if name not in _TICK_COLUMNS]
    return (
        TICK_ORDER.timed(ticks)
        .withColumn("_seniority", -batch_time)
        .groupBy("symbol")
        .agg(TICK_ORDER.last("_seniority", *value_columns).alias("newest"))
        .select("symbol", "newest.*")
        .filter(F.col("_seniority") == -batch_time)
        .drop("_seniority")
    )


def stream_latest(
    ticks: DataFrame,
    change_log: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append a symbol's latest tick to a ``CHANGE_LOG`` table whenever it changes."""
    changes = get_latest_tick_changes(ticks.select(CHANGE_LOG.schema.names))
    return start_stateful_stream(
        changes, change_log.create().append, checkpoint, trigger_interval
    )


def broadcast_ticks(
    ticks: DataFrame,
    get_subscriptions: Callable[[], DataFrame],
    deliveries: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append a message to a ``DELIVERIES`` table for each subscriber missing the latest tick.

    The latest message per symbol and the last tick sent to each subscriber are stored under the
    checkpoint directory, and ``get_subscriptions`` is called on every delivery run. Delivery runs
    at startup, after each micro-batch and, if ``trigger_interval`` is set, on a timer, so a new
    subscriber receives the current tick even for an idle symbol.
    """
    latest_messages = Table(deliveries.spark, f"{checkpoint}/newest", _LATEST_MESSAGES)
    last_sent = Table(deliveries.spark, f"{checkpoint}/last_sent", _LAST_SENT)
    sort_key = F.struct(*TICK_ORDER.order)
    writer = "broadcast"
    delivery_lock = threading.Lock()

    def deliver_pending() -> None:
        with delivery_lock:
            # Appending to the delivery table commits a run; the next run records it in last_sent.
            if last_load_id := deliveries.last_load(writer):
                last_sent.upsert(deliveries.last_added(writer).rows, last_load_id)
            subscriber_offsets = last_sent.read().select(
                "subscriber_id", sort_key.alias("had")
            )
            pending = (
                get_active_subscriptions(get_subscriptions())
                .join(subscriber_offsets, "subscriber_id", "left")
                .join(latest_messages.read(), "symbol")
                .filter(F.col("had").isNull() | (F.col("had") < sort_key))
            )
            if not pending.isEmpty():
                deliveries.append(
                    pending,
                    LoadId(writer, last_load_id.number + 1 if last_load_id else 0),
                )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        messages = get_latest_tick_per_symbol(batch).select(
            *_TICK_COLUMNS, tick_payload().alias("payload")
        )
        latest_messages.upsert(
            messages,
            load_id,
            lambda old, new: get_latest_tick_per_symbol(old.unionByName(new)),
        )
        deliver_pending()

    deliveries.create()
    if latest_messages.exists():
        deliver_pending()
    query = start_stream(ticks, process_batch, checkpoint, trigger_interval)
    if trigger_interval is not None:
        schedule_while_active(query, trigger_interval, deliver_pending)
    return query


def stream_tape(
    ticks: DataFrame,
    tapes: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    history: DataFrame | None = None,
    limit: int = DEFAULT_LIMIT,
) -> StreamingQuery:
    """Maintain a ``TAPES`` table of the latest ``limit`` deduplicated ticks per symbol.

    ``history`` is merged in on every startup, as it may have grown since the last run.
    """

    def get_latest_ticks(df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy("symbol").orderBy(
            *map(F.desc, TICK_ORDER.order)
        )
        return (
            TICK_ORDER.timed(df)
            .select(*_TAPE_COLUMNS, F.dense_rank().over(newest_first).alias("position"))
            .filter(F.col("position") <= limit)
            .dropDuplicates(list(TAPES.key))
        )

    def update_tapes(batch: DataFrame, load_id: LoadId | None = None) -> None:
        tapes.upsert(
            get_latest_ticks(batch),
            load_id,
            merge=lambda old, new: get_latest_ticks(old.unionByName(new)),
        )

    tapes.create()
    if history is not None:
        update_tapes(history)
    return start_stream(
        ticks.select(*_TAPE_COLUMNS), update_tapes, checkpoint, trigger_interval
    )
