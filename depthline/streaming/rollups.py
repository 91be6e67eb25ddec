"""Streaming rollups and sliding-window extremes, updated incrementally from ticks."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline import schemas
from depthline.functions.metrics import is_late
from depthline.functions.times import MINUTE, to_micros, minute_bucket, shift_time
from depthline.operators.rollups import (
    merge_partial_rollups,
    partial_aggregate_exprs,
    compute_partial_rollups,
    with_measures,
)
from depthline.operators.ticks import tick_metrics
from depthline.plans.timeline import TICK_ORDER
from depthline.schemas import (
    LONG,
    MEASURES,
    METRICS,
    PRICE,
    RATIO,
    ROLLUP_KEY,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from depthline.session import concurrently
from depthline.sources.store import ROLLUP_TABLE
from depthline.sources.table import Layout, LoadId, Table
from depthline.streaming.runner import start_stateful_stream, start_stream

_PARTIAL_AGGREGATE_COLUMNS = (
    "tick_count",
    "price_sum",
    "price_squares",
    "imbalance_sum",
)

LIVE_ROLLUPS = Layout(
    build_schema(
        *select_fields(
            ROLLUP_TABLE.schema, *ROLLUP_KEY, *MEASURES, *_PARTIAL_AGGREGATE_COLUMNS
        )
    ),
    time="minute_bucket",
    key=ROLLUP_KEY,
)

LATE_TICKS = Layout(
    build_schema(
        *schemas.SNAPSHOTS_SCHEMA, *select_fields(schemas.TICKS_SCHEMA, *METRICS)
    ),
    time="ts",
)

SLIDING_EXTREMES = Layout(
    build_schema(
        symbol=STRING,
        window_start=TIMESTAMP,
        tick_count=LONG,
        max_spread=PRICE,
        max_buy_pressure=RATIO,
        max_sell_pressure=RATIO,
    ),
    time="window_start",
    key=("symbol", "window_start"),
)


def fold_into_rollups(rollups: Table, ticks: DataFrame, load: LoadId) -> None:
    """Merge ticks into a ``LIVE_ROLLUPS`` table by minute, without rereading earlier ticks."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return with_measures(
            merge_partial_rollups(existing.select(updates.columns).union(updates))
        )

    rollups.upsert(compute_partial_rollups(ticks), load, merge)


def stream_rollups(
    ticks: DataFrame,
    rollups: Table,
    checkpoint: str,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Stream ticks into a ``LIVE_ROLLUPS`` table, including partial results for the open minute.

    By default all ticks are included, however late. ``lateness`` sets a watermark: a minute closes
    once the latest tick is that far past its end, and ticks for closed minutes need a backfill.
    """
    rollups.create()
    ticks = ticks.select("symbol", "ts", "micro_price", "spread", "imbalance")
    if lateness is None:
        return start_stream(
            ticks, partial(fold_into_rollups, rollups), checkpoint, every
        )
    minute_aggregates = (
        ticks.withWatermark("ts", f"{to_micros(lateness)} microseconds")
        .groupBy("symbol", F.window("ts", "1 minute"))
        .agg(*partial_aggregate_exprs())
        .withColumn("minute_bucket", F.col("window.start"))
    )
    return start_stateful_stream(
        with_measures(minute_aggregates), rollups.upsert, checkpoint, every
    )


def stream_on_time_rollups(
    snapshots: DataFrame,
    rollups: Table,
    late_ticks: Table,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Roll up snapshots that arrive in their minute or the next; append the rest to ``late_ticks``.

    Lateness is based on each snapshot's own arrival time. Unlike a watermark, this does not
    depend on micro-batch boundaries.
    """
    rollups.create()
    late_ticks.create()

    def route_by_lateness(batch: DataFrame, load: LoadId) -> None:
        ticks = tick_metrics(batch)
        concurrently(
            rollups.spark,
            lambda: fold_into_rollups(rollups, ticks.filter(~is_late()), load),
            lambda: late_ticks.append(ticks.filter(is_late()), load),
        )

    return start_stream(snapshots, route_by_lateness, checkpoint, every)


def stream_sliding_extremes(
    ticks: DataFrame,
    windows: Table,
    checkpoint: str,
    every: timedelta | None = None,
    window_minutes: int = 5,
) -> StreamingQuery:
    """Maintain a ``SLIDING_EXTREMES`` table over ``window_minutes``, with a one-minute slide.

    Ticks are pre-aggregated per minute, so only the aggregates are exploded into their windows.
    """

    def aggregate_extremes(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*SLIDING_EXTREMES.key).agg(
            F.sum("tick_count").alias("tick_count"),
            F.max("max_spread").alias("max_spread"),
            F.max("max_buy_pressure").alias("max_buy_pressure"),
            F.min("max_sell_pressure").alias("max_sell_pressure"),
        )

    def upsert_batch(batch: DataFrame, load: LoadId) -> None:
        exploded = (
            aggregate_extremes(batch)
            .withColumn(
                "_back", F.explode(F.sequence(F.lit(0), F.lit(window_minutes - 1)))
            )
            .withColumn(
                "window_start", shift_time("window_start", -MINUTE, F.col("_back"))
            )
            .drop("_back")
        )
        windows.upsert(
            exploded,
            load,
            lambda existing, updates: aggregate_extremes(existing.unionByName(updates)),
        )

    tick_partials = TICK_ORDER.timed(ticks).select(
        "symbol", minute_bucket(), F.lit(1), "spread", "imbalance", "imbalance"
    )
    windows.create()
    return start_stream(
        tick_partials.toDF(*SLIDING_EXTREMES.schema.names),
        upsert_batch,
        checkpoint,
        every,
    )
