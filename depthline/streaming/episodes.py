"""Streaming feed sessions and pressure flips, updated when out-of-order ticks arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthline import schemas
from depthline.functions.metrics import pressure_side
from depthline.functions.times import bucket_number, minute_number, shift_time
from depthline.operators.episodes import merge_sessions, build_partial_sessions
from depthline.operators.filters import strong_ticks
from depthline.operators.quality import MAX_TICK_GAP
from depthline.plans.timeline import TICK_ORDER, with_previous
from depthline.schemas import (
    LONG,
    PRICE,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from depthline.session import concurrently
from depthline.sources.table import Layout, LoadId, Table
from depthline.streaming.runner import start_stream

SESSIONS = Layout(
    build_schema(
        symbol=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        tick_count=LONG,
        low_price=PRICE,
        high_price=PRICE,
    ),
    time="ended_at",
)

_IMBALANCE_FIELDS = select_fields(
    schemas.TICKS_SCHEMA, "tick_id", "symbol", "ts", "imbalance"
)

FLIPS = Layout(
    build_schema(*_IMBALANCE_FIELDS, pressure=STRING, previous_ts=TIMESTAMP), time="ts"
).by_minute()

_BOUNDARY_TICKS = Layout(build_schema(*_IMBALANCE_FIELDS, batch=LONG), time="ts")

_STRONG_TICKS = _BOUNDARY_TICKS.by_minute()


def stream_feed_sessions(
    ticks: DataFrame,
    sessions: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    max_gap: timedelta = MAX_TICK_GAP,
) -> StreamingQuery:
    """Incrementally maintain a ``SESSIONS`` table, including open sessions.

    A tick can only extend or merge sessions that end no earlier than ``max_gap`` before it. The
    table is partitioned by end time, so an on-time micro-batch rewrites only the latest partition.
    """

    def update_sessions(batch: DataFrame, load_id: LoadId) -> None:
        lookback_period = bucket_number(
            shift_time("ts", -max_gap), sessions.layout.period
        )
        (min_period,) = batch.agg(F.min(lookback_period)).first()
        if min_period is None:
            return
        affected_periods = {
            period for period in sessions.periods() if period >= min_period
        }
        partial_sessions = build_partial_sessions(batch, max_gap)
        sessions.rewrite(
            affected_periods,
            lambda existing: merge_sessions(
                existing.unionByName(partial_sessions), max_gap
            ),
            load_id,
        )

    sessions.create()
    return start_stream(
        ticks.select("symbol", "ts", "mid_price"),
        update_sessions,
        checkpoint,
        trigger_interval,
    )


def stream_pressure_flips(
    ticks: DataFrame,
    flips: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a ``FLIPS`` table of the ticks at which strong pressure changed sides.

    A new strong tick affects its own flip status and that of the next strong tick. Strong ticks
    are stored under the checkpoint directory to look up these neighbours. Only the minutes affected
    by a micro-batch are read in full. For the remaining minutes of those hours, and for all other
    hours, only each symbol's first and last tick are read.
    """
    strong_tick_table = Table(flips.spark, f"{checkpoint}/strong_ticks", _STRONG_TICKS)
    minute_boundaries = Table(
        flips.spark, f"{checkpoint}/minute_edges", _BOUNDARY_TICKS
    )
    hour_boundaries = Table(flips.spark, f"{checkpoint}/hour_edges", _BOUNDARY_TICKS)

    def update_flips(batch: DataFrame, load_id: LoadId) -> None:
        added = strong_tick_table.append(
            batch.withColumn("batch", F.lit(load_id.number)), load_id
        )
        if not added.periods:
            return
        affected_hours = {
            minute * _STRONG_TICKS.period // _BOUNDARY_TICKS.period
            for minute in added.periods
        }
        is_unaffected_minute = ~minute_number("ts").isin(added.periods)
        context_ticks = (
            strong_tick_table.read(periods=added.periods)
            .union(
                minute_boundaries.read(periods=affected_hours).filter(
                    is_unaffected_minute
                )
            )
            .union(
                hour_boundaries.read(periods=hour_boundaries.periods() - affected_hours)
            )
        )
        affected_ticks = with_previous(
            context_ticks, TICK_ORDER, "ts", "imbalance", "batch"
        ).filter(F.greatest("batch", "previous.batch") == load_id.number)
        concurrently(
            flips.spark,
            lambda: flips.upsert(affected_ticks, load_id, _recompute_flip_alerts),
            lambda: minute_boundaries.upsert(
                added.rows, load_id, partial(_get_boundary_ticks, _STRONG_TICKS)
            ),
            lambda: hour_boundaries.upsert(
                added.rows, load_id, partial(_get_boundary_ticks, _BOUNDARY_TICKS)
            ),
        )

    flips.create()
    strong_tick_stream = strong_ticks(ticks).select(
        [column.name for column in _IMBALANCE_FIELDS]
    )
    return start_stream(strong_tick_stream, update_flips, checkpoint, trigger_interval)


def _recompute_flip_alerts(alerts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Replace the alerts for ``ticks`` by comparing each tick's pressure side with ``previous``."""
    new_alerts = ticks.filter(
        pressure_side() != pressure_side("previous.imbalance")
    ).withColumns({"pressure": pressure_side(), "previous_ts": F.col("previous.ts")})
    unaffected_alerts = alerts.join(ticks, ["symbol", *TICK_ORDER.order], "left_anti")
    return unaffected_alerts.unionByName(new_alerts.select(alerts.columns))


def _get_boundary_ticks(
    layout: Layout, edges: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return each symbol's first and last tick per partition across ``edges`` and new ``ticks``."""
    boundaries = F.array(
        TICK_ORDER.first("imbalance", "batch"), TICK_ORDER.last("imbalance", "batch")
    )
    return (
        edges.unionByName(ticks)
        .groupBy("symbol", layout.period_column())
        .agg(F.array_distinct(boundaries).alias("ends"))
        .select("symbol", F.inline("ends"))
    )
