"""Streaming jobs that run until all available files in the data directory are processed.

When rerun with the same ``folder``, a job resumes from its checkpoint and processes only new files.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.functions.levels import level_counts
from depthline.operators.latest import get_latest_tick_per_symbol
from depthline.operators.ticks import summarize_ticks
from depthline.plans.ranking import get_latest_n_per_key
from depthline.plans.timeline import Timeline
from depthline.queries import sql_parts as sql
from depthline.queries.defaults import MIDNIGHT, open_store
from depthline.schemas import MEASURES, ROLLUP_KEY
from depthline.session import make_scratch_path
from depthline.sources.feeds import parse_snapshot_books
from depthline.sources.landed import DataDirectory
from depthline.sources.table import Layout, Table
from depthline.streaming import episodes, ingest, latest, rollups, sockets


class _StreamReplay:
    """Input streams, output tables and checkpoint location for a streaming job."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None):
        self.data = DataDirectory(spark, data_dir)
        self.root = folder or make_scratch_path(spark, "stream")
        self.checkpoint = f"{self.root}/checkpoint"

    @property
    def ticks(self) -> DataFrame:
        return self.data.stream("stored_ticks")

    def table(self, name: str, layout: Layout) -> Table:
        return Table(self.data.spark, f"{self.root}/{name}", layout)


def stream_ticks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream snapshots into a store's tick table and return the stored ticks."""
    store = open_store(spark, folder)
    books = parse_snapshot_books(
        DataDirectory(spark, data_dir).stream("book_snapshots")
    )
    ingest.stream_ticks(
        books, store, f"{store.root}/checkpoints/ticks"
    ).awaitTermination()
    return summarize_ticks(store.ticks.read(), id_name="seq")


STREAM_TICKS_SQL = f"""
SELECT seq, ts, symbol, {sql.METRICS}, bid_levels, ask_levels FROM {sql.SNAPSHOT_TICKS}
"""


def stream_unique_snapshots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the snapshot stream and write it to a table."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("snapshots", ingest.UNIQUE_SNAPSHOTS)
    snapshots = job.data.stream("book_snapshots")
    ingest.stream_unique_snapshots(snapshots, sink, job.checkpoint).awaitTermination()
    return sink.read().select("seq", "symbol", "ts", "received_at", *level_counts())


STREAM_UNIQUE_SNAPSHOTS_SQL = f"""
SELECT seq, symbol, ts, received_at, coalesce(len(bids), 0) AS bid_levels,
    coalesce(len(asks), 0) AS ask_levels
FROM {sql.UNIQUE_SNAPSHOTS}
"""


def stream_rollups(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a rollup table from the tick stream, including arbitrarily late ticks."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("rollups", rollups.LIVE_ROLLUPS)
    rollups.stream_rollups(job.ticks, sink, job.checkpoint).awaitTermination()
    return sink.read().select(*ROLLUP_KEY, *MEASURES)


STREAM_ROLLUPS_SQL = (
    f"SELECT * EXCLUDE (tick_count) FROM {sql.compute_minute_rollups('stored_ticks')}"
)


def stream_on_time_rollups(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Roll up the snapshot stream, routing late arrivals to a separate table for backfill."""
    job = _StreamReplay(spark, data_dir, folder)
    rollup_sink = job.table("rollups", rollups.LIVE_ROLLUPS)
    late_sink = job.table("late_ticks", rollups.LATE_TICKS)
    snapshots = job.data.stream("book_snapshots")
    rollups.stream_on_time_rollups(
        snapshots, rollup_sink, late_sink, job.checkpoint
    ).awaitTermination()
    return rollup_sink.read().select(*ROLLUP_KEY, *MEASURES, "tick_count")


STREAM_ON_TIME_ROLLUPS_SQL = f"""
SELECT * FROM {sql.compute_minute_rollups(sql.SNAPSHOT_TICKS, f"NOT {sql.IS_LATE}")}
"""


def stream_sliding_extremes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track spread and pressure extremes over five-minute windows that slide every minute."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("windows", rollups.SLIDING_EXTREMES)
    rollups.stream_sliding_extremes(job.ticks, sink, job.checkpoint).awaitTermination()
    return sink.read()


STREAM_SLIDING_EXTREMES_SQL = f"""
SELECT symbol, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS tick_count,
    max(spread) AS max_spread, max(imbalance) AS max_buy_pressure,
    min(imbalance) AS max_sell_pressure
FROM (SELECT *, unnest(range(5)) AS back FROM {sql.TIMESTAMPED_TICKS}) GROUP BY 1, 2
"""


def stream_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Log changes to each symbol's latest tick and return the latest entry per symbol."""
    job = _StreamReplay(spark, data_dir, folder)
    change_log = job.table("changes", latest.CHANGE_LOG)
    latest.stream_latest(
        job.data.follow_ticks(), change_log, job.checkpoint
    ).awaitTermination()
    return get_latest_tick_per_symbol(change_log.read())


STREAM_LATEST_SQL = (
    f"SELECT symbol, tick_id, ts, {sql.METRICS} FROM {sql.newest_ticks(1)}"
)


def broadcast_ticks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each symbol's latest tick to its subscribers and return each one's last message."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("deliveries", latest.DELIVERIES)
    read_subscriptions = partial(job.data.read, "subscriptions")
    ticks = job.data.follow_ticks()
    latest.broadcast_ticks(
        ticks, read_subscriptions, sink, job.checkpoint
    ).awaitTermination()
    latest_deliveries = get_latest_n_per_key(
        sink.read(), Timeline("subscriber_id", "ts", ("tick_id",)), 1
    )
    return latest_deliveries.select(
        "subscriber_id", "symbol", "tick_id", "ts", "payload"
    )


def stream_tape(
    spark: SparkSession,
    data_dir: str,
    live_from: datetime = MIDNIGHT,
    folder: str | None = None,
) -> DataFrame:
    """Seed each symbol's tape with ticks before ``live_from``, then stream the remaining ticks."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("tapes", latest.TAPES)
    is_live = F.col("ts") >= F.lit(live_from)
    live_ticks = job.data.follow_ticks().filter(is_live)
    history = job.data.ticks.filter(~is_live)
    latest.stream_tape(
        live_ticks, sink, job.checkpoint, history=history
    ).awaitTermination()
    return sink.read().select(
        "symbol",
        "position",
        "tick_id",
        "ts",
        "best_bid",
        "best_ask",
        "spread",
        "imbalance",
    )


STREAM_TAPE_SQL = f"""
SELECT symbol, position, tick_id, ts, best_bid, best_ask, spread, imbalance
FROM {sql.newest_ticks(15)}
"""


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each symbol's ticks, starting a new session after a gap of over five seconds."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("sessions", episodes.SESSIONS)
    episodes.stream_feed_sessions(job.ticks, sink, job.checkpoint).awaitTermination()
    return sink.read()


STREAM_FEED_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER {sql.TICK_ORDER_WINDOW} > INTERVAL 5 SECOND, true) AS starts
    FROM {sql.TIMESTAMPED_TICKS})
SELECT symbol, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS tick_count,
    min(mid_price) AS low_price, max(mid_price) AS high_price
FROM (SELECT *, sum(starts::INT) OVER {sql.TICK_ORDER_WINDOW} AS stretch FROM marked)
GROUP BY symbol, stretch
"""


def stream_pressure_flips(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert on each reversal between strong buy and strong sell pressure."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("flips", episodes.FLIPS)
    episodes.stream_pressure_flips(job.ticks, sink, job.checkpoint).awaitTermination()
    return sink.read().select(
        "tick_id", "symbol", "ts", "pressure", "imbalance", "previous_ts"
    )


STREAM_PRESSURE_FLIPS_SQL = f"""
SELECT tick_id, symbol, ts, {sql.pressure()} AS pressure, imbalance,
    lag(ts) OVER ticks AS previous_ts
FROM {sql.TIMESTAMPED_TICKS} WHERE abs(imbalance) >= 0.5
WINDOW ticks AS {sql.TICK_ORDER_WINDOW} QUALIFY pressure <> lag(pressure) OVER ticks
"""


def stream_latency_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor feed latency and errors per symbol and minute from the stream of browser reports."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("latency", sockets.LATENCY_MINUTES)
    reports = job.data.stream("socket_events")
    sockets.stream_latency_monitor(reports, sink, job.checkpoint).awaitTermination()
    return sink.read().drop("latency_count", "latency_sum")


STREAM_LATENCY_MONITOR_SQL = f"""
SELECT symbol, date_trunc('minute', observed_at) AS minute_bucket, count(*) AS report_count,
    count(*) FILTER (status = 'ERR') AS error_count, avg(latency_ms) AS mean_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM {sql.REPORT_LATENCIES} WHERE observed_at IS NOT NULL GROUP BY 1, 2
"""


def stream_receipt_matches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join the report and tick streams to show which prices each subscriber received."""
    job = _StreamReplay(spark, data_dir, folder)
    sink = job.table("matches", sockets.MATCHES)
    reports = job.data.stream("socket_events")
    sockets.stream_receipt_matches(
        reports, job.ticks, sink, job.checkpoint
    ).awaitTermination()
    return sink.read()


STREAM_RECEIPT_MATCHES_SQL = f"""
SELECT report_id, tick_id, subscriber_id, r.symbol, observed_at, ts, micro_price, imbalance
FROM {sql.REPORT_LATENCIES} r JOIN stored_ticks t ON r.symbol = t.symbol AND tick_ts = ts
"""
