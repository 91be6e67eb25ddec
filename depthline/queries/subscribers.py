"""Subscriber queries for the live feed: tick publication, delivery and client-side health."""

from pyspark.sql import DataFrame, SparkSession

from depthline.operators import delivery, latest, sockets
from depthline.queries import sql_parts as sql
from depthline.sources.landed import DataDirectory

_SUBSCRIPTION_JOIN_CONDITION = (
    "t.symbol = s.symbol AND opened_at <= ts AND ts < coalesce(closed_at, 'infinity')"
)


def conflate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick per symbol in each 100-millisecond polling interval."""
    return latest.conflate_ticks(
        DataDirectory(spark, data_dir).ticks.drop("bids", "asks")
    )


CONFLATE_TICKS_SQL = f"""
SELECT symbol, slot_start, tick_id, ts, {sql.METRICS}, skipped
FROM {sql.SLOTTED_TICKS} WHERE published
"""


def route_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each published tick to its symbol's active subscribers."""
    data = DataDirectory(spark, data_dir)
    return delivery.route_ticks(data.ticks, data.subscriptions)


ROUTE_TICKS_SQL = f"""
SELECT subscriber_id, tick_id, t.symbol, ts, micro_price, imbalance
FROM (SELECT DISTINCT * FROM subscriptions) s JOIN {sql.SLOTTED_TICKS} t ON {_SUBSCRIPTION_JOIN_CONDITION}
WHERE published
"""


def subscriber_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and delivered ticks per subscriber while their subscription was active."""
    data = DataDirectory(spark, data_dir)
    return delivery.subscriber_delivery_totals(data.subscriptions, data.ticks)


SUBSCRIBER_DELIVERY_TOTALS_SQL = f"""
SELECT subscriber_id, s.symbol, count(tick_id) AS tick_count,
    count(tick_id) FILTER (published) AS sent_count, min(ts) FILTER (published) AS first_sent,
    max(ts) FILTER (published) AS last_sent
FROM (SELECT DISTINCT * FROM subscriptions) s LEFT JOIN {sql.SLOTTED_TICKS} t ON {_SUBSCRIPTION_JOIN_CONDITION}
GROUP BY 1, 2
"""


def subscriber_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent subscribers, per symbol and overall."""
    return delivery.subscriber_concurrency(DataDirectory(spark, data_dir).subscriptions)


SUBSCRIBER_CONCURRENCY_SQL = """
WITH scoped AS (
    SELECT DISTINCT * REPLACE (unnest([symbol, NULL]) AS symbol)
    FROM subscriptions WHERE closed_at IS NULL OR closed_at > opened_at),
openings AS (
    SELECT a.*, count(*) AS active
    FROM scoped a JOIN scoped b ON a.symbol IS NOT DISTINCT FROM b.symbol
        AND b.opened_at <= a.opened_at AND a.opened_at < coalesce(b.closed_at, 'infinity')
    GROUP BY ALL)
SELECT symbol, count(*) AS subscription_count, max(active) AS peak,
    first(opened_at ORDER BY active DESC, opened_at) AS peak_at,
    count(*) - count(closed_at) AS still_open
FROM openings GROUP BY symbol
"""


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency and health status of each browser report."""
    return sockets.compute_feed_latency(DataDirectory(spark, data_dir).reports).drop(
        "observed_at"
    )


FEED_LATENCY_SQL = f"""
SELECT report_id, subscriber_id, symbol, tick_ts, latency_ms, status FROM {sql.REPORT_LATENCIES}
"""


def socket_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and for how long each subscriber's health status was ERR."""
    return sockets.summarize_socket_health(DataDirectory(spark, data_dir).reports)


SOCKET_HEALTH_SUMMARY_SQL = f"""
SELECT subscriber_id, count(*) AS report_count, count(*) FILTER (status = 'ERR') AS error_count,
    count(*) FILTER (status = 'ERR' AND next_status IS DISTINCT FROM 'ERR') AS error_spells,
    coalesce(sum(lasted) FILTER (status = 'ERR'), 0)::BIGINT AS error_us
FROM (SELECT *, lead(status) OVER reports AS next_status,
          epoch_us(lead(observed_at) OVER reports) - epoch_us(observed_at) AS lasted
      FROM {sql.REPORT_LATENCIES} WHERE observed_at IS NOT NULL
      WINDOW reports AS (PARTITION BY subscriber_id ORDER BY observed_at, report_id))
GROUP BY subscriber_id
"""


def subscriber_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each browser's clock offset and count the errors caused solely by clock skew."""
    return sockets.estimate_subscriber_clock_offsets(
        DataDirectory(spark, data_dir).reports
    )


SUBSCRIBER_CLOCK_OFFSETS_SQL = f"""
SELECT subscriber_id, offset_ms, count(*) AS message_count,
    count(*) FILTER (latency_ms > 5000) AS shown_errors,
    count(*) FILTER (latency_ms > 5000 AND delay_ms - offset_ms <= 5000) AS clock_errors
FROM (SELECT *, epoch_us(observed_at) // 1000 - epoch_us(tick_ts) // 1000 AS delay_ms,
          min(delay_ms) OVER (PARTITION BY subscriber_id) AS offset_ms
      FROM {sql.REPORT_LATENCIES} WHERE latency_ms IS NOT NULL)
GROUP BY 1, 2
"""
