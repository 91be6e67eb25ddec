"""Serving queries for the read API and the live and history dashboards, across all symbols."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from depthline.functions.metrics import pressure_side
from depthline.functions.times import HOUR
from depthline.jobs.exports import export
from depthline.operators import history, latest, presentation, requests
from depthline.operators.delivery import get_active_subscriptions
from depthline.operators.filters import filter_lookback, filter_symbols
from depthline.queries import sql_parts as sql
from depthline.queries.defaults import LAST_MAINTENANCE, TRACKER_STOP
from depthline.schemas import METRICS
from depthline.session import make_scratch_path
from depthline.sources.landed import DataDirectory


def latest_ticks(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    limit: int = latest.DEFAULT_LIMIT,
) -> DataFrame:
    """Return each symbol's latest ticks with their depth, optionally filtered to ``symbol``."""
    return latest.latest_ticks(DataDirectory(spark, data_dir).ticks, symbol, limit)


LATEST_TICKS_SQL = f"""
SELECT symbol, position, tick_id, ts, {sql.METRICS}, bids, asks FROM {sql.newest_ticks(15)}
"""


def tick_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol with its latest ticks in a nested array."""
    return latest.build_tick_envelope(DataDirectory(spark, data_dir).ticks)


TICK_ENVELOPE_SQL = f"""
SELECT symbol, list(struct_pack(ts, {sql.METRICS}, bids, asks) ORDER BY position) AS data
FROM {sql.newest_ticks(15)} GROUP BY symbol
"""


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol with an active subscription."""
    data = DataDirectory(spark, data_dir)
    latest_df = latest.get_latest_tick_per_symbol(
        data.ticks, get_active_subscriptions(data.subscriptions)
    )
    return latest_df.select("symbol", "tick_id", "ts", *METRICS, "bids", "asks")


LATEST_PER_SYMBOL_SQL = f"""
SELECT symbol, tick_id, ts, {sql.METRICS}, bids, asks FROM {sql.newest_ticks(1)}
WHERE symbol IN (SELECT symbol FROM subscriptions WHERE closed_at IS NULL)
"""


def watchlist_recent_ticks(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_MAINTENANCE
) -> DataFrame:
    """Return the last hour of ticks for watchlist symbols, labelled with buy or sell pressure."""
    data = DataDirectory(spark, data_dir)
    recent_ticks = filter_symbols(
        filter_lookback(data.ticks, as_of, HOUR), data.watchlist
    )
    return recent_ticks.select(
        "tick_id", "symbol", "ts", *METRICS, pressure_side().alias("pressure")
    )


WATCHLIST_RECENT_TICKS_SQL = f"""
SELECT tick_id, symbol, ts, {sql.METRICS}, {sql.pressure()} AS pressure
FROM stored_ticks SEMI JOIN watchlist USING (symbol) WHERE ts >= '2024-03-04 23:30:00+00'
"""


def live_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = TRACKER_STOP
) -> DataFrame:
    """Return the live dashboard's formatted metrics for each symbol."""
    return presentation.live_dashboard(DataDirectory(spark, data_dir).ticks, as_of)


LIVE_DASHBOARD_SQL = f"""
SELECT symbol, tick_id, ts, '$' || {sql.format_decimal("mid_price", 2)} AS mid_text,
    '$' || {sql.format_decimal("micro_price", 2)} AS micro_text,
    '$' || {sql.format_decimal("spread", 4)} AS spread_text,
    {sql.format_decimal("imbalance", 3, "+")} AS imbalance_text, {sql.pressure()} AS pressure,
    abs(epoch_ms(TIMESTAMPTZ '2024-03-05 00:30:40+00') - epoch_us(ts) // 1000) AS latency_ms,
    {sql.status()} AS status
FROM {sql.newest_ticks(1)}
"""


def feed_health(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_MAINTENANCE
) -> DataFrame:
    """Report each symbol's feed status at ``as_of``, including watchlist symbols with no ticks."""
    data = DataDirectory(spark, data_dir)
    return latest.feed_health(data.ticks, data.watchlist, as_of)


FEED_HEALTH_SQL = f"""
SELECT symbol, count(menu_order) > 0 AS listed,
    max(ts) FILTER (ts <= '2024-03-05 00:30:30+00') AS last_ts,
    epoch_ms(TIMESTAMPTZ '2024-03-05 00:30:30+00') - epoch_us(last_ts) // 1000 AS latency_ms,
    {sql.status()} AS status
FROM stored_ticks FULL JOIN watchlist USING (symbol) GROUP BY symbol
"""


def recent_rollups(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return each symbol's latest 60 rollups, oldest first, optionally filtered to ``symbol``."""
    return history.recent_rollups(DataDirectory(spark, data_dir).rollups, symbol)


RECENT_ROLLUPS_SQL = f"""
SELECT symbol, minute_bucket, {sql.MEASURES}, row_number() OVER {sql.MINUTE_ORDER_WINDOW} AS position
FROM {sql.last_sixty()}
"""


def rollup_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak volatility, spread and pressure over each symbol's latest 60 rollups."""
    return history.compute_rollup_extremes(DataDirectory(spark, data_dir).rollups)


ROLLUP_EXTREMES_SQL = f"""
SELECT symbol, count(*) AS row_count, {sql.EXTREMES} FROM {sql.last_sixty()} GROUP BY symbol
"""


def history_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history dashboard's formatted metrics for each symbol."""
    return presentation.history_dashboard(DataDirectory(spark, data_dir).rollups)


HISTORY_DASHBOARD_SQL = f"""
SELECT *, {sql.format_decimal("max_volatility", 4)} AS volatility_text,
    {sql.format_decimal("max_spread", 4)} AS spread_text, {sql.format_decimal("max_buy_pressure", 4)} AS buy_text,
    {sql.format_decimal("max_sell_pressure", 4)} AS sell_text
FROM ({ROLLUP_EXTREMES_SQL})
"""


def rollup_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price and imbalance chart series for each symbol."""
    return history.build_rollup_series(DataDirectory(spark, data_dir).rollups)


ROLLUP_SERIES_SQL = f"""
SELECT symbol, list(minute_bucket ORDER BY minute_bucket) AS buckets,
    list(avg_micro_price ORDER BY minute_bucket) AS micro_prices,
    list(avg_imbalance ORDER BY minute_bucket) AS imbalances,
    list({sql.pressure("avg_imbalance")} ORDER BY minute_bucket) AS pressures
FROM {sql.last_sixty()} GROUP BY symbol
"""


def answer_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time response for each logged request for the latest ticks."""
    data = DataDirectory(spark, data_dir)
    return requests.answer_latest_requests(data.requests, data.ticks)


ANSWER_LATEST_REQUESTS_SQL = """
WITH asked AS (
    SELECT request_id, requested_at, coalesce(symbol, 'BTC/USD') AS symbol, CASE
        WHEN limit_text IS NULL THEN 15
        WHEN regexp_full_match(limit_text, '0*([1-9][0-9]?|100)') THEN ltrim(limit_text, '0')::INT
        END AS wanted
    FROM api_requests WHERE endpoint = 'latest'),
served AS (
    SELECT request_id, max_by(tick_id, (ts, tick_id), wanted) AS ids
    FROM asked JOIN stored_ticks USING (symbol)
    WHERE ts <= requested_at AND wanted IS NOT NULL GROUP BY request_id)
SELECT request_id, symbol,
    CASE WHEN wanted IS NULL THEN 422 WHEN ids IS NULL THEN 404 ELSE 200 END AS status,
    coalesce(len(ids), 0) AS tick_count, ids[1] AS newest_tick_id, ids[-1] AS oldest_tick_id
FROM asked LEFT JOIN served USING (request_id)
"""


def answer_rollup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range and summary metrics as of each logged rollup request."""
    data = DataDirectory(spark, data_dir)
    return requests.build_rollup_responses(data.requests, data.rollups)


ANSWER_ROLLUP_REQUESTS_SQL = f"""
SELECT request_id, status, count(minute_bucket) AS row_count, min(minute_bucket) AS first_bucket,
    max(minute_bucket) AS last_bucket, {sql.EXTREMES}
FROM (SELECT request_id, if(q.symbol IS NULL, 422, 200) AS status, r.*
      FROM api_requests q
      LEFT JOIN stored_rollups r ON r.symbol = q.symbol AND minute_bucket <= requested_at
      WHERE endpoint = 'rollups'
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY minute_bucket DESC) <= 60)
GROUP BY request_id, status
"""


def tick_tape_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all ticks as formatted rows of the live tape."""
    report = presentation.format_report(DataDirectory(spark, data_dir).ticks, "ticks")
    return export(report, folder or make_scratch_path(spark, "tape"))


TICK_TAPE_REPORT_SQL = f"""
SELECT tick_id, symbol, strftime(ts, '%H:%M:%S.%g') AS time_text,
    '$' || {sql.format_decimal("best_bid", 2)} AS bid_text, '$' || {sql.format_decimal("best_ask", 2)} AS ask_text,
    '$' || {sql.format_decimal("spread", 4)} AS spread_text,
    {sql.format_decimal("imbalance", 3, "+")} AS imbalance_text, {sql.pressure()} AS pressure
FROM stored_ticks
"""

_ROLLUP_TEXT_COLUMNS = f"""minute_bucket, strftime(minute_bucket, '%H:%M:%S') AS time_text,
    '$' || {sql.format_decimal("avg_micro_price", 2)} AS price_text,
    {sql.format_decimal("price_volatility", 4)} AS volatility_text,
    {sql.format_decimal("max_spread", 4)} AS spread_text, {sql.format_decimal("max_imbalance", 4)} AS buy_text,
    {sql.format_decimal("min_imbalance", 4)} AS sell_text"""


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the full rollup history for the per-minute breakdown report."""
    return presentation.format_report(DataDirectory(spark, data_dir).rollups, "rollups")


FORMAT_REPORT_SQL = f"SELECT symbol, {_ROLLUP_TEXT_COLUMNS} FROM stored_rollups"


def rollup_breakdown_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each symbol's latest 60 rollups as a formatted breakdown, newest first."""
    report = presentation.build_rollup_breakdown(DataDirectory(spark, data_dir).rollups)
    return export(report, folder or make_scratch_path(spark, "breakdown"))


ROLLUP_BREAKDOWN_REPORT_SQL = f"""
SELECT symbol, recency AS position, {_ROLLUP_TEXT_COLUMNS} FROM {sql.last_sixty()}
"""


def tick_payloads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each tick's JSON payload to a table sorted by symbol."""
    payloads = presentation.build_tick_payloads(
        DataDirectory(spark, data_dir).ticks_to_parse
    )
    return export(
        payloads, folder or make_scratch_path(spark, "messages"), sorted_by=["symbol"]
    )
