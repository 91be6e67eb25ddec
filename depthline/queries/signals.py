"""Signals derived from each symbol's tick history, and their predictive accuracy."""

from pyspark.sql import DataFrame, SparkSession

from depthline.operators import episodes, outcomes, price_events, signals
from depthline.queries import sql_parts as sql
from depthline.sources.landed import DataDirectory


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive ticks with the same best bid and ask into validity intervals."""
    return episodes.quote_history(DataDirectory(spark, data_dir).ticks)


QUOTE_HISTORY_SQL = f"""
SELECT first(tick_id ORDER BY ts, tick_id) AS first_tick_id, symbol, best_bid, best_ask,
    min(ts) AS valid_from, lead(min(ts)) OVER (PARTITION BY symbol ORDER BY run) AS valid_to,
    count(*) AS tick_count
FROM {sql.with_run_ids("[best_bid, best_ask]")} GROUP BY symbol, run, best_bid, best_ask
"""


def pressure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's runs of buy or sell pressure, with the mid-price change per run."""
    return episodes.pressure_runs(DataDirectory(spark, data_dir).ticks)


PRESSURE_RUNS_SQL = f"""
SELECT first(tick_id ORDER BY ts, tick_id) AS first_tick_id, symbol,
    any_value({sql.pressure()}) AS pressure, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS tick_count, if(pressure = 'buy', max(imbalance), min(imbalance)) AS peak_imbalance,
    last(mid_price ORDER BY ts, tick_id)::DECIMAL(19, 8) - first(mid_price ORDER BY ts, tick_id)
        AS mid_change
FROM {sql.with_run_ids(sql.pressure())} GROUP BY symbol, run
"""


def trailing_tick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's statistics over a trailing 60-second window."""
    return signals.trailing_tick_stats(DataDirectory(spark, data_dir).ticks)


TRAILING_TICK_STATS_SQL = f"""
SELECT tick_id, symbol, ts, count(*) OVER span AS tick_count,
    avg(micro_price) OVER span AS mean_micro_price, avg(imbalance) OVER span AS mean_imbalance,
    max(spread) OVER span AS max_spread
FROM {sql.TIMESTAMPED_TICKS}
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility from tick-to-tick log returns per symbol and 5-minute bucket."""
    return signals.realized_volatility(DataDirectory(spark, data_dir).ticks)


REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS return_count,
    sqrt(sum(step * step)) AS realized_volatility, max(abs(step)) AS max_abs_return
FROM (SELECT *, ln(mid_price / lag(mid_price) OVER {sql.TICK_ORDER_WINDOW}) AS step
      FROM {sql.PRICED_TICKS})
WHERE step IS NOT NULL GROUP BY 1, 2
"""


def spread_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks whose spread exceeds 5x the symbol's mean over the previous ten minutes."""
    return signals.detect_spread_spikes(DataDirectory(spark, data_dir).ticks)


SPREAD_SPIKE_ALERTS_SQL = f"""
SELECT tick_id, symbol, ts, spread, count(*) OVER baseline AS baseline_count,
    avg(spread) OVER baseline AS baseline_spread
FROM {sql.UNCROSSED_TICKS}
WINDOW baseline AS (PARTITION BY symbol ORDER BY epoch_us(ts) // 60000000
                    RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY spread * baseline_count > 5 * sum(spread) OVER baseline
"""


def imbalance_forward_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward mid-price moves per imbalance band at 1, 10 and 60-second horizons."""
    return outcomes.imbalance_forward_moves(DataDirectory(spark, data_dir).ticks)


IMBALANCE_FORWARD_MOVES_SQL = f"""
WITH asked AS (
    SELECT *, {sql.IMBALANCE_BAND} AS band, unnest([1, 10, 60]) AS horizon_seconds
    FROM (SELECT *, max(ts) OVER (PARTITION BY symbol) AS final_ts FROM {sql.PRICED_TICKS})),
prices AS (
    SELECT symbol, ts, max_by(mid_price, tick_id) AS price FROM {sql.PRICED_TICKS} GROUP BY ALL)
SELECT a.symbol, horizon_seconds, band, count(*) AS tick_count,
    count(*) FILTER (price > mid_price) AS up_count,
    count(*) FILTER (price < mid_price) AS down_count, avg(price - mid_price) AS mean_move
FROM asked a
ASOF JOIN prices p ON a.symbol = p.symbol AND a.ts + to_seconds(horizon_seconds) >= p.ts
WHERE a.ts + to_seconds(horizon_seconds) <= final_ts GROUP BY 1, 2, 3
"""


def micro_price_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the micro-price and mid-price as predictors of the next distinct mid-price."""
    return outcomes.micro_price_accuracy(DataDirectory(spark, data_dir).ticks)


MICRO_PRICE_ACCURACY_SQL = f"""
WITH stepped AS (
    SELECT *, nullif(lead(mid_price) OVER {sql.TICK_ORDER_WINDOW}, mid_price) AS step
    FROM {sql.UNCROSSED_TICKS}),
targeted AS (
    SELECT *, first_value(step IGNORE NULLS)
        OVER (ticks ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS target
    FROM stepped WINDOW ticks AS {sql.TICK_ORDER_WINDOW})
SELECT symbol, count(*) AS tick_count, avg(abs(target - micro_price)) AS micro_error,
    avg(abs(target - mid_price)) AS mid_error,
    count(*) FILTER (sign(micro_price - mid_price) * sign(target - mid_price) > 0) AS right_count,
    count(*) FILTER (sign(micro_price - mid_price) * sign(target - mid_price) < 0) AS wrong_count
FROM targeted WHERE target IS NOT NULL GROUP BY symbol
"""


def smoothed_tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth the micro-price and imbalance over each symbol's full history."""
    return signals.smoothed_tick_signals(DataDirectory(spark, data_dir).ticks)


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks where the mid-price has moved ten basis points since the previous event."""
    return price_events.price_move_events(DataDirectory(spark, data_dir).ticks)
