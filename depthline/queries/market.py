"""Market-wide and cross-symbol queries."""

from pyspark.sql import DataFrame, SparkSession

from depthline.models import families
from depthline.operators import lead_lag, market
from depthline.queries import sql_parts as sql
from depthline.sources.landed import DataDirectory

_MINUTE_RETURNS = """(
    SELECT b.symbol, b.minute_bucket, a.avg_imbalance AS imbalance_before,
        ((b.avg_micro_price - a.avg_micro_price) * 100000000::BIGINT)::BIGINT
            / (a.avg_micro_price * 100000000::BIGINT)::BIGINT AS price_change,
        ln(b.avg_micro_price / a.avg_micro_price) AS log_return
    FROM stored_rollups a JOIN stored_rollups b
        ON a.symbol = b.symbol AND a.minute_bucket + INTERVAL 1 MINUTE = b.minute_bucket
    WHERE a.avg_micro_price > 0 AND b.avg_micro_price > 0)"""


def _correlation_sql(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({y}, {x}), NULL)"


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten symbols with the largest absolute return in each minute."""
    return market.top_movers(DataDirectory(spark, data_dir).rollups)


TOP_MOVERS_SQL = f"""
SELECT minute_bucket,
    row_number() OVER (PARTITION BY minute_bucket ORDER BY abs(price_change) DESC, symbol)
        AS position,
    symbol, price_change
FROM {_MINUTE_RETURNS} QUALIFY position <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell pressure and the median spread across all symbols per minute."""
    return market.compute_market_breadth(DataDirectory(spark, data_dir).rollups)


MARKET_BREADTH_SQL = """
SELECT minute_bucket, count(*) FILTER (avg_imbalance >= 0) AS buy_symbols,
    count(*) FILTER (avg_imbalance < 0) AS sell_symbols, avg(avg_imbalance) AS mean_imbalance,
    median(10000 * max_spread::DOUBLE / avg_micro_price) FILTER (avg_micro_price > 0)
        AS median_spread_bps
FROM stored_rollups GROUP BY minute_bucket
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's minute-return correlation and beta against each watchlist symbol."""
    data = DataDirectory(spark, data_dir)
    return market.compute_return_correlations(data.rollups, data.watchlist)


RETURN_CORRELATIONS_SQL = f"""
WITH changes AS {_MINUTE_RETURNS}
SELECT s.symbol, w.symbol AS watched_symbol, count(*) AS minute_count,
    {_correlation_sql("w.log_return", "s.log_return")} AS correlation,
    if(min(w.log_return) < max(w.log_return), regr_slope(s.log_return, w.log_return), NULL) AS beta
FROM changes s JOIN changes w ON s.minute_bucket = w.minute_bucket AND s.symbol <> w.symbol
WHERE w.symbol IN (SELECT symbol FROM watchlist) GROUP BY 1, 2 HAVING minute_count >= 10
"""


def imbalance_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next minute's return on the current minute's mean imbalance, per symbol."""
    return market.fit_imbalance_return_regression(
        DataDirectory(spark, data_dir).rollups
    )


IMBALANCE_RETURN_REGRESSION_SQL = f"""
SELECT symbol, count(*) AS pair_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    {_correlation_sql("x", "y")} ** 2 AS r_squared
FROM (SELECT symbol, imbalance_before AS x, 10000 * price_change AS y FROM {_MINUTE_RETURNS})
GROUP BY symbol HAVING pair_count >= 10
"""


def price_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each symbol's price changes with BTC/USD to measure lead-lag in seconds."""
    return lead_lag.compute_price_lead_lag(DataDirectory(spark, data_dir).ticks)


PRICE_LEAD_LAG_SQL = f"""
WITH closes AS (
    SELECT symbol, epoch_us(ts) // 1000000 AS moment, last(mid_price ORDER BY ts, tick_id) AS price
    FROM {sql.PRICED_TICKS} GROUP BY 1, 2),
changes AS (
    SELECT symbol, moment, price - lag(price) OVER (PARTITION BY symbol ORDER BY moment) AS step
    FROM (SELECT symbol, unnest(generate_series(min(moment), max(moment))) AS moment
          FROM closes GROUP BY symbol)
    ASOF JOIN closes USING (symbol, moment) QUALIFY step IS NOT NULL)
SELECT s.symbol, lag_seconds, count(*) AS pair_count,
    {_correlation_sql("b.step", "s.step")} AS correlation
FROM (SELECT *, unnest(range(-5, 6)) AS lag_seconds FROM changes WHERE symbol = 'BTC/USD') b
JOIN changes s ON s.moment = b.moment + lag_seconds AND s.symbol <> b.symbol
GROUP BY 1, 2 HAVING pair_count >= 10
"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all symbols by return correlation."""
    return families.correlation_clusters(DataDirectory(spark, data_dir).rollups)


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE changes AS {_MINUTE_RETURNS},
links AS (
    SELECT a.symbol, b.symbol AS other
    FROM changes a JOIN changes b ON a.minute_bucket = b.minute_bucket AND a.symbol <> b.symbol
    GROUP BY 1, 2 HAVING count(*) >= 10 AND {_correlation_sql("a.log_return", "b.log_return")} >= 0.65),
reached(origin, symbol) AS (
    SELECT symbol, symbol FROM stored_rollups
    UNION
    SELECT origin, other FROM reached JOIN links USING (symbol))
SELECT origin AS symbol, min(reached.symbol) AS cluster_symbol, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.symbol = origin) AS link_count
FROM reached GROUP BY origin
"""
