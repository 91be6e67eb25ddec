"""Queries that aggregate ticks and rollups at different time resolutions and weightings."""

from pyspark.sql import DataFrame, SparkSession

from depthline.jobs.archive import archive_hourly_rollups
from depthline.operators import history, rollups
from depthline.queries import sql_parts as sql
from depthline.session import make_scratch_path
from depthline.sources.landed import DataDirectory


def minute_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full tick history by symbol and minute."""
    return rollups.minute_rollups(DataDirectory(spark, data_dir).ticks)


MINUTE_ROLLUPS_SQL = f"SELECT * FROM {sql.compute_minute_rollups('stored_ticks')}"


def multi_width_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 1-second, 10-second, 5-minute and 1-hour buckets."""
    return rollups.compute_multi_width_rollups(DataDirectory(spark, data_dir).ticks)


MULTI_WIDTH_ROLLUPS_SQL = f"""
SELECT width_seconds, symbol, time_bucket(to_seconds(width_seconds), ts) AS bucket_start,
    count(*) AS tick_count, {sql.ROLLUP_AGGREGATES}
FROM (SELECT *, unnest([1, 10, 300, 3600]) AS width_seconds FROM {sql.TIMESTAMPED_TICKS})
GROUP BY 1, 2, 3
"""


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC candles of the mid-price."""
    return rollups.price_candles(DataDirectory(spark, data_dir).ticks)


PRICE_CANDLES_SQL = f"""
SELECT symbol, date_trunc('minute', ts) AS minute_bucket,
    first(mid_price ORDER BY ts, tick_id) AS open_price, max(mid_price) AS high_price,
    min(mid_price) AS low_price, last(mid_price ORDER BY ts, tick_id) AS close_price,
    last(spread ORDER BY ts, tick_id) AS close_spread,
    last(imbalance ORDER BY ts, tick_id) AS close_imbalance, count(*) AS tick_count
FROM {sql.TIMESTAMPED_TICKS} GROUP BY 1, 2
"""


def time_weighted_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted averages of price, spread and imbalance per minute."""
    return rollups.time_weighted_rollups(DataDirectory(spark, data_dir).ticks)


TIME_WEIGHTED_ROLLUPS_SQL = f"""
WITH standing AS (
    SELECT *, least(lead(ts) OVER {sql.TICK_ORDER_WINDOW}, ts + INTERVAL 5 SECOND) AS until
    FROM {sql.TIMESTAMPED_TICKS}),
split AS (
    SELECT *, epoch_us(least(until, minute_bucket + INTERVAL 1 MINUTE))
        - epoch_us(greatest(ts, minute_bucket)) AS stood
    FROM (SELECT *, unnest(range(date_trunc('minute', ts), until, INTERVAL 1 MINUTE))
              AS minute_bucket
          FROM standing))
SELECT symbol, minute_bucket, sum(stood)::BIGINT AS covered_us,
    sum(micro_price * stood) / covered_us AS weighted_micro_price,
    sum(spread * stood) / covered_us AS weighted_spread,
    sum(imbalance * stood) / covered_us AS weighted_imbalance
FROM split WHERE stood > 0 GROUP BY 1, 2
"""


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history dashboard's four summary metrics as of each stored minute."""
    return history.compute_rolling_extremes(DataDirectory(spark, data_dir).rollups)


ROLLING_EXTREMES_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER {sql.MINUTE_ORDER_WINDOW} AS place FROM stored_rollups)
SELECT symbol, last_bucket AS minute_bucket, count(*) AS row_count,
    min(numbered.minute_bucket) AS first_bucket, {sql.EXTREMES}
FROM (SELECT symbol, minute_bucket AS last_bucket, place AS last_place FROM numbered)
JOIN numbered USING (symbol)
WHERE place BETWEEN last_place - 59 AND last_place GROUP BY symbol, last_bucket
"""


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous minute series from each symbol's rollups, forward-filling prices."""
    return history.forward_fill_minute_series(DataDirectory(spark, data_dir).rollups)


FILLED_MINUTE_SERIES_SQL = """
SELECT m.symbol, m.minute_bucket, avg_micro_price AS price,
    date_diff('minute', r.minute_bucket, m.minute_bucket) AS age_minutes,
    if(age_minutes = 0, r.avg_imbalance, NULL) AS avg_imbalance
FROM (SELECT symbol,
          unnest(generate_series(min(minute_bucket), max(minute_bucket), INTERVAL 1 MINUTE))
              AS minute_bucket
      FROM stored_rollups GROUP BY symbol) m
ASOF JOIN stored_rollups r ON m.symbol = r.symbol AND m.minute_bucket >= r.minute_bucket
"""


def hourly_rollup_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Downsample stored rollups into an hourly archive kept beyond their retention period."""
    stored_rollups = DataDirectory(spark, data_dir).rollups
    return archive_hourly_rollups(
        stored_rollups, folder or make_scratch_path(spark, "hourly")
    ).read()


HOURLY_ROLLUP_ARCHIVE_SQL = f"""
SELECT symbol, date_trunc('hour', minute_bucket) AS hour_start, count(*) AS minute_count,
    {sql.exact_mean("r.avg_micro_price", 18, 8)} AS avg_micro_price,
    {sql.exact_mean("r.avg_imbalance", 8, 4)} AS avg_imbalance,
    min_by(r.avg_micro_price, minute_bucket) AS open_price,
    max_by(r.avg_micro_price, minute_bucket) AS close_price, {sql.EXTREMES}
FROM stored_rollups r GROUP BY 1, 2
"""
