"""Data quality checks for the feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.operators import episodes, feed_checks, quality
from depthline.operators.ticks import tick_metrics
from depthline.queries import sql_parts as sql
from depthline.session import checkpoint_to_shared_storage
from depthline.sources.feeds import merge_feeds, read_books, read_message_books
from depthline.sources.landed import DataDirectory


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, one-sided, crossed, locked and unsorted snapshots per symbol."""
    return quality.build_feed_quality_report(DataDirectory(spark, data_dir).snapshots)


FEED_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
    SELECT *, coalesce(len(bids) > 0 AND len(asks) > 0, false) AS two_sided,
        two_sided AND {sql.has_finite_levels("bids[:10]")} AND {sql.has_finite_levels("asks[:10]")} AS readable,
        list_bool_or([bids[i + 1].price > bids[i].price OR asks[i + 1].price < asks[i].price
                      FOR i IN range(1, 10)]) AS shuffled
    FROM book_snapshots)
SELECT symbol, count(*) AS row_count, count(DISTINCT seq) AS snapshots,
    count(DISTINCT seq) FILTER (ts IS NULL) AS no_time,
    count(DISTINCT seq) FILTER ({sql.IS_LATE}) AS late,
    count(DISTINCT seq) FILTER (NOT two_sided) AS one_sided,
    count(DISTINCT seq) FILTER (two_sided AND NOT readable) AS bad_level,
    count(DISTINCT seq) FILTER (readable AND bids[1].price > asks[1].price) AS crossed,
    count(DISTINCT seq) FILTER (readable AND bids[1].price = asks[1].price) AS locked,
    count(DISTINCT seq) FILTER (readable AND shuffled) AS unsorted
FROM flagged GROUP BY symbol
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five seconds between a symbol's consecutive ticks."""
    return quality.find_feed_outages(DataDirectory(spark, data_dir).ticks)


FEED_OUTAGES_SQL = f"""
SELECT symbol, lag(ts) OVER ticks AS gap_start, ts AS gap_end,
    epoch_us(gap_end) - epoch_us(gap_start) AS gap_us, lag(mid_price) OVER ticks AS mid_before,
    mid_price AS mid_after
FROM {sql.TIMESTAMPED_TICKS} WINDOW ticks AS {sql.TICK_ORDER_WINDOW} QUALIFY gap_us > 5000000
"""


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a book was locked or crossed, with their recovery timestamps."""
    return episodes.crossed_book_episodes(DataDirectory(spark, data_dir).ticks)


CROSSED_BOOK_EPISODES_SQL = f"""
SELECT first(tick_id ORDER BY ts, tick_id) AS first_tick_id, symbol, min(ts) AS started_at,
    last(next_ts ORDER BY ts, tick_id) AS recovered_at, count(*) AS tick_count,
    count(*) FILTER (spread < 0) AS crossed_count, min(spread) AS min_spread
FROM (SELECT *, lead(ts) OVER ticks AS next_ts, sum((spread > 0)::INT) OVER ticks AS episode
      FROM {sql.TIMESTAMPED_TICKS} WINDOW ticks AS {sql.TICK_ORDER_WINDOW})
WHERE spread <= 0 GROUP BY symbol, episode
"""


def rollup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rollup gaps and count the minutes in each that can be backfilled from stored ticks."""
    data = DataDirectory(spark, data_dir)
    return quality.find_rollup_gaps(data.rollups, data.ticks)


ROLLUP_GAPS_SQL = f"""
WITH gaps AS (
    SELECT symbol,
        lag(minute_bucket) OVER {sql.MINUTE_ORDER_WINDOW} + INTERVAL 1 MINUTE AS first_missing,
        minute_bucket - INTERVAL 1 MINUTE AS last_missing
    FROM stored_rollups QUALIFY first_missing <= last_missing)
SELECT *, date_diff('minute', first_missing, last_missing) + 1 AS missing_minutes,
    (SELECT count(DISTINCT date_trunc('minute', ts)) FROM stored_ticks t
     WHERE t.symbol = gaps.symbol
         AND date_trunc('minute', ts) BETWEEN first_missing AND last_missing) AS repairable_minutes
FROM gaps
"""


def rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rollups with stored ticks, flagging missing or stale rows and measuring drift."""
    data = DataDirectory(spark, data_dir)
    return quality.detect_rollup_drift(data.ticks, data.rollups)


ROLLUP_DRIFT_SQL = f"""
SELECT symbol, minute_bucket, tick_count, CASE
    WHEN rollup_id IS NULL THEN 'missing'
    WHEN (s.avg_micro_price, s.max_spread, s.max_imbalance, s.min_imbalance, s.avg_imbalance)
       = (f.avg_micro_price, f.max_spread, f.max_imbalance, f.min_imbalance, f.avg_imbalance)
    THEN 'current' ELSE 'stale' END AS status,
    s.avg_micro_price::DECIMAL(19, 8) - f.avg_micro_price AS price_drift,
    s.max_spread::DECIMAL(19, 8) - f.max_spread AS spread_drift,
    s.avg_imbalance - f.avg_imbalance AS imbalance_drift
FROM {sql.compute_minute_rollups("stored_ticks")} f LEFT JOIN stored_rollups s USING (symbol, minute_bucket)
"""


def tick_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored metrics that differ from the values recomputed from each tick's levels."""
    return quality.tick_metric_audit(DataDirectory(spark, data_dir).ticks_to_parse)


TICK_METRIC_AUDIT_SQL = f"""
WITH books AS (SELECT tick_id, symbol, bids, asks, [{sql.METRICS}] AS stored FROM {sql.DEPTH_TICKS})
SELECT * FROM (
    SELECT tick_id, unnest(string_split('{sql.METRICS}', ', ')) AS metric, symbol,
        unnest(stored) AS stored_value, unnest([{sql.METRICS}]) AS recomputed_value
    FROM {sql.with_metrics("books")})
WHERE abs(stored_value - recomputed_value) > if(metric = 'imbalance', 1e-4, 1e-8)
"""


def frozen_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks with an unchanged order book, per symbol."""
    return episodes.find_stale_books(DataDirectory(spark, data_dir).ticks)


FROZEN_BOOKS_SQL = f"""
SELECT first(tick_id ORDER BY ts, tick_id) AS first_tick_id, symbol, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS tick_count
FROM {sql.with_run_ids("[bids, asks]", "bids IS NOT NULL AND asks IS NOT NULL")}
GROUP BY symbol, run HAVING tick_count > 1
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late snapshots that live rollups would miss for each lookback window."""
    return feed_checks.lateness_profile(DataDirectory(spark, data_dir).snapshots)


LATENESS_PROFILE_SQL = f"""
SELECT symbol, lookback_minutes, count(*) AS snapshot_count,
    count(*) FILTER (ts < date_trunc('minute', received_at) - to_minutes(lookback_minutes))
        AS missed_count,
    missed_count / snapshot_count AS missed_share
FROM (SELECT *, unnest([0, 1, 5, 15, 60]) AS lookback_minutes FROM {sql.UNIQUE_SNAPSHOTS})
GROUP BY 1, 2
"""


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the JSON feed's mid-prices against those of the Parquet feed."""
    data = DataDirectory(spark, data_dir)
    books = merge_feeds(
        read_books(spark, data.path_of("book_snapshots")),
        read_message_books(spark, data.path_of("feed_messages")),
    )
    mid_prices = checkpoint_to_shared_storage(
        tick_metrics(books).select("source", "source_id", "symbol", "ts", "mid_price")
    )
    is_json = F.col("source") == "json"
    return feed_checks.feed_agreement(
        mid_prices.filter(is_json), mid_prices.filter(~is_json)
    )


FEED_AGREEMENT_SQL = f"""
WITH trusted AS (
    SELECT symbol, ts, max_by(mid_price, seq) AS price
    FROM {sql.SNAPSHOT_TICKS} WHERE mid_price > 0 GROUP BY ALL),
compared AS (
    SELECT c.symbol, c.ts, CASE WHEN c.ts <= t.ts + INTERVAL 5 SECOND
        THEN 10000 * (mid_price - price)::DOUBLE / price END AS gap
    FROM (FROM {sql.screened(sql.MESSAGE_BOOKS)} WHERE reason IS NULL AND mid_price > 0) c
    ASOF LEFT JOIN trusted t ON c.symbol = t.symbol AND c.ts >= t.ts)
SELECT symbol, date_trunc('hour', ts) AS hour_start, count(*) AS tick_count,
    count(gap) AS compared_count, avg(gap) AS bias_bps, avg(abs(gap)) AS mean_gap_bps,
    max(abs(gap)) AS max_gap_bps
FROM compared GROUP BY 1, 2
"""


def misspelt_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical spellings of known symbols in ticks, subscriptions and requests."""
    data = DataDirectory(spark, data_dir)
    symbol_sources = {"subscriptions": data.subscriptions, "requests": data.requests}
    return feed_checks.find_misspelt_symbols(data.ticks, symbol_sources)


MISSPELT_SYMBOLS_SQL = r"""
WITH spellings AS (
    SELECT symbol, found_in, count(*) AS row_count,
        upper(regexp_replace(symbol, '[^\p{L}\p{N}]', '', 'g')) AS bare
    FROM (SELECT symbol, 'ticks' AS found_in FROM stored_ticks
          UNION ALL SELECT symbol, 'subscriptions' FROM subscriptions
          UNION ALL SELECT symbol, 'requests' FROM api_requests)
    GROUP BY 1, 2)
SELECT symbol, usual_symbol, found_in, row_count
FROM spellings
JOIN (SELECT bare, first(symbol ORDER BY row_count DESC, symbol) AS usual_symbol
      FROM spellings WHERE found_in = 'ticks' GROUP BY bare) USING (bare)
WHERE symbol <> usual_symbol
"""
