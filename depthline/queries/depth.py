"""Order book depth queries."""

from pyspark.sql import DataFrame, SparkSession

from depthline.jobs.exports import export
from depthline.operators import books, depth
from depthline.operators.latest import get_latest_tick_per_symbol
from depthline.queries import sql_parts as sql
from depthline.session import make_scratch_path
from depthline.sources.landed import DataDirectory

_TRADABLE_SNAPSHOTS = f"""(
    SELECT * REPLACE (coalesce(ts, received_at) AS ts) FROM {sql.UNIQUE_SNAPSHOTS}
    WHERE symbol IS NOT NULL AND len(bids) > 0 AND len(asks) > 0 AND {sql.has_finite_levels("(bids || asks)")}
        AND list_bool_and([l.price > 0 AND l.size >= 0 FOR l IN (bids || asks)]))"""


def _explode_levels_sql(relation: str) -> str:
    return f"""(
    SELECT *, generate_subscripts(levels, 1) AS feed_position, unnest(levels, max_depth := 2)
    FROM (SELECT *, unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS levels FROM {relation}))"""


def _price_priority_window_sql(book_key: str) -> str:
    return f"(PARTITION BY {book_key}, side ORDER BY if(side = 'bid', -price, price), feed_position)"


def sort_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each snapshot's levels from best to worst price."""
    return books.sort_levels(DataDirectory(spark, data_dir).snapshots)


SORT_LEVELS_SQL = f"""
SELECT seq, side, row_number() OVER {_price_priority_window_sql("seq")} AS level, feed_position, price, size
FROM {_explode_levels_sql(sql.UNIQUE_SNAPSHOTS)} WHERE isfinite(price) AND isfinite(size)
"""


def encode_levels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each snapshot's first ten levels per side as JSON strings."""
    encoded = books.encode_levels(DataDirectory(spark, data_dir).snapshots)
    return export(encoded, folder or make_scratch_path(spark, "levels"))


def decode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored tick's JSON depth into typed levels."""
    decoded = depth.decode_levels(DataDirectory(spark, data_dir).ticks_to_parse)
    return decoded.select("tick_id", "symbol", "ts", "bids", "asks")


DECODE_LEVELS_SQL = f"SELECT tick_id, symbol, ts, bids, asks FROM {sql.DECODED_TICKS}"


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative depth curve for each stored tick."""
    return depth.depth_profile(DataDirectory(spark, data_dir).ticks_to_parse)


DEPTH_PROFILE_SQL = f"""
SELECT tick_id, symbol, ts, side, row_number() OVER outwards AS level,
    if(side = 'ask', level, len(levels) + 1 - level) AS point, price, size,
    sum(size) OVER outwards AS cum_size
FROM {_explode_levels_sql(sql.DEPTH_TICKS)} WINDOW outwards AS {_price_priority_window_sql("tick_id")}
"""


def latest_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live dashboard's depth curve from each symbol's latest tick."""
    return depth.depth_profile(
        get_latest_tick_per_symbol(DataDirectory(spark, data_dir).ticks)
    ).select("symbol", "tick_id", "side", "level", "point", "price", "size", "cum_size")


LATEST_DEPTH_PROFILE_SQL = f"""
SELECT symbol, tick_id, side, level, point, price, size, cum_size FROM ({DEPTH_PROFILE_SQL})
WHERE tick_id IN (SELECT tick_id FROM {sql.newest_ticks(1)})
"""


def imbalance_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's imbalance at 1, 3, 5 and 10 levels and at full depth."""
    return books.imbalance_by_depth(DataDirectory(spark, data_dir).snapshots)


IMBALANCE_BY_DEPTH_SQL = f"""
SELECT seq, symbol, ts, {sql.imbalance("bids[:1]", "asks[:1]")} AS imbalance_1,
    {sql.imbalance("bids[:3]", "asks[:3]")} AS imbalance_3,
    {sql.imbalance("bids[:5]", "asks[:5]")} AS imbalance_5,
    {sql.imbalance("bids[:10]", "asks[:10]")} AS imbalance_10,
    {sql.imbalance("bids", "asks")} AS imbalance_all
FROM {_TRADABLE_SNAPSHOTS}
"""


def liquidity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean quoted notional per minute within 2, 10 and 50 bps of the mid-price."""
    return books.liquidity_bands(DataDirectory(spark, data_dir).snapshots)


LIQUIDITY_BANDS_SQL = f"""
WITH banded AS (
    SELECT *, unnest([2, 10, 50]) AS band_bps,
        (list_max([l.price FOR l IN bids]) + list_min([l.price FOR l IN asks])) / 2 AS mid
    FROM {_TRADABLE_SNAPSHOTS}),
valued AS (
    SELECT *, if(abs(price - mid) * 10000 <= band_bps * mid, price * size, 0) AS worth
    FROM {_explode_levels_sql("banded")})
SELECT symbol, date_trunc('minute', ts) AS minute_bucket, band_bps,
    count(DISTINCT seq) AS snapshot_count,
    sum(worth) FILTER (side = 'bid') / snapshot_count AS bid_value,
    sum(worth) FILTER (side = 'ask') / snapshot_count AS ask_value
FROM valued GROUP BY 1, 2, 3
"""


def sweep_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average buy and sell fill prices per snapshot for notionals of 1,000 and 25,000."""
    return books.sweep_cost(DataDirectory(spark, data_dir).snapshots)


SWEEP_COST_SQL = f"""
WITH queued AS (
    SELECT *, coalesce(sum(price * size)
        OVER (outwards ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS worth_before
    FROM {_explode_levels_sql(_TRADABLE_SNAPSHOTS)} WINDOW outwards AS {_price_priority_window_sql("seq")})
SELECT seq, if(side = 'ask', 'buy', 'sell') AS direction, budget, symbol,
    least(budget, sum(price * size)) AS filled_value,
    sum(least(size, greatest(budget - worth_before, 0) / price)) AS quantity,
    filled_value / nullif(quantity, 0) AS avg_price
FROM (SELECT *, unnest([1000, 25000]) AS budget FROM queued) GROUP BY 1, 2, 3, 4
"""


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price levels that were added, removed or resized between consecutive ticks."""
    return depth.level_changes(DataDirectory(spark, data_dir).ticks)


LEVEL_CHANGES_SQL = f"""
WITH linked AS (
    SELECT *, lag(tick_id) OVER ticks AS previous_id, lead(tick_id) OVER ticks AS next_id
    FROM {sql.DEPTH_TICKS} WHERE ts IS NOT NULL WINDOW ticks AS {sql.TICK_ORDER_WINDOW}),
quoted AS (
    SELECT tick_id, previous_id, next_id, symbol, side, price::VARCHAR::DECIMAL(28, 8) AS price,
        sum(size::VARCHAR::DECIMAL(28, 8)) AS size
    FROM {_explode_levels_sql("linked")} GROUP BY ALL)
SELECT tick_id, side, price, symbol, old_size, new_size, CASE
    WHEN old_size IS NULL THEN 'added' WHEN new_size IS NULL THEN 'removed' ELSE 'resized'
    END AS change_kind
FROM (SELECT next_id AS tick_id, symbol, side, price, size AS old_size
      FROM quoted WHERE next_id IS NOT NULL)
FULL JOIN (SELECT tick_id, symbol, side, price, size AS new_size
           FROM quoted WHERE previous_id IS NOT NULL) USING (tick_id, symbol, side, price)
WHERE old_size IS DISTINCT FROM new_size
"""


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance per minute from changes at the best bid and ask."""
    return depth.order_flow_imbalance(DataDirectory(spark, data_dir).ticks)


ORDER_FLOW_IMBALANCE_SQL = f"""
WITH tops AS (
    SELECT *, bids[1].price::VARCHAR::DECIMAL(28, 8) AS bid,
        bids[1].size::VARCHAR::DECIMAL(28, 8) AS bid_size,
        asks[1].price::VARCHAR::DECIMAL(28, 8) AS ask,
        asks[1].size::VARCHAR::DECIMAL(28, 8) AS ask_size
    FROM {sql.DEPTH_TICKS} WHERE ts IS NOT NULL),
steps AS (
    SELECT symbol, ts, mid_price::DECIMAL(28, 8) - lag(mid_price) OVER ticks AS moved,
        if(bid >= lag(bid) OVER ticks, bid_size, 0)
            - if(bid <= lag(bid) OVER ticks, lag(bid_size) OVER ticks, 0) AS bid_step,
        if(ask <= lag(ask) OVER ticks, ask_size, 0)
            - if(ask >= lag(ask) OVER ticks, lag(ask_size) OVER ticks, 0) AS ask_step
    FROM tops WINDOW ticks AS {sql.TICK_ORDER_WINDOW})
SELECT symbol, date_trunc('minute', ts) AS minute_bucket, count(*) AS pair_count,
    sum(bid_step) AS bid_flow, sum(ask_step) AS ask_flow, bid_flow - ask_flow AS net_flow,
    sum(moved) AS mid_change
FROM steps WHERE moved IS NOT NULL GROUP BY 1, 2
"""


def depth_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of resting size by price and minute for each symbol."""
    return depth.depth_heatmap(DataDirectory(spark, data_dir).ticks_to_parse)


DEPTH_HEATMAP_SQL = f"""
WITH counted AS (
    SELECT *, date_trunc('minute', ts) AS minute_bucket,
        count(*) OVER (PARTITION BY symbol, minute_bucket) AS ticks
    FROM {sql.DEPTH_TICKS} WHERE ts IS NOT NULL)
SELECT symbol, minute_bucket, side, price, count(*) AS present_count, max(size) AS max_size,
    sum(size) / any_value(ticks) AS mean_size
FROM (SELECT tick_id, symbol, minute_bucket, ticks, side, price, sum(size) AS size
      FROM {_explode_levels_sql("counted")} GROUP BY ALL)
GROUP BY 1, 2, 3, 4
"""
