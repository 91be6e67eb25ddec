"""Per-minute cross-symbol market analytics computed from rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.aggregates import correlation, slope, unrounded_mean
from depthline.functions.metrics import (
    BASIS_POINTS,
    basis_points,
    pressure_side,
    price_units,
)
from depthline.functions.times import MINUTE, shift_time
from depthline.operators.filters import filter_symbols
from depthline.plans.ranking import exact_median, get_top_n_per_key
from depthline.plans.timeline import minute_order_window
from depthline.schemas import ROLLUP_KEY

MIN_OBSERVATIONS = 10


def compute_minute_returns(rollups: DataFrame) -> DataFrame:
    """Compute each rollup's relative ``price_change`` and ``log_return`` from the previous minute.

    Both minutes must exist and have a positive price. ``imbalance_before`` is the previous
    minute's mean imbalance.
    """
    # Dividing integer price units rounds only once, so equal returns produce identical doubles.
    price = price_units("avg_micro_price")
    prev_price = price_units("before.avg_micro_price")
    prev_rollup = F.lag(F.struct("minute_bucket", "avg_micro_price", "avg_imbalance"))
    return (
        rollups.filter(F.col("avg_micro_price") > 0)
        .withColumn("before", prev_rollup.over(minute_order_window()))
        .filter(F.col("before.minute_bucket") == shift_time("minute_bucket", -MINUTE))
        .select(
            *ROLLUP_KEY,
            F.try_divide(price - prev_price, prev_price).alias("price_change"),
            F.log(F.try_divide(price, prev_price)).alias("log_return"),
            F.col("before.avg_imbalance").alias("imbalance_before"),
        )
    )


def top_movers(rollups: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` symbols with the largest absolute return in each minute."""
    largest_first = [F.abs("price_change").desc(), F.col("symbol")]
    return get_top_n_per_key(
        compute_minute_returns(rollups), "minute_bucket", largest_first, count
    ).select("minute_bucket", "position", "symbol", "price_change")


def compute_market_breadth(rollups: DataFrame) -> DataFrame:
    """Compute symbol counts by buy/sell pressure, mean imbalance and median spread per minute."""
    pressure_stats = rollups.groupBy("minute_bucket").agg(
        F.count_if(pressure_side("avg_imbalance") == "buy").alias("buy_symbols"),
        F.count_if(pressure_side("avg_imbalance") == "sell").alias("sell_symbols"),
        unrounded_mean("avg_imbalance").alias("mean_imbalance"),
    )
    spreads = rollups.withColumn(
        "median_spread_bps", basis_points("max_spread", "avg_micro_price")
    )
    medians = exact_median(spreads, "minute_bucket", "median_spread_bps")
    return pressure_stats.join(medians, "minute_bucket", "left")


def compute_return_correlations(
    rollups: DataFrame, watchlist: DataFrame, min_minutes: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute correlation and beta of each symbol's minute returns against each watched symbol."""
    watchlist_returns = compute_minute_returns(
        filter_symbols(rollups, watchlist)
    ).select(
        "minute_bucket",
        F.col("symbol").alias("watched_symbol"),
        F.col("log_return").alias("watched_return"),
    )
    return (
        compute_minute_returns(rollups)
        .join(watchlist_returns, "minute_bucket")
        .filter(F.col("symbol") != F.col("watched_symbol"))
        .groupBy("symbol", "watched_symbol")
        .agg(
            F.count("*").alias("minute_count"),
            correlation("watched_return", "log_return").alias("correlation"),
            slope("watched_return", "log_return").alias("beta"),
        )
        .filter(F.col("minute_count") >= min_minutes)
    )


def fit_imbalance_return_regression(
    rollups: DataFrame, min_pairs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Regress the next minute's return, in basis points, on mean imbalance for each symbol."""
    x = F.col("imbalance_before").cast("double")
    y = BASIS_POINTS * F.col("price_change")
    return (
        compute_minute_returns(rollups)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("pair_count"),
            slope(x, y).alias("slope"),
            (F.avg(y) - slope(x, y) * F.avg(x)).alias("intercept"),
            (correlation(x, y) ** 2).alias("r_squared"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )
