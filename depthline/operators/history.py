"""Views of the rollup table: recent minutes, their extremes, chart series and hourly aggregates."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.aggregates import rounded_mean
from depthline.functions.metrics import pressure_side
from depthline.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    minute_number,
    shift_time,
)
from depthline.operators.filters import Symbols, filter_symbols
from depthline.plans.ranking import get_top_n_per_key
from depthline.plans.timeline import minute_order_window
from depthline.schemas import MEASURES, PRICE, RATIO, ROLLUP_KEY

HISTORY_ROWS = 60


def extremes() -> dict[str, Column]:
    """Return the aggregate expressions for the history view's four summary metrics.

    Sell pressure is a signed minimum, so it can be positive. Null measures are treated as 0.
    """

    def zero_if_null(col_name: str) -> Column:
        return F.coalesce(col_name, F.lit(Decimal(0)))

    return {
        "max_volatility": F.max(zero_if_null("price_volatility")),
        "max_spread": F.max(zero_if_null("max_spread")),
        "max_buy_pressure": F.max(zero_if_null("max_imbalance")),
        "max_sell_pressure": F.min(zero_if_null("min_imbalance")),
    }


def _aliased_extremes() -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in extremes().items()]


def recent_rollups(
    rollups: DataFrame,
    symbols: Symbols = None,
    count: int = HISTORY_ROWS,
    newest_first: bool = False,
) -> DataFrame:
    """Return each symbol's latest ``count`` rollups regardless of age, numbered by ``position``."""
    latest_rollups = get_top_n_per_key(
        filter_symbols(rollups, symbols), "symbol", [F.desc("minute_bucket")], count
    )
    if not newest_first:
        latest_rollups = latest_rollups.withColumn(
            "position", F.row_number().over(minute_order_window())
        )
    return latest_rollups.select(*ROLLUP_KEY, *MEASURES, "position")


def compute_rollup_extremes(rollups: DataFrame, count: int = HISTORY_ROWS) -> DataFrame:
    """Compute the extremes of volatility, spread and pressure over each symbol's recent rollups."""
    return (
        recent_rollups(rollups, count=count, newest_first=True)
        .groupBy("symbol")
        .agg(F.count("*").cast("int").alias("row_count"), *_aliased_extremes())
    )


def build_rollup_series(rollups: DataFrame, count: int = HISTORY_ROWS) -> DataFrame:
    """Collect each symbol's recent rollups into aligned arrays for charting, oldest first."""
    series = {
        "buckets": F.col("minute_bucket"),
        "micro_prices": F.col("avg_micro_price"),
        "imbalances": F.col("avg_imbalance"),
        "pressures": pressure_side("avg_imbalance"),
    }
    point = F.struct(*(value.alias(name) for name, value in series.items()))
    points = F.sort_array(F.collect_list(point))
    return (
        recent_rollups(rollups, count=count, newest_first=True)
        .groupBy("symbol")
        .agg(*(points[name].alias(name) for name in series))
    )


def compute_rolling_extremes(
    rollups: DataFrame, count: int = HISTORY_ROWS
) -> DataFrame:
    """Compute :func:`extremes` over a window of each rollup and the ``count - 1`` preceding it."""
    window = minute_order_window().rowsBetween(1 - count, Window.currentRow)
    return rollups.select(
        *ROLLUP_KEY,
        F.count("*").over(window).cast("int").alias("row_count"),
        F.min("minute_bucket").over(window).alias("first_bucket"),
        *(aggregate.over(window).alias(name) for name, aggregate in extremes().items()),
    )


def compute_hourly_rollups(rollups: DataFrame) -> DataFrame:
    """Aggregate minute rollups per symbol and hour, weighting each minute equally."""
    return rollups.groupBy(
        "symbol", floor_time("minute_bucket", HOUR).alias("hour_start")
    ).agg(
        F.count("*").cast("int").alias("minute_count"),
        rounded_mean("avg_micro_price", PRICE).alias("avg_micro_price"),
        rounded_mean("avg_imbalance", RATIO).alias("avg_imbalance"),
        F.min_by("avg_micro_price", "minute_bucket").alias("open_price"),
        F.max_by("avg_micro_price", "minute_bucket").alias("close_price"),
        *_aliased_extremes(),
    )


def forward_fill_minute_series(rollups: DataFrame) -> DataFrame:
    """Return one row per minute of each symbol's history, forward-filling the price across gaps."""
    minutes_to_next = (
        minute_number(F.lead("minute_bucket").over(minute_order_window()))
        - minute_number()
    )
    age = F.col("age_minutes")
    return (
        rollups.withColumn(
            "_oldest", F.coalesce(minutes_to_next - 1, F.lit(0)).cast("int")
        )
        .withColumn("age_minutes", F.explode(F.sequence(F.lit(0), "_oldest")))
        .select(
            "symbol",
            shift_time("minute_bucket", MINUTE, age).alias("minute_bucket"),
            F.col("avg_micro_price").alias("price"),
            age,
            F.when(age == 0, F.col("avg_imbalance")).alias("avg_imbalance"),
        )
    )
