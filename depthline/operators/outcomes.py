"""Evaluate imbalance and micro-price as predictors of future mid-price moves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.aggregates import unrounded_mean
from depthline.functions.metrics import imbalance_band
from depthline.functions.times import SECOND, shift_time
from depthline.operators.filters import filter_priced_ticks, filter_uncrossed_ticks
from depthline.plans.running import as_of, max_fold
from depthline.plans.timeline import TICK_ORDER, with_next_change

HORIZONS_SECONDS = (1, 10, 60)


def with_next_mid(ticks: DataFrame) -> DataFrame:
    """Add the next different mid-price to uncrossed ticks as ``next_mid``; drop ticks with none."""
    ticks_with_next = with_next_change(
        filter_uncrossed_ticks(ticks), TICK_ORDER, "mid_price", "next_mid"
    )
    return ticks_with_next.filter(F.col("next_mid").isNotNull())


def micro_price_accuracy(ticks: DataFrame) -> DataFrame:
    """Measure how well the micro-price and mid-price predict the next mid-price, per symbol."""
    mid = F.col("mid_price")
    micro = F.col("micro_price")
    target = F.col("next_mid")
    predicts_move = micro != mid
    direction_matches = (micro > mid) == (target > mid)
    return (
        with_next_mid(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            unrounded_mean(F.abs(target - micro)).alias("micro_error"),
            unrounded_mean(F.abs(target - mid)).alias("mid_error"),
            F.count_if(predicts_move & direction_matches).alias("right_count"),
            F.count_if(predicts_move & ~direction_matches).alias("wrong_count"),
        )
    )


def imbalance_forward_moves(
    ticks: DataFrame, horizons: Sequence[int] = HORIZONS_SECONDS
) -> DataFrame:
    """Aggregate forward mid-price moves by symbol, horizon (in seconds) and imbalance band.

    Horizons that end after the symbol's last tick have no known outcome and are excluded.
    """
    prices = filter_priced_ticks(ticks)
    lookups = prices.withColumn(
        "horizon_seconds", F.explode(F.lit(list(horizons)))
    ).select(
        "symbol",
        shift_time("ts", SECOND, F.col("horizon_seconds")).alias("ts"),
        "horizon_seconds",
        imbalance_band().alias("band"),
        "mid_price",
    )
    forward_prices = as_of(
        lookups,
        prices,
        TICK_ORDER,
        then=max_fold(F.struct(*TICK_ORDER.order, "mid_price")),
        final_ts=max_fold("ts").overall(),
    )
    move = F.col("then.mid_price") - F.col("mid_price")
    return (
        forward_prices.filter(F.col("ts") <= F.col("final_ts"))
        .groupBy("symbol", "horizon_seconds", "band")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(move > 0).alias("up_count"),
            F.count_if(move < 0).alias("down_count"),
            unrounded_mean(move).alias("mean_move"),
        )
    )
