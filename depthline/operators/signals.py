"""Per-symbol tick signals: trailing statistics, smoothing, volatility and alerts."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.times import (
    MINUTE,
    bucket_number,
    floor_time,
    minute_bucket,
    minute_number,
    shift_time,
)
from depthline.operators.filters import filter_priced_ticks, filter_uncrossed_ticks
from depthline.plans.running import (
    max_fold,
    total,
    with_position,
    with_running_aggregates,
)
from depthline.plans.timeline import (
    TICK_ORDER,
    Timeline,
    cumulative_window,
    with_previous,
)
from depthline.schemas import ROLLUP_KEY

# Exponential smoothing runs in blocks over which weights decay by this many orders of magnitude.
# Weights within one block fit in a double; across two blocks they underflow to exactly zero.
_BLOCK_DECAY_DIGITS = 200


def trailing_tick_stats(ticks: DataFrame, span: timedelta = MINUTE) -> DataFrame:
    """Compute per-symbol statistics over a trailing window of length ``span`` ending at each tick.

    A sliding window frame would be recomputed for every tick, which is quadratic in the tick rate.
    Instead, time is split into blocks of length ``span``. Each window then consists of a suffix of
    one block and a prefix of the next, both of which are running aggregates.
    """
    is_original = F.col("_own")
    aggregates = {
        "tick_count": total(F.lit(1)),
        "micro_price": total("micro_price"),
        "imbalance": total("imbalance"),
        "max_spread": max_fold("spread"),
    }
    # Duplicate each tick one block later, at the time it expires from the window.
    exploded_ticks = (
        ticks.select("symbol", *TICK_ORDER.order, "micro_price", "imbalance", "spread")
        .withColumn("_own", F.explode(F.lit([True, False])))
        .withColumn(
            "_at", F.when(is_original, F.col("ts")).otherwise(shift_time("ts", span))
        )
        .withColumn("_block", F.struct(bucket_number("_at", span), "symbol"))
    )
    partials = with_running_aggregates(
        exploded_ticks,
        Timeline("_block", "_at", ("_own",)),
        **{f"head_{name}": agg.only(is_original) for name, agg in aggregates.items()},
        **{
            f"tail_{name}": agg.only(~is_original).ahead()
            for name, agg in aggregates.items()
        },
    )

    def merge_partials(name: str) -> Column:
        return aggregates[name].combine(F.col(f"head_{name}"), F.col(f"tail_{name}"))

    def mean(name: str) -> Column:
        return (
            merge_partials(name).cast("double") / merge_partials("tick_count")
        ).alias(f"mean_{name}")

    return partials.filter(is_original).select(
        "tick_id",
        "symbol",
        "ts",
        merge_partials("tick_count").alias("tick_count"),
        mean("micro_price"),
        mean("imbalance"),
        merge_partials("max_spread").alias("max_spread"),
    )


def smoothed_tick_signals(ticks: DataFrame, weight: float = 0.1) -> DataFrame:
    """Compute exponential moving averages of micro-price and bid size share over full histories.

    The recurrence is linear, so no loop is needed. Within a block of consecutive ticks, the result
    is a running sum of geometrically weighted values plus the carry-over from earlier blocks.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}")
    block_size = math.floor(_BLOCK_DECAY_DIGITS / -math.log10(1 - weight))
    block_key = ["_block", "symbol"]
    step = F.col("_step")

    def decay(steps: Column) -> Column:
        return F.pow(1 - weight, steps)

    index = F.col("position") - 1
    gain = F.when(index == 0, 1.0).otherwise(weight)
    signals = {
        "smooth_price": gain * F.col("micro_price"),
        "smooth_bid_share": gain * (1 + F.col("imbalance")) / 2,
    }
    signal_inputs = ticks.select(
        "symbol", *TICK_ORDER.order, "micro_price", "imbalance"
    )
    terms = with_position(signal_inputs, TICK_ORDER).withColumns(
        {"_block": F.floor(index / block_size), "_step": index % block_size, **signals}
    )

    def decayed_sums(steps: Column) -> list[Column]:
        return [F.sum(F.col(name) * decay(steps)).alias(name) for name in signals]

    carryover = (
        terms.groupBy(*block_key)
        .agg(*decayed_sums(block_size - 1 - step))
        .withColumn("_between", F.explode(F.lit([0, 1])))
        .withColumn("_block", F.col("_block") + F.col("_between") + 1)
        .groupBy(*block_key)
        .agg(F.struct(*decayed_sums(F.col("_between") * block_size)).alias("_carried"))
    )

    def ema(name: str) -> Column:
        block_window = cumulative_window(Window.partitionBy(*block_key).orderBy(step))
        block_sum = F.sum(F.col(name) * decay(-step)).over(block_window) * decay(step)
        return (
            block_sum + F.zeroifnull(F.col("_carried")[name]) * decay(step + 1)
        ).alias(name)

    return terms.join(carryover, block_key, "left").select(
        "tick_id", "symbol", "ts", *map(ema, signals)
    )


def realized_volatility(ticks: DataFrame, width: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute the root sum of squares of tick-to-tick log returns, per symbol and bucket."""
    prev_price = F.col("previous.mid_price")
    log_return = F.log(F.col("mid_price").cast("double") / prev_price.cast("double"))
    prices = filter_priced_ticks(ticks).select("symbol", *TICK_ORDER.order, "mid_price")
    return (
        with_previous(prices, TICK_ORDER, "mid_price")
        .filter(prev_price.isNotNull())
        .withColumn("_return", log_return)
        .groupBy("symbol", floor_time("ts", width).alias("bucket_start"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(F.col("_return") * F.col("_return"))).alias(
                "realized_volatility"
            ),
            F.max(F.abs("_return")).alias("max_abs_return"),
        )
    )


def detect_spread_spikes(
    ticks: DataFrame, factor: int = 5, baseline_minutes: int = 10
) -> DataFrame:
    """Find ticks whose spread exceeds ``factor`` times the mean over the preceding full minutes."""

    def is_spike(spread_col: str) -> Column:
        # Cross-multiply, limiting the count's decimal precision so the product keeps its scale.
        scaled_spread = F.col(spread_col) * F.col("baseline_count").cast(
            "decimal(18,0)"
        )
        return scaled_spread > F.col("_baseline_sum").cast("decimal(27,8)") * factor

    uncrossed_ticks = filter_uncrossed_ticks(ticks).withColumn(
        "minute_bucket", minute_bucket()
    )
    baseline_window = Window.partitionBy("symbol").orderBy(minute_number())
    baseline_window = baseline_window.rangeBetween(-baseline_minutes, -1)
    spike_minutes = (
        uncrossed_ticks.groupBy(*ROLLUP_KEY)
        .agg(
            F.sum(F.count("*")).over(baseline_window).alias("baseline_count"),
            F.sum(F.sum("spread")).over(baseline_window).alias("_baseline_sum"),
            F.max("spread").alias("_widest"),
        )
        .filter(is_spike("_widest"))
    )
    baseline = F.col("_baseline_sum").cast("double") / F.col("baseline_count")
    return (
        uncrossed_ticks.join(spike_minutes, list(ROLLUP_KEY))
        .filter(is_spike("spread"))
        .select(
            "tick_id",
            "symbol",
            "ts",
            "spread",
            "baseline_count",
            baseline.alias("baseline_spread"),
        )
    )
