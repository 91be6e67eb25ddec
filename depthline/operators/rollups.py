"""Aggregate ticks into rollups by symbol and time bucket.

A rollup is computed from *partial aggregates*: a count, exact sums, extremes and the sum of squared
deviations. Partial aggregates for the same bucket can be merged. This is how coarser buckets are
derived from finer ones, and how a stream merges new ticks into minutes it has already written.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.aggregates import has_multiple_values
from depthline.functions.times import (
    MINUTE,
    bucket_number,
    floor_time,
    micros_between,
    minute_bucket,
    shift_time,
)
from depthline.plans.merging import upsert_rows
from depthline.plans.timeline import TICK_ORDER, with_next
from depthline.schemas import AMOUNT, MEASURES, PRICE, RATIO, ROLLUP_KEY

CHART_BUCKET_SECONDS = (1, 10, 300, 3600)
MAX_QUOTE_DURATION = timedelta(seconds=5)


def partial_aggregate_exprs() -> list[Column]:
    """Return the expressions that compute partial aggregates for a group of ticks."""
    price = F.col("micro_price")
    sum_squared_deviations = F.var_pop(price) * F.count("*")
    return [
        F.count("*").alias("tick_count"),
        F.sum(price).alias("price_sum"),
        F.when(has_multiple_values(price), sum_squared_deviations)
        .otherwise(0.0)
        .alias("price_squares"),
        F.sum("imbalance").cast(AMOUNT).alias("imbalance_sum"),
        F.max("spread").alias("max_spread"),
        F.max("imbalance").alias("max_imbalance"),
        F.min("imbalance").alias("min_imbalance"),
    ]


def compute_partial_rollups(
    ticks: DataFrame, width: timedelta = MINUTE, *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates and any ``extra_aggs`` for each symbol and non-empty bucket."""
    bucket = floor_time("ts", width).alias("minute_bucket")
    return (
        TICK_ORDER.timed(ticks)
        .groupBy("symbol", bucket)
        .agg(*partial_aggregate_exprs(), *extra_aggs)
    )


def merge_partial_rollups(
    partials: DataFrame, key: Sequence[str] = ROLLUP_KEY, *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates by key, as if their ticks had been aggregated together.

    Each key is expected to have only a few rows.
    """
    key_window = Window.partitionBy(*key)
    count = F.col("tick_count")
    overall_mean = F.sum("price_sum").over(key_window).cast(AMOUNT) / F.sum(count).over(
        key_window
    )
    mean_offset = (F.col("price_sum") / count - overall_mean).cast("double")
    return (
        partials.withColumn("_offset", mean_offset)
        .groupBy(*key)
        .agg(
            F.sum(count).alias("tick_count"),
            F.sum("price_sum").cast(AMOUNT).alias("price_sum"),
            F.sum(F.col("price_squares") + count * F.col("_offset") ** 2).alias(
                "price_squares"
            ),
            F.sum("imbalance_sum").cast(AMOUNT).alias("imbalance_sum"),
            F.max("max_spread").alias("max_spread"),
            F.max("max_imbalance").alias("max_imbalance"),
            F.min("min_imbalance").alias("min_imbalance"),
            *extra_aggs,
        )
    )


def with_measures(partials: DataFrame) -> DataFrame:
    """Add rounded price and imbalance means and the sample standard deviation (0 for one tick)."""
    count = F.col("tick_count")
    return partials.withColumns(
        {
            "avg_micro_price": (F.col("price_sum") / count).cast(PRICE),
            "avg_imbalance": (F.col("imbalance_sum") / count).cast(RATIO),
            "price_volatility": F.sqrt(
                F.col("price_squares") / F.greatest(count - 1, F.lit(1))
            ),
        }
    )


def minute_rollups(ticks: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute equal-weighted price, volatility, spread and imbalance per symbol and minute."""
    return with_measures(compute_partial_rollups(ticks, width)).select(
        *ROLLUP_KEY, *MEASURES, "tick_count"
    )


def upsert_rollups(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rollups, replacing the measures of matching minutes and inserting new minutes."""
    return with_rollup_ids(upsert_rows(existing, updates, ROLLUP_KEY))


def with_rollup_ids(rollups: DataFrame) -> DataFrame:
    """Fill missing rollup IDs with a hash of the key. Unlike sequential IDs, these are negative."""
    hashed_id = -1 - F.shiftrightunsigned(F.xxhash64(*ROLLUP_KEY), 1)
    return rollups.withColumn("rollup_id", F.coalesce("rollup_id", hashed_id))


def compute_multi_width_rollups(
    ticks: DataFrame, widths: Sequence[int] = CHART_BUCKET_SECONDS
) -> DataFrame:
    """Compute rollups at several bucket widths, given in seconds.

    Ticks are aggregated once, at the finest width. The partial aggregates are repartitioned by a
    time span that no bucket crosses before being exploded for each width.
    """
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(f"every width must be a multiple of the finest one: {widths}")
    epoch_seconds = F.unix_seconds("minute_bucket")
    key = ("width_seconds", "symbol", "bucket_start")
    partials = (
        compute_partial_rollups(ticks, timedelta(seconds=min_width))
        .withColumn(
            "_span",
            bucket_number("minute_bucket", timedelta(seconds=math.lcm(*widths))),
        )
        .repartition("symbol", "_span")
        .withColumn("width_seconds", F.explode(F.lit(list(widths))))
        .withColumn(
            "bucket_start",
            F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, "width_seconds")),
        )
    )
    merged = merge_partial_rollups(partials, (*key, "_span"))
    return with_measures(merged).select(*key, "tick_count", *MEASURES)


def price_candles(ticks: DataFrame) -> DataFrame:
    """Compute one-minute mid-price OHLC candles with the closing spread and imbalance."""
    opening = TICK_ORDER.first("mid_price")
    closing = TICK_ORDER.last("mid_price", "spread", "imbalance")
    return (
        TICK_ORDER.timed(ticks)
        .groupBy("symbol", minute_bucket())
        .agg(
            opening["mid_price"].alias("open_price"),
            F.max("mid_price").alias("high_price"),
            F.min("mid_price").alias("low_price"),
            closing["mid_price"].alias("close_price"),
            closing["spread"].alias("close_spread"),
            closing["imbalance"].alias("close_imbalance"),
            F.count("*").alias("tick_count"),
        )
    )


def time_weighted_rollups(
    ticks: DataFrame, max_duration: timedelta = MAX_QUOTE_DURATION
) -> DataFrame:
    """Compute time-weighted means per minute, so that bursts of ticks do not dominate.

    Each tick is weighted by the time until the next tick, capped at ``max_duration``. That duration
    is split across the minutes it overlaps.
    """
    metric_cols = ("micro_price", "spread", "imbalance")
    max_minute_offset = bucket_number("_until", MINUTE) - bucket_number("ts", MINUTE)
    duration_us = micros_between(
        F.greatest("ts", "minute_bucket"),
        F.least("_until", shift_time("minute_bucket", MINUTE)),
    )

    def weighted_mean(name: str) -> Column:
        weighted_sum = F.sum(F.col(name) * F.col("_stood")).cast("double")
        return (weighted_sum / F.sum("_stood")).alias(f"weighted_{name}")

    return (
        with_next(
            ticks.select("symbol", *TICK_ORDER.order, *metric_cols), TICK_ORDER, "ts"
        )
        .withColumn("_until", F.least("next.ts", shift_time("ts", max_duration)))
        .withColumn("_later", F.explode(F.sequence(F.lit(0), max_minute_offset)))
        .withColumn(
            "minute_bucket", shift_time(minute_bucket(), MINUTE, F.col("_later"))
        )
        .withColumn("_stood", duration_us.cast("int"))
        .filter(F.col("_stood") > 0)
        .groupBy(*ROLLUP_KEY)
        .agg(F.sum("_stood").alias("covered_us"), *map(weighted_mean, metric_cols))
    )
