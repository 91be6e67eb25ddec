"""Quantiles, distinct counts and frequent values, computed from mergeable partial aggregates."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.levels import explode_sides
from depthline.functions.times import HOUR, floor_time
from depthline.operators.depth import parse_depth
from depthline.operators.sockets import compute_feed_latency
from depthline.plans.timeline import TICK_ORDER

# The rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000
SUMMARY_POINTS = 200
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def approx_spread_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 spread per symbol and hour."""
    return (
        TICK_ORDER.timed(ticks)
        .groupBy("symbol", _hour_start())
        .agg(
            F.count("*").alias("tick_count"),
            *_approx_quantiles("spread", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def approx_latency_percentiles(reports: DataFrame) -> DataFrame:
    """Estimate feed latency percentiles per symbol, plus an overall row with a null symbol."""
    return (
        compute_feed_latency(reports)
        .filter(F.col("latency_ms").isNotNull())
        .rollup("symbol")
        .agg(
            F.count("*").alias("message_count"),
            *_approx_quantiles(
                "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def build_imbalance_summaries(
    ticks: DataFrame, num_points: int = SUMMARY_POINTS
) -> DataFrame:
    """Compute the tick count and evenly spaced imbalance quantiles per symbol and hour."""
    quantiles = [(i + 0.5) / num_points for i in range(num_points)]
    return (
        TICK_ORDER.timed(ticks)
        .groupBy("symbol", _hour_start())
        .agg(
            F.count("*").alias("tick_count"),
            F.percentile_approx("imbalance", quantiles, QUANTILE_ACCURACY).alias(
                "points"
            ),
        )
    )


def merge_imbalance_summaries(summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries into full-history quantiles per symbol.

    Each point is weighted by an equal fraction of its hour's ticks. The rank error is therefore at
    most half a point's weight per hour, plus the sketch error, however many hours are merged.
    """
    by_symbol = Window.partitionBy("symbol")
    weight = F.col("weight")
    is_first_point = F.col("index") == 0
    cdf = F.sum(weight).over(by_symbol.orderBy("value")) / F.sum(weight).over(by_symbol)
    return (
        summaries.withColumn("weight", F.col("tick_count") / F.array_size("points"))
        .select(
            "symbol",
            "tick_count",
            weight,
            F.posexplode("points").alias("index", "value"),
        )
        # Imbalance has four decimal places, which bounds the number of groups per symbol.
        .groupBy("symbol", "value")
        .agg(
            F.sum(weight).alias("weight"),
            F.count_if(is_first_point).alias("hours"),
            F.sum(F.when(is_first_point, F.col("tick_count"))).alias("ticks"),
        )
        .withColumn("share", cdf)
        .groupBy("symbol")
        .agg(
            F.sum("hours").alias("hour_count"),
            F.sum("ticks").alias("tick_count"),
            *(
                F.min(F.when(F.col("share") >= quantile, F.col("value"))).alias(name)
                for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items()
            ),
        )
    )


def approx_distinct_prices(ticks: DataFrame) -> DataFrame:
    """Estimate distinct quoted prices per symbol and hour; a null hour marks the symbol total."""
    # Adding 0.0 normalizes -0.0 to 0.0, so equal prices have the same hash.
    price_hash = F.xxhash64(F.col("price") + 0.0)
    hourly_sketches = (
        parse_depth(TICK_ORDER.timed(ticks))
        .withColumn("price", F.explode(F.concat("bids.price", "asks.price")))
        .groupBy("symbol", _hour_start())
        .agg(
            F.count("*").alias("level_count"),
            F.hll_sketch_agg(price_hash, HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    return (
        hourly_sketches.withColumn(
            "hour_start", F.explode(F.array("hour_start", F.lit(None)))
        )
        .groupBy("symbol", "hour_start")
        .agg(
            F.sum("level_count").alias("level_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_prices"),
        )
    )


def find_frequent_quotes(
    ticks: DataFrame, min_support: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find best bid and ask prices that occur in at least ``min_support`` of a symbol's ticks.

    Counts are exact: quotes repeat so often that map-side aggregation reduces the shuffle as much
    as a sketch would.
    """
    quote_counts = (
        ticks.select("symbol", explode_sides(price=("best_bid", "best_ask")))
        .groupBy("symbol", "side", "price")
        .agg(F.count("*").alias("estimated_count"))
    )
    tick_counts = ticks.groupBy("symbol").agg(F.count("*").alias("tick_count"))
    return (
        quote_counts.join(tick_counts, "symbol")
        .filter(F.col("estimated_count") >= F.col("tick_count") * F.lit(min_support))
        .select("symbol", "side", "price", "tick_count", "estimated_count")
    )


def _hour_start() -> Column:
    return floor_time("ts", HOUR).alias("hour_start")


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one column per named quantile, all computed from a single sketch."""
    values = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [values[index].alias(name) for index, name in enumerate(quantiles)]
