"""Data quality checks for feeds and stored tables."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline import schemas
from depthline.functions.levels import (
    SIDES,
    first_levels,
    is_sorted_by_price,
    is_two_sided,
)
from depthline.functions.metrics import is_late
from depthline.functions.times import (
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    minute_bucket,
    minute_number,
    shift_time,
)
from depthline.operators.depth import parse_depth
from depthline.operators.rollups import minute_rollups
from depthline.operators.ticks import has_finite_depth, with_metrics
from depthline.plans.timeline import TICK_ORDER, minute_order_window
from depthline.schemas import MEASURES, METRICS, ROLLUP_KEY

MAX_TICK_GAP = timedelta(seconds=5)


def build_feed_quality_report(snapshots: DataFrame) -> DataFrame:
    """Count rows, distinct snapshots and snapshots with each quality issue, per symbol."""
    bid = F.get("bids", 0)["price"]
    ask = F.get("asks", 0)["price"]
    has_valid_depth = is_two_sided() & has_finite_depth()
    is_sorted = is_sorted_by_price(
        first_levels("bids"), falling=True
    ) & is_sorted_by_price(first_levels("asks"), falling=False)
    issue_flags = {
        "no_time": F.col("ts").isNull(),
        "late": is_late(),
        "one_sided": ~is_two_sided(),
        "bad_level": is_two_sided() & ~has_finite_depth(),
        "crossed": has_valid_depth & (bid > ask),
        "locked": has_valid_depth & (bid == ask),
        "unsorted": has_valid_depth & ~is_sorted,
    }
    return (
        snapshots.withColumns(issue_flags)
        .groupBy("seq", "symbol", *issue_flags)
        .agg(F.count("*").alias("copies"))
        .groupBy("symbol")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("snapshots"),
            *(F.count_if(name).alias(name) for name in issue_flags),
        )
    )


def find_feed_outages(ticks: DataFrame, max_gap: timedelta = MAX_TICK_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a symbol's consecutive ticks.

    Such a gap cannot fit inside a bucket of that width, so only each bucket's first and last ticks
    are shuffled. The number of buckets per symbol per day is bounded regardless of tick volume.
    """
    buckets = (
        TICK_ORDER.timed(ticks)
        .groupBy(floor_time("ts", max_gap).alias("bucket"), "symbol")
        .agg(
            TICK_ORDER.first("mid_price").alias("first"),
            TICK_ORDER.last("mid_price").alias("last"),
        )
    )
    prev_tick = F.lag("last").over(Window.partitionBy("symbol").orderBy("bucket"))
    return (
        buckets.withColumn("before", prev_tick)
        .select(
            "symbol",
            F.col("before.ts").alias("gap_start"),
            F.col("first.ts").alias("gap_end"),
            micros_between("before.ts", "first.ts").alias("gap_us"),
            F.col("before.mid_price").alias("mid_before"),
            F.col("first.mid_price").alias("mid_after"),
        )
        .filter(F.col("gap_us") > to_micros(max_gap))
    )


def find_rollup_gaps(rollups: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find gaps in each symbol's rollups and count minutes that can be backfilled from ticks."""
    # In the union of rollup and tick minutes, rows between consecutive rollups can be backfilled.
    rollup_minutes = (
        rollups.select(*ROLLUP_KEY, F.lit(True).alias("stored"))
        .union(TICK_ORDER.timed(ticks).select("symbol", minute_bucket(), F.lit(False)))
        .groupBy(*ROLLUP_KEY)
        .agg(F.bool_or("stored").alias("stored"))
        .withColumn("position", F.row_number().over(minute_order_window()))
        .filter("stored")
    )
    prev_rollup = F.lag(F.struct("minute_bucket", "position")).over(
        minute_order_window()
    )
    missing_minutes = minute_number() - minute_number("before.minute_bucket") - 1
    return (
        rollup_minutes.withColumn("before", prev_rollup)
        .filter(missing_minutes > 0)
        .select(
            "symbol",
            shift_time("before.minute_bucket", MINUTE).alias("first_missing"),
            shift_time("minute_bucket", -MINUTE).alias("last_missing"),
            missing_minutes.cast("int").alias("missing_minutes"),
            (F.col("position") - F.col("before.position") - 1).alias(
                "repairable_minutes"
            ),
        )
    )


def detect_rollup_drift(ticks: DataFrame, rollups: DataFrame) -> DataFrame:
    """Classify the stored rollup for each minute with ticks as missing, stale or current."""
    exact_measures = [name for name in MEASURES if name != "price_volatility"]
    stored = F.col("stored")
    measures_match = reduce(
        and_, (stored[name] == F.col(name) for name in exact_measures)
    )
    status = (
        F.when(stored.isNull(), "missing")
        .when(measures_match, "current")
        .otherwise("stale")
    )

    def drift(name: str) -> Column:
        return stored[name] - F.col(name)

    return (
        minute_rollups(ticks)
        .join(
            rollups.select(*ROLLUP_KEY, F.struct(*exact_measures).alias("stored")),
            [*ROLLUP_KEY],
            "left",
        )
        .select(
            *ROLLUP_KEY,
            "tick_count",
            status.alias("status"),
            drift("avg_micro_price").alias("price_drift"),
            drift("max_spread").alias("spread_drift"),
            drift("avg_imbalance").alias("imbalance_drift"),
        )
    )


def tick_metric_audit(ticks: DataFrame) -> DataFrame:
    """Find stored metrics that differ from the values recomputed from their book levels.

    The tolerance is one unit in the metric's last decimal place.
    """

    def build_comparison(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("metric"),
            F.col("stored")[name].cast(schemas.PRICE).alias("stored_value"),
            F.col(name).alias("recomputed_value"),
            F.lit(1 / 10 ** schemas.TICKS_SCHEMA[name].dataType.scale).alias(
                "tolerance"
            ),
        )

    books = ticks.select(
        "tick_id", "symbol", F.struct(*METRICS).alias("stored"), *SIDES
    )
    return (
        with_metrics(parse_depth(books))
        .select("tick_id", "symbol", F.inline(F.array(*map(build_comparison, METRICS))))
        .filter(
            F.abs(F.col("stored_value") - F.col("recomputed_value"))
            > F.col("tolerance")
        )
        .select("tick_id", "metric", "symbol", "stored_value", "recomputed_value")
    )
