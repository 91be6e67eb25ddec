"""Group ticks into sessions and into runs of consecutive ticks with the same state."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.metrics import pressure_side
from depthline.functions.times import floor_time, shift_time
from depthline.operators.quality import MAX_TICK_GAP
from depthline.plans.running import max_fold, min_fold, total
from depthline.plans.runs import collapse_runs
from depthline.plans.timeline import TICK_ORDER, cumulative_window


def quote_history(ticks: DataFrame) -> DataFrame:
    """Return each symbol's best bid and ask history, with a validity interval per quote."""
    quotes = ticks.withColumn("quote", F.struct("best_bid", "best_ask"))
    return collapse_runs(quotes, TICK_ORDER, "quote").select(
        F.col("first.tick_id").alias("first_tick_id"),
        "symbol",
        "quote.*",
        F.col("first.ts").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("row_count").alias("tick_count"),
    )


def pressure_runs(ticks: DataFrame) -> DataFrame:
    """Find runs of buy or sell pressure, with their peak imbalance and mid-price change."""
    runs = collapse_runs(
        ticks.withColumn("pressure", pressure_side()),
        TICK_ORDER,
        "pressure",
        ends=["mid_price"],
        strength=max_fold(F.abs("imbalance")),
    )
    strength = F.col("strength")
    return runs.select(
        F.col("first.tick_id").alias("first_tick_id"),
        "symbol",
        "pressure",
        F.col("first.ts").alias("started_at"),
        F.col("last.ts").alias("ended_at"),
        F.col("row_count").alias("tick_count"),
        F.when(F.col("pressure") == "buy", strength)
        .otherwise(-strength)
        .alias("peak_imbalance"),
        (F.col("last.mid_price") - F.col("first.mid_price")).alias("mid_change"),
    )


def crossed_book_episodes(ticks: DataFrame) -> DataFrame:
    """Find runs of locked or crossed books, with their recovery times."""
    runs = collapse_runs(
        ticks.withColumn("stuck", F.col("spread") <= 0),
        TICK_ORDER,
        "stuck",
        crossed_count=total((F.col("spread") < 0).cast("int")),
        min_spread=min_fold("spread"),
    )
    return runs.filter("stuck").select(
        F.col("first.tick_id").alias("first_tick_id"),
        "symbol",
        F.col("first.ts").alias("started_at"),
        F.col("next_time").alias("recovered_at"),
        F.col("row_count").alias("tick_count"),
        "crossed_count",
        "min_spread",
    )


def build_partial_sessions(
    ticks: DataFrame, max_gap: timedelta = MAX_TICK_GAP
) -> DataFrame:
    """Pre-aggregate ticks into one partial session per ``max_gap`` bucket before any shuffle."""
    return (
        TICK_ORDER.timed(ticks)
        .groupBy("symbol", floor_time("ts", max_gap).alias("_bucket"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("tick_count"),
            F.min("mid_price").alias("low_price"),
            F.max("mid_price").alias("high_price"),
        )
        .drop("_bucket")
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta = MAX_TICK_GAP) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("symbol").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_breaks", F.col("started_at") > shift_time(max_previous_end, max_gap)
        )
        .withColumn("_session", F.count_if("_breaks").over(cumulative_window(window)))
        .groupBy("symbol", "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("tick_count").alias("tick_count"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .drop("_session")
    )


def find_stale_books(ticks: DataFrame) -> DataFrame:
    """Find runs of consecutive ticks with identical depth.

    Ticks keep arriving, so the feed health check passes even though the book may be stale.
    """
    ticks_with_depth = ticks.filter(
        F.col("bids").isNotNull() & F.col("asks").isNotNull()
    )
    # Compare a hash of the two JSON strings, which would otherwise dominate the shuffle size.
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("bids"), "bids", "asks"), 256))
    return (
        collapse_runs(ticks_with_depth.withColumn("book", digest), TICK_ORDER, "book")
        .filter(F.col("row_count") > 1)
        .select(
            F.col("first.tick_id").alias("first_tick_id"),
            "symbol",
            F.col("first.ts").alias("started_at"),
            F.col("last.ts").alias("ended_at"),
            F.col("row_count").alias("tick_count"),
        )
    )
