"""Subscription activity and tick delivery to subscribers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.operators.latest import POLL_INTERVAL, conflate_ticks
from depthline.plans.intervals import interval_join
from depthline.plans.running import (
    as_of,
    max_fold,
    min_fold,
    total,
    with_running_aggregates,
)
from depthline.plans.timeline import TICK_ORDER, Timeline


def get_active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct subscriber and symbol pairs with an open subscription."""
    active_subscriptions = subscriptions.filter(F.col("closed_at").isNull())
    return active_subscriptions.select("subscriber_id", "symbol").distinct()


def route_ticks(
    ticks: DataFrame, subscriptions: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Fan out each published tick to the subscribers active for its symbol at that time."""
    tick_cols = ("tick_id", "symbol", "ts", "micro_price", "imbalance")
    published = TICK_ORDER.sliced_by_minute(
        conflate_ticks(ticks.select(*tick_cols), interval)
    )
    deliveries = interval_join(
        published, subscriptions.distinct(), TICK_ORDER, "opened_at", "closed_at"
    )
    return deliveries.select("subscriber_id", *tick_cols)


def subscriber_delivery_totals(
    subscriptions: DataFrame, ticks: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Count the total and delivered ticks for each subscriber while they were subscribed.

    Individual deliveries are never materialized. Each count is the difference between two running
    totals, looked up at the subscription's open and close times.
    """
    tick_times = TICK_ORDER.timed(ticks).select("symbol", *TICK_ORDER.order)
    events = tick_times.select("symbol", "ts", F.lit(False).alias("sent")).unionByName(
        conflate_ticks(tick_times, interval).select(
            "symbol", "ts", F.lit(True).alias("sent")
        )
    )
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    boundaries = subscriptions.distinct().select(
        "subscriber_id",
        "symbol",
        _explode_subscription_deltas(
            opened_at, F.when(closed_at < opened_at, opened_at).otherwise(closed_at)
        ),
    )
    sent_at = F.when(F.col("sent"), F.col("ts"))
    boundary_totals = as_of(
        boundaries,
        events,
        TICK_ORDER,
        inclusive=False,
        ticks_ahead=total((~F.col("sent")).cast("int")).ahead(),
        sent_ahead=total(F.col("sent").cast("int")).ahead(),
        next_sent=min_fold(sent_at).ahead(),
        previous_sent=max_fold(sent_at),
        final_sent=max_fold(sent_at).overall(),
    )
    step = F.col("step")
    sent_count = F.sum(step * F.col("sent_ahead"))
    last_sent = F.min(
        F.when(step < 0, F.col("previous_sent")).otherwise(F.col("final_sent"))
    )
    return boundary_totals.groupBy("subscriber_id", "symbol").agg(
        F.sum(step * F.col("ticks_ahead")).alias("tick_count"),
        sent_count.alias("sent_count"),
        F.when(sent_count > 0, F.min("next_sent")).alias("first_sent"),
        F.when(sent_count > 0, last_sent).alias("last_sent"),
    )


def subscriber_concurrency(subscriptions: DataFrame) -> DataFrame:
    """Compute peak concurrent subscribers per symbol, with the overall peak under a null symbol."""
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    # Wrap the symbol in a struct to make it a null-safe join key.
    scopes = F.array(
        F.struct("symbol"), F.struct(F.lit(None).cast("string").alias("symbol"))
    )
    deltas = (
        subscriptions.filter(closed_at.isNull() | (closed_at > opened_at))
        .distinct()
        .withColumn("scope", F.explode(scopes))
        .select("scope", _explode_subscription_deltas(opened_at, closed_at))
        .groupBy("scope", "ts")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("openings")
        )
    )
    peak = F.min(F.struct((-F.col("active")).alias("rank"), "active", "ts"))
    return (
        with_running_aggregates(deltas, Timeline("scope", "ts"), active=total("step"))
        .groupBy(F.col("scope.symbol").alias("symbol"))
        .agg(
            F.sum("openings").alias("subscription_count"),
            peak["active"].alias("peak"),
            peak["ts"].alias("peak_at"),
            F.sum("step").alias("still_open"),
        )
    )


def _explode_subscription_deltas(opened_at: Column, closed_at: Column) -> Column:
    """Generate ``(ts, step)`` rows: +1 when a subscription opens and -1 when it closes."""
    return F.stack(F.lit(2), opened_at, F.lit(1), closed_at, F.lit(-1)).alias(
        "ts", "step"
    )
