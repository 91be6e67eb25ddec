"""Feed latency and socket health metrics from subscribers' browser reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.metrics import health_status, latency_ms
from depthline.functions.times import micros_between, parse_iso
from depthline.plans.lookups import join_lookup
from depthline.plans.shaping import with_columns_no_inline
from depthline.plans.timeline import Timeline, with_previous

REPORT_ORDER = Timeline("subscriber_id", "observed_at", ("report_id",))


def is_error(status_col: str = "status") -> Column:
    """Check whether the health status is ``ERR``."""
    return F.col(status_col) == "ERR"


def with_latency(reports: DataFrame) -> DataFrame:
    """Replace ``kind`` and ``tick_time`` with ``tick_ts``, ``latency_ms`` and ``status``.

    Only messages have a tick time, so error and close events always get status ``ERR``.
    """
    tick_ts = F.when(F.col("kind") == "message", parse_iso("tick_time"))
    latency = latency_ms("observed_at", "tick_ts")
    return (
        with_columns_no_inline(reports, tick_ts=tick_ts)
        .withColumns({"latency_ms": latency, "status": health_status(latency)})
        .drop("kind", "tick_time")
    )


def compute_feed_latency(reports: DataFrame) -> DataFrame:
    """Return deduplicated reports with their latency and status."""
    return with_latency(reports).distinct()


def summarize_socket_health(reports: DataFrame) -> DataFrame:
    """Summarize the frequency and duration of error statuses per subscriber."""
    statuses = compute_feed_latency(reports).select(
        REPORT_ORDER.key, *REPORT_ORDER.order, "status"
    )
    was_error = is_error("previous.status").eqNullSafe(True)
    elapsed_us = micros_between("previous.observed_at", "observed_at")
    return (
        with_previous(statuses, REPORT_ORDER, "observed_at", "status")
        .groupBy("subscriber_id")
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(is_error()).alias("error_count"),
            F.count_if(is_error() & ~was_error).alias("error_spells"),
            F.sum(F.when(was_error, elapsed_us).otherwise(0)).alias("error_us"),
        )
    )


def estimate_subscriber_clock_offsets(reports: DataFrame) -> DataFrame:
    """Estimate each subscriber's clock offset and count the errors caused by that offset alone.

    The health status cannot distinguish feed latency from clock skew. A browser's fastest message
    is assumed to have near-zero latency, so the minimum observed delay is used as the offset.
    """
    delay = F.col("delay_ms")
    delays = (
        compute_feed_latency(reports)
        .withColumn("delay_ms", F.unix_millis("observed_at") - F.unix_millis("tick_ts"))
        .filter(delay.isNotNull())
    )
    offsets = delays.groupBy("subscriber_id").agg(F.min(delay).alias("offset_ms"))
    corrected_status = health_status(delay - F.col("offset_ms"))
    return (
        join_lookup(delays, offsets, "subscriber_id", spread_by="report_id")
        .withColumn("corrected", corrected_status)
        .groupBy("subscriber_id", "offset_ms")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_error()).alias("shown_errors"),
            F.count_if(is_error() & ~is_error("corrected")).alias("clock_errors"),
        )
    )
