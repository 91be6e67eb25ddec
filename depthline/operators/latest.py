"""Latest ticks per symbol, and feed health based on their freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.levels import SIDES
from depthline.functions.metrics import (
    MAX_HEALTHY_LATENCY_MS,
    health_status,
    latency_ms,
)
from depthline.functions.times import floor_time
from depthline.operators.filters import (
    Symbols,
    filter_symbols,
    collect_symbols_if_small,
)
from depthline.plans.ranking import get_latest_n_per_key
from depthline.plans.timeline import TICK_ORDER
from depthline.schemas import METRICS

DEFAULT_SYMBOL = "BTC/USD"
DEFAULT_LIMIT = 15
MAX_LIMIT = 100
POLL_INTERVAL = timedelta(milliseconds=100)


def latest_ticks(
    ticks: DataFrame, symbols: Symbols = DEFAULT_SYMBOL, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` ticks per symbol (``None`` for all); ``position`` 1 is newest."""
    if not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"limit must be a whole number from 1 to {MAX_LIMIT}, not {limit!r}"
        )
    return get_latest_n_per_key(
        filter_symbols(ticks, symbols), TICK_ORDER, limit
    ).select("symbol", "position", "tick_id", "ts", *METRICS, *SIDES)


def build_tick_envelope(
    ticks: DataFrame, symbols: Symbols = None, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return one row per symbol, with its latest ticks nested in ``data``, newest first."""
    entry = F.struct("position", F.struct("ts", *METRICS, *SIDES).alias("tick"))
    return (
        latest_ticks(ticks, symbols, limit)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(entry))["tick"].alias("data"))
    )


def get_latest_tick_per_symbol(ticks: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Return the latest tick for each symbol, with all of its columns."""
    symbols = collect_symbols_if_small(symbols)
    if isinstance(symbols, DataFrame):
        # Join after reducing to one row per symbol to avoid shuffling every tick.
        return filter_symbols(get_latest_tick_per_symbol(ticks), symbols)
    return get_latest_n_per_key(filter_symbols(ticks, symbols), TICK_ORDER, 1).drop(
        "position"
    )


def conflate_ticks(ticks: DataFrame, interval: timedelta = POLL_INTERVAL) -> DataFrame:
    """Return the last tick per symbol and interval, with the number of ticks skipped."""
    value_cols = [
        name for name in ticks.columns if name not in ("symbol", *TICK_ORDER.order)
    ]
    last_tick = TICK_ORDER.last(*value_cols)
    return (
        TICK_ORDER.timed(ticks)
        .groupBy("symbol", floor_time("ts", interval).alias("slot_start"))
        .agg(
            last_tick["tick_id"].alias("tick_id"),
            F.max("ts").alias("ts"),
            *(last_tick[name].alias(name) for name in value_cols),
            (F.count("*") - 1).alias("skipped"),
        )
    )


def feed_health(
    ticks: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    max_latency_ms: int = MAX_HEALTHY_LATENCY_MS,
) -> DataFrame:
    """Report each symbol's last tick age at ``as_of``, including watchlist symbols with no ticks."""
    as_of_ts = F.lit(as_of)
    last_seen = ticks.groupBy("symbol").agg(
        F.max(F.when(F.col("ts") <= as_of_ts, F.col("ts"))).alias("last_ts")
    )
    listed_symbols = watchlist.select("symbol", F.lit(True).alias("listed"))
    latency = latency_ms(as_of_ts, "last_ts")
    return last_seen.join(listed_symbols, "symbol", "full").select(
        "symbol",
        F.col("listed").isNotNull().alias("listed"),
        "last_ts",
        latency.alias("latency_ms"),
        health_status(latency, max_latency_ms).alias("status"),
    )
