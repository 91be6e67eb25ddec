"""Filter by symbol, state and age. The current time is a parameter, so results are reproducible."""

from collections.abc import Collection
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.times import MINUTE, floor_datetime
from depthline.plans.timeline import TICK_ORDER

TICK_RETENTION = timedelta(hours=1)
ROLLUP_RETENTION = timedelta(hours=24)
MAX_LISTED_SYMBOLS = 200
STRONG_IMBALANCE = Decimal("0.5")

Symbols = str | Collection[str] | DataFrame | None


def collect_symbols_if_small(symbols: Symbols) -> Symbols:
    """Collect a small DataFrame of symbols to a list, so predicate pushdown can skip row groups."""
    if not isinstance(symbols, DataFrame):
        return symbols
    distinct_symbols = symbols.select("symbol").distinct()
    collected_symbols = [
        row["symbol"] for row in distinct_symbols.take(MAX_LISTED_SYMBOLS + 1)
    ]
    return (
        collected_symbols
        if len(collected_symbols) <= MAX_LISTED_SYMBOLS
        else distinct_symbols
    )


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter by one symbol, or a collection or DataFrame of symbols. ``None`` keeps all rows.

    Symbols are matched exactly, including case and whitespace.
    """
    match collect_symbols_if_small(symbols):
        case None:
            return df
        case str(symbol):
            return df.filter(F.col("symbol") == symbol)
        case DataFrame() as symbols_df:
            return df.join(symbols_df, "symbol", "left_semi").select(df.columns)
        case symbol_values:
            return df.filter(F.col("symbol").isin(list(symbol_values)))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a timestamp and a positive mid-price, as needed to compute returns."""
    return TICK_ORDER.timed(ticks).filter(F.col("mid_price") > 0)


def filter_uncrossed_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a timestamp and a positive spread."""
    return TICK_ORDER.timed(ticks).filter(F.col("spread") > 0)


def strong_ticks(ticks: DataFrame, threshold: Decimal = STRONG_IMBALANCE) -> DataFrame:
    """Return ticks with a timestamp and an absolute imbalance of at least ``threshold``."""
    return TICK_ORDER.timed(ticks).filter(F.abs("imbalance") >= F.lit(threshold))


def lookback_start(as_of: datetime, lookback: timedelta) -> datetime:
    """Return the lookback window's start, measured from ``as_of`` truncated to the minute."""
    return floor_datetime(as_of, MINUTE) - lookback


def filter_lookback(
    ticks: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return ticks at or after :func:`lookback_start`, including those later than ``as_of``."""
    return ticks.filter(F.col("ts") >= F.lit(lookback_start(as_of, lookback)))


def purge_ticks(
    ticks: DataFrame, as_of: datetime, retention: timedelta = TICK_RETENTION
) -> DataFrame:
    """Drop ticks older than ``retention``. Ticks with a null timestamp are kept."""
    return _drop_expired(ticks, "ts", as_of - retention)


def purge_rollups(
    rollups: DataFrame, as_of: datetime, retention: timedelta = ROLLUP_RETENTION
) -> DataFrame:
    """Drop rollups whose minute started more than ``retention`` before ``as_of``."""
    return _drop_expired(rollups, "minute_bucket", as_of - retention)


def _drop_expired(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    return df.filter(F.col(time_col).isNull() | (F.col(time_col) >= F.lit(cutoff)))
