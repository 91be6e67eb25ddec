"""Order book and feed health metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.functions import ColumnOrName, as_column
from depthline.functions.times import MINUTE, floor_time, shift_time
from depthline.schemas import PRICE

MAX_HEALTHY_LATENCY_MS = 5000
BASIS_POINTS = 10_000


def spread(bid: Column, ask: Column) -> Column:
    """Return the bid-ask spread: zero for a locked book, negative for a crossed book."""
    return ask - bid


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the midpoint of the best bid and ask."""
    return (ask + bid) / 2


def micro_price(bid: Column, bid_size: Column, ask: Column, ask_size: Column) -> Column:
    """Average the bid and ask, weighted by the opposite size. Use the mid if total size is 0."""
    size = bid_size + ask_size
    return F.when(size > 0, (bid_size * ask + ask_size * bid) / size).otherwise(
        mid_price(bid, ask)
    )


def imbalance(bid_volume: Column, ask_volume: Column) -> Column:
    """Return the volume imbalance, from -1 (all asks) to +1 (all bids), or 0 with no volume."""
    volume = bid_volume + ask_volume
    return F.when(volume > 0, (bid_volume - ask_volume) / volume).otherwise(0.0)


def pressure_side(imbalance_col: ColumnOrName = "imbalance") -> Column:
    """Return ``buy`` for a non-negative imbalance and ``sell`` for a negative one."""
    imbalance_col = as_column(imbalance_col)
    return F.when(imbalance_col >= 0, "buy").when(imbalance_col < 0, "sell")


def imbalance_band(imbalance_col: ColumnOrName = "imbalance") -> Column:
    """Bucket an imbalance into one of ten equal-width bands, numbered -5 to 4."""
    return clamp(F.floor(as_column(imbalance_col) * 5).cast("int"), -5, 4)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def price_units(price: ColumnOrName) -> Column:
    """Convert a stored decimal price to its unscaled integer value for exact arithmetic."""
    return (as_column(price) * 10**PRICE.scale).cast("long")


def basis_points(amount: ColumnOrName, price: ColumnOrName) -> Column:
    """Return an amount in basis points of a price, or null if the price is not positive."""
    amount = as_column(amount)
    price = as_column(price)
    return F.when(
        price > 0, BASIS_POINTS * amount.cast("double") / price.cast("double")
    )


def latency_ms(observed_at: ColumnOrName, ts: ColumnOrName) -> Column:
    """Return the absolute difference between two timestamps in whole milliseconds."""
    return F.abs(F.unix_millis(observed_at) - F.unix_millis(ts))


def health_status(
    latency: ColumnOrName, max_ms: int = MAX_HEALTHY_LATENCY_MS
) -> Column:
    """Return ``OK`` if latency is non-null and at most ``max_ms``, otherwise ``ERR``."""
    return F.when(as_column(latency) <= max_ms, "OK").otherwise("ERR")


def is_late(
    ts: ColumnOrName = "ts", received_at: ColumnOrName = "received_at"
) -> Column:
    """Check whether a book missed the live rollup window (the current and previous minute)."""
    return as_column(ts) < shift_time(floor_time(received_at, MINUTE), -MINUTE)
