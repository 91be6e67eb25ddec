"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def build_schema(*shared_fields: StructField, **field_types: DataType) -> StructType:
    """Build a schema from ``shared_fields``, followed by one field per keyword argument."""
    return StructType(
        [
            *shared_fields,
            *(StructField(name, data_type) for name, data_type in field_types.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> list[StructField]:
    """Return the named fields of a schema in the given order."""
    return [schema[name] for name in names]


INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 8)
RATIO = DecimalType(8, 4)
AMOUNT = DecimalType(28, 8)
BOOK_SIDE = ArrayType(build_schema(price=DOUBLE, size=DOUBLE))

METRICS = ("best_bid", "best_ask", "spread", "mid_price", "micro_price", "imbalance")
MEASURES = (
    "avg_micro_price",
    "price_volatility",
    "max_spread",
    "max_imbalance",
    "min_imbalance",
    "avg_imbalance",
)
ROLLUP_KEY = ("symbol", "minute_bucket")

SNAPSHOTS_SCHEMA = build_schema(
    seq=LONG,
    ts=TIMESTAMP,
    symbol=STRING,
    bids=BOOK_SIDE,
    asks=BOOK_SIDE,
    received_at=TIMESTAMP,
)

MESSAGES_SCHEMA = build_schema(
    message_id=LONG, symbol=STRING, received_at=TIMESTAMP, payload=STRING
)

# Keep bids and asks as variants until validation so that numeric strings aren't coerced to numbers.
PAYLOAD_SCHEMA = build_schema(timestamp=STRING, bids=VariantType(), asks=VariantType())

TICKS_SCHEMA = build_schema(
    tick_id=LONG,
    ts=TIMESTAMP,
    symbol=STRING,
    best_bid=PRICE,
    best_ask=PRICE,
    spread=PRICE,
    mid_price=PRICE,
    micro_price=PRICE,
    imbalance=RATIO,
    bids=STRING,
    asks=STRING,
)

ROLLUPS_SCHEMA = build_schema(
    rollup_id=LONG,
    minute_bucket=TIMESTAMP,
    symbol=STRING,
    avg_micro_price=PRICE,
    price_volatility=PRICE,
    max_spread=PRICE,
    max_imbalance=RATIO,
    min_imbalance=RATIO,
    avg_imbalance=RATIO,
)

SUBSCRIPTIONS_SCHEMA = build_schema(
    subscriber_id=LONG, symbol=STRING, opened_at=TIMESTAMP, closed_at=TIMESTAMP
)

SOCKET_EVENTS_SCHEMA = build_schema(
    report_id=LONG,
    subscriber_id=LONG,
    symbol=STRING,
    kind=STRING,
    observed_at=TIMESTAMP,
    tick_time=STRING,
)

REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=STRING,
    symbol=STRING,
    limit_text=STRING,
)

WATCHLIST_SCHEMA = build_schema(symbol=STRING, menu_order=INT)
