"""Helpers for building input rows and converting them to DataFrames or Parquet files."""

import uuid
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from depthline.sources.landed import INPUT_TABLES

MIDNIGHT = datetime(2024, 3, 5, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after midnight."""
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def exact(number: float | str | Decimal) -> Decimal:
    """Convert a number to a Decimal via its string form, avoiding floating-point error."""
    return Decimal(str(number))


def side(pairs: list | None) -> list | None:
    """Convert ``(price, size)`` pairs to order book levels, preserving nulls."""
    return pairs and [pair and {"price": pair[0], "size": pair[1]} for pair in pairs]


def make_snapshot(
    seq, seconds=0, symbol="A", bids=((100, 1),), asks=((101, 1),), received=None
) -> dict:
    """Build an order book snapshot. ``received`` defaults to the event time."""
    return {
        "seq": seq,
        "ts": at(seconds),
        "symbol": symbol,
        "bids": side(bids),
        "asks": side(asks),
        "received_at": at(seconds if received is None else received),
    }


def tick(
    tick_id, seconds=0, symbol="A", mid=100, spread=1, imbalance=0, **overrides
) -> dict:
    """Build a tick row with its bid and ask centered on ``mid``."""
    mid, spread = exact(mid), exact(spread)
    bid, ask = mid - spread / 2, mid + spread / 2
    return {
        "tick_id": tick_id,
        "ts": at(seconds),
        "symbol": symbol,
        "best_bid": bid,
        "best_ask": ask,
        "spread": spread,
        "mid_price": mid,
        "micro_price": exact(overrides.pop("micro", mid)),
        "imbalance": exact(imbalance),
        "bids": f"[[{bid:f}, 1]]",
        "asks": f"[[{ask:f}, 1]]",
    } | overrides


def rollup(
    minute, symbol="A", price=100, volatility=1, spread=1, imbalance=0, rollup_id=0
) -> dict:
    """Build a rollup row for the bucket starting ``minute`` minutes after midnight."""
    return {
        "rollup_id": rollup_id,
        "minute_bucket": at(60 * minute),
        "symbol": symbol,
        "avg_micro_price": exact(price),
        "price_volatility": exact(volatility),
        "max_spread": exact(spread),
        "max_imbalance": exact(imbalance) + exact("0.1"),
        "min_imbalance": exact(imbalance) - exact("0.1"),
        "avg_imbalance": exact(imbalance),
    }


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def _make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
