"""Format ticks and rollups as dashboard cards, report rows and JSON payloads."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.display import dollar_text, format_decimal, imbalance_text
from depthline.functions.json_text import is_pair_array, is_json
from depthline.functions.levels import SIDES
from depthline.functions.metrics import health_status, latency_ms, pressure_side
from depthline.functions.times import iso_text, format_time_of_day
from depthline.operators.history import (
    extremes,
    recent_rollups,
    compute_rollup_extremes,
)
from depthline.operators.latest import get_latest_tick_per_symbol
from depthline.schemas import MEASURES, METRICS


def live_dashboard(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Build the live dashboard cards from each symbol's latest tick."""
    latency = latency_ms(F.lit(as_of), "ts")
    return get_latest_tick_per_symbol(ticks).select(
        "symbol",
        "tick_id",
        "ts",
        dollar_text("mid_price").alias("mid_text"),
        dollar_text("micro_price").alias("micro_text"),
        dollar_text("spread", 4).alias("spread_text"),
        imbalance_text().alias("imbalance_text"),
        pressure_side().alias("pressure"),
        latency.alias("latency_ms"),
        health_status(latency).alias("status"),
    )


def history_dashboard(rollups: DataFrame) -> DataFrame:
    """Build each symbol's history dashboard cards, with numeric and formatted values."""
    return format_report(compute_rollup_extremes(rollups), "extremes")


def build_rollup_breakdown(rollups: DataFrame) -> DataFrame:
    """Format each symbol's recent rollups as a per-minute breakdown, newest first."""
    return format_report(recent_rollups(rollups, newest_first=True), "rollups")


def format_report(
    df: DataFrame, kind: Literal["ticks", "rollups", "extremes"]
) -> DataFrame:
    """Format ticks for the live tape, rollups for the breakdown, or extremes as dashboard cards."""
    match kind:
        case "ticks":
            return df.select(
                "tick_id",
                "symbol",
                format_time_of_day("ts", digits=3).alias("time_text"),
                dollar_text("best_bid").alias("bid_text"),
                dollar_text("best_ask").alias("ask_text"),
                dollar_text("spread", 4).alias("spread_text"),
                imbalance_text().alias("imbalance_text"),
                pressure_side().alias("pressure"),
            )
        case "rollups":
            return df.select(
                *(
                    name
                    for name in ("symbol", "position", "minute_bucket")
                    if name in df.columns
                ),
                format_time_of_day("minute_bucket").alias("time_text"),
                dollar_text("avg_micro_price").alias("price_text"),
                *_format_card_columns(
                    "price_volatility", "max_spread", "max_imbalance", "min_imbalance"
                ),
            )
        case "extremes":
            return df.select("*", *_format_card_columns(*extremes()))
    raise ValueError(f"unknown kind of report: {kind!r}")


def tick_payload() -> Column:
    """Build a tick's JSON payload: its timestamp, numeric metrics and book sides as stored."""

    def side_json(side: str) -> Column:
        return F.when(is_pair_array(side) | is_json(side), F.col(side)).otherwise(
            "null"
        )

    fields = {
        "timestamp": F.concat(F.lit('"'), iso_text("ts"), F.lit('"')),
        **{name: F.col(name).cast("double").cast("string") for name in METRICS},
        **{side: side_json(side) for side in SIDES},
    }
    pairs = [F.concat(F.lit(f'"{name}":'), value) for name, value in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def rollup_payload() -> Column:
    """Build a rollup's JSON payload: its minute bucket and numeric measures."""
    measures = (F.col(name).cast("double").alias(name) for name in MEASURES)
    return F.to_json(
        F.struct(iso_text("minute_bucket").alias("minute_bucket"), *measures)
    )


def build_tick_payloads(ticks: DataFrame) -> DataFrame:
    """Build a JSON payload, keyed by symbol, for every tick with a non-null timestamp."""
    return ticks.filter(F.col("ts").isNotNull()).select(
        "tick_id",
        "symbol",
        iso_text("ts").alias("ts_text"),
        tick_payload().alias("payload"),
    )


def _format_card_columns(
    volatility: str, spread: str, buy: str, sell: str
) -> list[Column]:
    columns = {"volatility": volatility, "spread": spread, "buy": buy, "sell": sell}
    return [
        format_decimal(column, 4).alias(f"{card}_text")
        for card, column in columns.items()
    ]
