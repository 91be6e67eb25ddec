"""Data quality checks for late arrivals, cross-feed consistency and misspelt symbols."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.metrics import basis_points
from depthline.functions.times import HOUR, floor_time, minute_number, shift_time
from depthline.operators.filters import filter_priced_ticks
from depthline.operators.quality import MAX_TICK_GAP
from depthline.plans.running import as_of, max_fold
from depthline.plans.timeline import Timeline

LOOKBACKS_MINUTES = (0, 1, 5, 15, 60)


def lateness_profile(
    snapshots: DataFrame, lookbacks: Sequence[int] = LOOKBACKS_MINUTES
) -> DataFrame:
    """Count the late-arriving snapshots that a refresh would miss, per symbol and lookback."""
    delay_minutes = minute_number("received_at") - minute_number("ts")

    def count_missed(lookback: int) -> Column:
        return F.struct(
            F.lit(lookback).alias("lookback_minutes"),
            F.count("*").alias("snapshot_count"),
            F.count_if(F.col("behind") > lookback).alias("missed_count"),
        )

    return (
        snapshots.select("seq", "symbol", delay_minutes.alias("behind"))
        .distinct()
        .groupBy("symbol")
        .agg(F.array(*map(count_missed, lookbacks)).alias("lookbacks"))
        .select("symbol", F.inline("lookbacks"))
        .withColumn("missed_share", F.col("missed_count") / F.col("snapshot_count"))
    )


def feed_agreement(
    ticks: DataFrame, reference_ticks: DataFrame, max_age: timedelta = MAX_TICK_GAP
) -> DataFrame:
    """Compute mid-price deviation from a reference feed in basis points, per symbol and hour.

    Both inputs must include ``source_id``. An as-of join matches each tick to the latest
    reference tick. Matches older than ``max_age`` are excluded from the comparison.
    """
    timeline = Timeline("symbol", "ts", ("source_id",))
    matched = as_of(
        filter_priced_ticks(ticks).select("symbol", "ts", "mid_price"),
        filter_priced_ticks(reference_ticks),
        timeline,
        other=max_fold(F.struct(*timeline.order, "mid_price")),
    )
    is_fresh = F.col("ts") <= shift_time("other.ts", max_age)
    price_diff = F.col("mid_price") - F.col("other.mid_price")
    gap_bps = F.when(is_fresh, basis_points(price_diff, "other.mid_price"))
    return matched.groupBy("symbol", floor_time("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("tick_count"),
        F.count(gap_bps).alias("compared_count"),
        F.avg(gap_bps).alias("bias_bps"),
        F.avg(F.abs(gap_bps)).alias("mean_gap_bps"),
        F.max(F.abs(gap_bps)).alias("max_gap_bps"),
    )


def find_misspelt_symbols(
    ticks: DataFrame, other_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find symbols that differ only in case, whitespace or punctuation from one with more ticks.

    Symbols are matched exactly everywhere else, so a variant silently splits a history or leaves
    a subscriber without data. Variants are counted in ``ticks`` and in each of ``other_tables``.
    """
    normalized_symbol = F.upper(F.regexp_replace("symbol", r"[^\p{L}\p{N}]", "")).alias(
        "bare"
    )

    def count_by_symbol(table_name: str, df: DataFrame) -> DataFrame:
        return df.groupBy("symbol").agg(
            F.lit(table_name).alias("found_in"),
            F.count("*").alias("row_count"),
            normalized_symbol,
        )

    symbol_counts = [
        count_by_symbol(name, df)
        for name, df in {"ticks": ticks, **other_tables}.items()
    ]
    most_frequent = F.min(F.struct(-F.col("row_count"), "symbol"))["symbol"]
    canonical_symbols = (
        symbol_counts[0].groupBy("bare").agg(most_frequent.alias("usual_symbol"))
    )
    return (
        reduce(DataFrame.unionByName, symbol_counts)
        .join(canonical_symbols, "bare")
        .filter(F.col("symbol") != F.col("usual_symbol"))
        .select("symbol", "usual_symbol", "found_in", "row_count")
    )
