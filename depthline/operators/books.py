"""Full-depth order book analytics. Redelivered snapshots are deduplicated.

Operators that reduce a snapshot to a few metrics compute them before deduplicating, to avoid
shuffling the level arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.json_text import encode_side
from depthline.functions.levels import (
    MAX_STORED_LEVELS,
    SIDES,
    all_finite,
    all_tradable,
    depth_volume,
    explode_sides,
    first_levels,
    ranked_sides,
)
from depthline.functions.metrics import BASIS_POINTS, imbalance, mid_price
from depthline.functions.times import minute_bucket
from depthline.operators.ticks import fill_missing_timestamps

IMBALANCE_DEPTHS = (1, 3, 5, 10)
LIQUIDITY_BANDS_BPS = (2, 10, 50)
SWEEP_BUDGETS = (1000, 25000)


def filter_tradable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots that have a symbol and only tradable levels on both sides."""
    is_tradable = (
        F.col("symbol").isNotNull() & all_tradable("bids") & all_tradable("asks")
    )
    return fill_missing_timestamps(snapshots.filter(is_tradable))


def sort_sides(books: DataFrame) -> DataFrame:
    """Keep each side's finite levels and sort them best price first, for unsorted feeds."""
    return books.withColumns(
        {
            side: F.transform(
                ranked_levels, lambda entry: entry.dropFields("feed_position")
            )
            for side, ranked_levels in ranked_sides().items()
        }
    )


def sort_levels(snapshots: DataFrame) -> DataFrame:
    """Return one row per finite level, with its price rank (best first) and feed position."""
    return (
        snapshots.dropDuplicates(["seq"])
        .withColumns(ranked_sides())
        .select("seq", explode_sides(levels=SIDES))
        .select("seq", "side", F.posexplode("levels").alias("index", "entry"))
        .select(
            "seq",
            "side",
            (F.col("index") + 1).alias("level"),
            "entry.feed_position",
            "entry.price",
            "entry.size",
        )
    )


def encode_levels(
    snapshots: DataFrame, max_levels: int = MAX_STORED_LEVELS
) -> DataFrame:
    """Serialize each side's first ``max_levels`` levels to JSON, or null if any is non-finite."""
    truncated_sides = {
        side: F.when(all_finite(side, max_levels), first_levels(side, max_levels))
        for side in SIDES
    }
    return (
        snapshots.withColumns(truncated_sides)
        .dropDuplicates(["seq"])
        .select(
            "seq",
            "symbol",
            encode_side("bids").alias("bids_json"),
            encode_side("asks").alias("asks_json"),
            F.array_size("bids").alias("bid_levels"),
            F.array_size("asks").alias("ask_levels"),
        )
    )


def imbalance_by_depth(
    snapshots: DataFrame, depths: Sequence[int] = IMBALANCE_DEPTHS
) -> DataFrame:
    """Compute each snapshot's imbalance at the given depths and over the full book."""

    def imbalance_at_depth(depth: int | None) -> Column:
        ratio = imbalance(depth_volume("bids", depth), depth_volume("asks", depth))
        return ratio.alias(f"imbalance_{depth or 'all'}")

    imbalance_cols = map(imbalance_at_depth, [*depths, None])
    return (
        filter_tradable_snapshots(snapshots)
        .select("seq", "symbol", "ts", *imbalance_cols)
        .distinct()
    )


def liquidity_bands(
    snapshots: DataFrame, bands: Sequence[int] = LIQUIDITY_BANDS_BPS
) -> DataFrame:
    """Compute the mean quoted notional per minute within each basis-point band of the mid-price."""
    mid = F.col("mid")
    price = F.col("entry.price")
    index = F.col("index")
    side_filters = {
        "bid": index < F.col("bid_levels"),
        "ask": index >= F.col("bid_levels"),
    }

    def sum_band_notional(side: str, band: int) -> Column:
        in_band = side_filters[side] & (F.abs(price - mid) * BASIS_POINTS <= band * mid)
        notional = F.sum(F.when(in_band, price * F.col("entry.size")).otherwise(0.0))
        # The sum includes duplicate snapshots. Each has one row at index 0, so divide by that count.
        return (notional / F.count_if(index == 0)).alias(f"{side}_{band}")

    def aggregate_band(band: int) -> Column:
        return F.struct(
            F.lit(band).alias("band_bps"),
            F.count("*").alias("snapshot_count"),
            F.avg(f"bid_{band}").alias("bid_value"),
            F.avg(f"ask_{band}").alias("ask_value"),
        )

    return (
        filter_tradable_snapshots(snapshots)
        .withColumns(
            {
                "minute_bucket": minute_bucket(),
                "mid": mid_price(F.array_max("bids.price"), F.array_min("asks.price")),
                "bid_levels": F.array_size("bids"),
            }
        )
        .select("*", F.posexplode(F.concat(*SIDES)).alias("index", "entry"))
        .groupBy("seq", "symbol", "minute_bucket")
        .agg(
            *(sum_band_notional(side, band) for band in bands for side in side_filters)
        )
        .groupBy("symbol", "minute_bucket")
        .agg(F.array(*map(aggregate_band, bands)).alias("bands"))
        .select("symbol", "minute_bucket", F.inline("bands"))
    )


def sweep_cost(
    snapshots: DataFrame, budgets: Sequence[int] = SWEEP_BUDGETS
) -> DataFrame:
    """Compute the average fill price of a market buy and sell per budget, best levels first."""

    def build_fill(notional: Column, quantity: Column) -> Column:
        return F.struct(notional.alias("filled_value"), quantity.alias("quantity"))

    def simulate_sweep(direction: str, side: str, budget: int) -> Column:
        def consume_level(acc: Column, entry: Column) -> Column:
            remaining_budget = budget - acc["filled_value"]
            updated_fill = build_fill(
                F.least(
                    acc["filled_value"] + entry["price"] * entry["size"], F.lit(budget)
                ),
                acc["quantity"]
                + F.least(entry["size"], remaining_budget / entry["price"]),
            )
            return F.when(remaining_budget > 0, updated_fill).otherwise(acc)

        return F.struct(
            F.lit(direction).alias("direction"),
            F.lit(budget).alias("budget"),
            F.aggregate(side, build_fill(F.lit(0.0), F.lit(0.0)), consume_level).alias(
                "fill"
            ),
        )

    side_by_direction = {"buy": "asks", "sell": "bids"}
    sweeps = [
        simulate_sweep(*pair, budget)
        for pair in side_by_direction.items()
        for budget in budgets
    ]
    return (
        filter_tradable_snapshots(snapshots)
        .withColumns(ranked_sides())
        .select("seq", "symbol", F.array(*sweeps).alias("sweeps"))
        .dropDuplicates(["seq"])
        .select("seq", "symbol", F.inline("sweeps"))
        .select("seq", "direction", "budget", "symbol", "fill.*")
        .withColumn("avg_price", F.try_divide("filled_value", "quantity"))
    )
