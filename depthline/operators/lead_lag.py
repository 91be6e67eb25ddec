"""Lead-lag correlation of per-second price changes between each symbol and a leader symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.metrics import price_units
from depthline.functions.times import SECOND, floor_time
from depthline.operators.filters import filter_priced_ticks
from depthline.operators.latest import DEFAULT_SYMBOL
from depthline.operators.market import MIN_OBSERVATIONS
from depthline.plans.running import as_of, total
from depthline.plans.timeline import TICK_ORDER, Timeline, with_previous
from depthline.session import checkpoint_to_shared_storage

_SECOND_ORDER = Timeline("symbol", "ts")

# A variance below this fraction of the sum of squares is rounding error on a constant series.
_RELATIVE_TOLERANCE = 1e-14


def compute_price_lead_lag(
    ticks: DataFrame,
    leader: str = DEFAULT_SYMBOL,
    max_lag: int = 5,
    min_pairs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Cross-correlate the leader's per-second price changes with each other symbol's, per lag.

    A second without ticks counts as a change of 0. Such seconds affect the pair count but not the
    sums, so they are counted from the two symbols' time ranges and never materialized as rows.
    """
    changes = checkpoint_to_shared_storage(_compute_per_second_changes(ticks))
    leader_changes = changes.filter(F.col("symbol") == leader)
    sums = _compute_follower_sums(
        changes.filter(F.col("symbol") != leader), leader_changes, max_lag
    )
    sums = checkpoint_to_shared_storage(sums.filter(F.col("pair_count") >= min_pairs))
    pair_count = F.col("pair_count")

    def scaled_stddev(prefix: str) -> Column:
        scaled_squares = pair_count * F.col(f"{prefix}_squares")
        variance = scaled_squares - F.col(f"{prefix}_sum") ** 2
        return F.when(variance > _RELATIVE_TOLERANCE * scaled_squares, F.sqrt(variance))

    scaled_covariance = pair_count * F.col("products") - F.col("leader_sum") * F.col(
        "own_sum"
    )
    return _with_leader_sums(sums, leader_changes, leader).select(
        "symbol",
        "lag_seconds",
        pair_count,
        (scaled_covariance / scaled_stddev("leader") / scaled_stddev("own")).alias(
            "correlation"
        ),
    )


def _compute_per_second_changes(ticks: DataFrame) -> DataFrame:
    """Compute the closing price ``change`` per symbol and second with ticks; null for the first."""
    close_prices = (
        filter_priced_ticks(ticks)
        .groupBy(floor_time("ts", SECOND).alias("ts"), "symbol")
        .agg(price_units(TICK_ORDER.last("mid_price")["mid_price"]).alias("units"))
    )
    return with_previous(
        _SECOND_ORDER.sliced_by_minute(close_prices), _SECOND_ORDER, "units"
    ).select(
        "symbol",
        "ts",
        F.unix_seconds("ts").alias("second"),
        (F.col("units") - F.col("previous.units")).alias("change"),
    )


def _compute_follower_sums(
    follower_changes: DataFrame, leader_changes: DataFrame, max_lag: int
) -> DataFrame:
    """Compute sums per symbol and lag over the overlap ``(after, until]``, in leader seconds."""
    leader_start, leader_end = map(
        F.lit, leader_changes.agg(F.min("second"), F.max("second")).first()
    )
    lag = F.col("lag_seconds")
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    lagged_leader_changes = (
        leader_changes.withColumn("lag_seconds", lags)
        .groupBy((F.col("second") + lag).alias("second"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(lag, "change"))).alias("led_by")
        )
    )
    leader_second = F.col("second") - lag
    paired_change = F.when(
        (leader_start < leader_second) & (leader_second <= leader_end),
        F.col("change").cast("double"),
    )
    return (
        follower_changes.join(lagged_leader_changes, "second", "left")
        .withColumn("lag_seconds", lags)
        .groupBy("symbol", lag)
        .agg(
            F.when(
                leader_start.isNotNull(), F.greatest(F.min(leader_second), leader_start)
            ).alias("after"),
            F.least(F.max(leader_second), leader_end).alias("until"),
            F.sum(paired_change).alias("own_sum"),
            F.sum(paired_change * paired_change).alias("own_squares"),
            F.zeroifnull(F.sum(paired_change * F.try_element_at("led_by", lag))).alias(
                "products"
            ),
        )
        .withColumn("pair_count", F.col("until") - F.col("after"))
    )


def _with_leader_sums(
    sums: DataFrame, leader_changes: DataFrame, leader: str
) -> DataFrame:
    """Add the leader's sums over ``(after, until]``, as differences of exact running totals."""
    change = F.col("change").cast("decimal(18,0)")
    boundaries = sums.select(
        F.explode(F.array("after", "until")).alias("end")
    ).distinct()
    boundary_totals = as_of(
        boundaries.withColumns(
            {"symbol": F.lit(leader), "ts": F.timestamp_seconds("end")}
        ),
        leader_changes,
        _SECOND_ORDER,
        sum=total(change),
        squares=total(change * change),
    ).select("end", F.struct("sum", "squares"))
    for boundary_col in ("after", "until"):
        sums = sums.join(
            boundary_totals.toDF(boundary_col, f"at_{boundary_col}"), boundary_col
        )
    return sums.withColumns(
        {
            f"leader_{name}": (F.col("at_until")[name] - F.col("at_after")[name]).cast(
                "double"
            )
            for name in ("sum", "squares")
        }
    )
