"""Order book anomaly scoring against per-symbol baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.json_text import decode_side
from depthline.functions.levels import SIDES, depth_volume
from depthline.functions.metrics import basis_points, clamp
from depthline.plans.lookups import join_lookup
from depthline.plans.shaping import with_columns_no_inline
from depthline.schemas import PRICE
from depthline.session import checkpoint_to_shared_storage

ANOMALY_TYPES = ("wall", "drain", "quote")
ALERT_SCORE = 4.0
MAX_SCORE = 20.0

# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645
# Lower bound on each symbol's estimated deviation, on the log scale of the features.
_MIN_DEVIATION = 0.25


def book_anomaly_scores(
    ticks: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Score every tick for order walls, liquidity drains and bad quotes.

    Each score is a robust z-score relative to the symbol's median, clamped to [0, 20].
    ``anomaly_score`` is the highest of the three, and ``anomaly`` holds its type if it reaches
    ``alert_score``.
    """

    def compute_score(anomaly_type: str) -> Column:
        baseline = F.col(f"usual_{anomaly_type}")
        z_score = (F.col(anomaly_type) - baseline["median"]) / baseline["deviation"]
        default_score = 0.0 if anomaly_type == "wall" else MAX_SCORE
        return clamp(F.coalesce(z_score, F.lit(default_score)), 0.0, MAX_SCORE).alias(
            f"{anomaly_type}_score"
        )

    def build_score_struct(anomaly_type: str) -> Column:
        return F.struct(
            F.col(f"{anomaly_type}_score").alias("score"),
            F.lit(anomaly_type).alias("kind"),
        )

    # The features are read twice, and checkpointing is much cheaper than parsing them again.
    features = checkpoint_to_shared_storage(book_features(ticks))
    top_anomaly = F.greatest(*map(build_score_struct, ANOMALY_TYPES))
    return (
        join_lookup(
            features, compute_baseline_stats(features), "symbol", spread_by="tick_id"
        )
        .select("tick_id", "symbol", "ts", *map(compute_score, ANOMALY_TYPES))
        .withColumn("anomaly_score", top_anomaly["score"])
        .withColumn(
            "anomaly", F.when(top_anomaly["score"] >= alert_score, top_anomaly["kind"])
        )
    )


def book_features(ticks: DataFrame) -> DataFrame:
    """Compute three log-scale features per tick, where higher values are more anomalous.

    ``wall`` is the largest level size, ``drain`` the inverse of the thinner side's volume, and
    ``quote`` the relative spread. ``drain`` is null if a side cannot be parsed or has no volume.
    ``quote`` is null if the book is locked, crossed or unpriced, or if its best prices do not
    match its top levels.
    """

    def has_price_mismatch(side: str, best_price_col: str) -> Column:
        return (
            F.zeroifnull(F.abs(F.get(side, 0)["price"] - F.col(best_price_col)))
            > 10**-PRICE.scale
        )

    max_level_size = F.greatest(*(F.array_max(f"{side}.size") for side in SIDES))
    min_side_volume = F.least(
        *(F.zeroifnull(depth_volume(side, None)) for side in SIDES)
    )
    is_inconsistent = has_price_mismatch("bids", "best_bid") | has_price_mismatch(
        "asks", "best_ask"
    )
    spread = F.when(
        (F.col("best_bid") > 0) & ~is_inconsistent, basis_points("spread", "mid_price")
    )
    return with_columns_no_inline(
        ticks, **{side: decode_side(side) for side in SIDES}
    ).select(
        "tick_id",
        "symbol",
        "ts",
        F.log(max_level_size).alias("wall"),
        (-F.log(min_side_volume)).alias("drain"),
        F.log(spread).alias("quote"),
    )


def compute_baseline_stats(features: DataFrame) -> DataFrame:
    """Compute the median and an outlier-robust upper deviation per symbol and feature."""

    def build_baseline(anomaly_type: str) -> Column:
        quantiles = F.percentile_approx(anomaly_type, [0.5, 0.95], 1000)
        deviation = F.greatest(
            (quantiles[1] - quantiles[0]) / _P95_Z_SCORE, F.lit(_MIN_DEVIATION)
        )
        return F.struct(quantiles[0].alias("median"), deviation.alias("deviation"))

    return features.groupBy("symbol").agg(
        *(build_baseline(name).alias(f"usual_{name}") for name in ANOMALY_TYPES)
    )
