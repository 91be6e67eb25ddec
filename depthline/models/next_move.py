"""Logistic regression that predicts the next mid-price direction from order book features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.metrics import clamp
from depthline.models.linear import LinearModel
from depthline.operators.outcomes import with_next_mid
from depthline.session import checkpoint_to_shared_storage

GRID_PLACES = 2

# Clamp log odds so that no probability rounds to 0 or 1.
_MAX_LOG_ODDS = 20.0
_BASELINE_MODEL = LinearModel(0.0, {})


def book_features() -> dict[str, Column]:
    """Return the imbalance over the stored depth and at the top of book; positive is bid-heavy."""
    micro_price_offset = (F.col("micro_price") - F.col("mid_price")).cast("double")
    return {
        "depth_lean": clamp(F.col("imbalance").cast("double"), -1.0, 1.0),
        "top_lean": clamp(
            2 * micro_price_offset / F.col("spread").cast("double"), -1.0, 1.0
        ),
    }


def fit_next_move(
    ticks: DataFrame, cutoff: datetime, decimals: int = GRID_PLACES
) -> LinearModel:
    """Fit the model on ticks whose outcome was known before ``cutoff``.

    Features lie in [-1, 1] and are rounded to ``decimals`` places, so ticks can be counted per
    grid cell in a single pass. The solver iterates over these weighted cells, whose number is
    bounded regardless of input size. Scoring uses unrounded features. With no training data, the
    model always predicts 0.5.
    """
    features = {
        name: F.round(value, decimals) for name, value in book_features().items()
    }
    grid_counts = checkpoint_to_shared_storage(
        _label_next_move(ticks.filter(F.col("ts") < F.lit(cutoff)))
        .withColumns(features)
        .groupBy(*features, F.col("went_up").cast("double").alias("label"))
        .agg(F.count("*").alias("ticks"))
    )
    if grid_counts.isEmpty():
        return _BASELINE_MODEL
    estimator = LogisticRegression(
        family="binomial", weightCol="ticks", regParam=1e-4, tol=1e-5
    )
    return LinearModel.fit(estimator, grid_counts, list(features))


def score_next_move(
    ticks: DataFrame, model: LinearModel, cutoff: datetime
) -> DataFrame:
    """Return the up-move probability and actual outcome for ticks at or after ``cutoff``."""
    log_odds = clamp(model.score(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    return (
        _label_next_move(ticks.filter(F.col("ts") >= F.lit(cutoff)))
        .withColumns(book_features())
        .withColumn("up_probability", 1 / (1 + F.exp(-log_odds)))
        .select("tick_id", "symbol", "ts", "went_up", "up_probability")
    )


def _label_next_move(ticks: DataFrame) -> DataFrame:
    return with_next_mid(ticks).withColumn(
        "went_up", F.col("next_mid") > F.col("mid_price")
    )
