"""Forecast each symbol's next volatility value from trailing means over several windows.

This is the heterogeneous autoregressive (HAR) model of Corsi, "A Simple Approximate Long-Memory
Model of Realized Volatility" (2009), with one set of weights shared by all symbols.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.metrics import basis_points
from depthline.models.linear import LinearModel
from depthline.plans.timeline import minute_order_window
from depthline.schemas import ROLLUP_KEY

# Number of preceding rollups in each trailing mean feature, used alongside the lagged volatility.
WINDOW_SIZES = {"short_mean_bps": 5, "medium_mean_bps": 20, "long_mean_bps": 60}

# The features are highly collinear, so a small sample would overfit. The weights are shrunk
# towards a trailing mean prior whose strength is equivalent to this many rows.
PRIOR_ROWS = 5

_PRIOR = LinearModel(0.0, {"medium_mean_bps": 1.0})


def volatility_features(rollups: DataFrame) -> DataFrame:
    """Compute each rollup's volatility in basis points, with features from earlier rollups only."""
    preceding_window = minute_order_window().rowsBetween(Window.unboundedPreceding, -1)

    def trailing_mean(window_size: int) -> Column:
        lagged_sum = F.zeroifnull(
            F.lag("_sum", window_size).over(minute_order_window())
        )
        return F.try_divide(
            F.col("_sum") - lagged_sum, F.least("_count", F.lit(window_size))
        )

    return (
        rollups.filter(F.col("avg_micro_price") > 0)
        .withColumn("actual_bps", basis_points("price_volatility", "avg_micro_price"))
        .withColumn("_sum", F.sum("actual_bps").over(preceding_window))
        .withColumn("_count", F.count("*").over(preceding_window))
        .select(
            *ROLLUP_KEY,
            "actual_bps",
            F.lag("actual_bps").over(minute_order_window()).alias("previous_bps"),
            *(trailing_mean(size).alias(name) for name, size in WINDOW_SIZES.items()),
        )
        .filter(F.col("previous_bps").isNotNull())
    )


def fit_volatility(
    features: DataFrame, cutoff: datetime, prior_rows: float = PRIOR_ROWS
) -> LinearModel:
    """Fit a ridge regression on rows before ``cutoff``, or return the prior if there are none."""
    feature_names = ["previous_bps", *WINDOW_SIZES]
    regressors = [F.lit(1.0), *map(F.col, feature_names)]
    residual = F.col("actual_bps") - _PRIOR.score()
    products = [
        F.array(*(F.sum(a * b) for b in [*regressors, residual])) for a in regressors
    ]
    sums = (
        features.filter(F.col("minute_bucket") < F.lit(cutoff)).agg(*products).first()
    )
    if not (row_count := sums[0][0]):
        return _PRIOR
    gram, moments = np.hsplit(np.array(sums), [len(regressors)])
    penalty = np.diag(
        np.where(gram.diagonal() > 0, gram.diagonal(), 1) * prior_rows / row_count
    )
    intercept, *deltas = np.linalg.solve(gram + penalty, moments).ravel().tolist()
    weights = {
        name: _PRIOR.weights.get(name, 0.0) + delta
        for name, delta in zip(feature_names, deltas)
    }
    return LinearModel(intercept, weights)


def forecast_volatility(
    features: DataFrame, model: LinearModel, cutoff: datetime
) -> DataFrame:
    """Return the forecast, actual and previous volatility for minutes at or after ``cutoff``."""
    forecast = F.greatest(model.score(), F.lit(0.0))
    return features.filter(F.col("minute_bucket") >= F.lit(cutoff)).select(
        *ROLLUP_KEY, "actual_bps", "previous_bps", forecast.alias("forecast_bps")
    )
