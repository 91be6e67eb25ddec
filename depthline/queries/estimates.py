"""Queries based on sketches and fitted models. These have no SQL equivalents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from depthline.jobs.archive import archive_imbalance_summaries
from depthline.jobs.exports import export
from depthline.models import (
    anomalies,
    depth_shapes,
    fair_price,
    hidden_states,
    next_move,
    regimes,
    volatility,
)
from depthline.operators import sketches
from depthline.queries.defaults import MIDNIGHT, ROLLUP_TRAINING_END
from depthline.session import checkpoint_to_shared_storage, make_scratch_path
from depthline.sources.landed import DataDirectory


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail spread quantiles per symbol and hour."""
    return sketches.approx_spread_quantiles(DataDirectory(spark, data_dir).ticks)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed latency percentiles, per symbol and overall."""
    return sketches.approx_latency_percentiles(DataDirectory(spark, data_dir).reports)


def approx_distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct quoted prices per symbol, by hour and overall."""
    return sketches.approx_distinct_prices(
        DataDirectory(spark, data_dir).ticks_to_parse
    )


def approx_frequent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's most frequent best bid and ask prices."""
    return sketches.find_frequent_quotes(DataDirectory(spark, data_dir).ticks)


def imbalance_summary_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive hourly imbalance summaries and merge them into quantiles per symbol."""
    ticks = DataDirectory(spark, data_dir).ticks
    archive = archive_imbalance_summaries(
        ticks, folder or make_scratch_path(spark, "summaries")
    )
    return sketches.merge_imbalance_summaries(archive.read())


def fair_price_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected next mid-price change per symbol and imbalance bucket."""
    return fair_price.fair_price_adjustment(DataDirectory(spark, data_dir).ticks)


def next_move_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = MIDNIGHT,
    folder: str | None = None,
) -> DataFrame:
    """Fit and save a price direction classifier on ticks before ``cutoff``, then score the rest."""
    ticks = DataDirectory(spark, data_dir).ticks
    model = next_move.fit_next_move(ticks, cutoff)
    model.save(spark, folder or make_scratch_path(spark, "next-move"))
    return next_move.score_next_move(ticks, model, cutoff)


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ROLLUP_TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Fit and save a volatility model on rollups before ``cutoff``, then return its forecasts."""
    features = checkpoint_to_shared_storage(
        volatility.volatility_features(DataDirectory(spark, data_dir).rollups)
    )
    model = volatility.fit_volatility(features, cutoff)
    model.save(spark, folder or make_scratch_path(spark, "volatility"))
    return volatility.forecast_volatility(features, model, cutoff)


def liquidity_regimes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster symbol-minutes into four liquidity regimes and export the centroids."""
    assignments, centroids = regimes.liquidity_regimes(
        DataDirectory(spark, data_dir).rollups
    )
    export(centroids, folder or make_scratch_path(spark, "regimes"))
    return assignments


def depth_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three principal components of the size distribution over the 20 stored levels."""
    return depth_shapes.depth_shape_components(
        DataDirectory(spark, data_dir).ticks_to_parse
    )


def book_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ticks for order walls, liquidity drops and bad quotes against per-symbol baselines."""
    return anomalies.book_anomaly_scores(DataDirectory(spark, data_dir).ticks_to_parse)


def hidden_market_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol-minute as calm or stressed, with per-symbol transition probabilities."""
    return hidden_states.hidden_market_states(DataDirectory(spark, data_dir).rollups)
