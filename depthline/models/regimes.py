"""Market regimes: k-means over the volatility, spread and imbalance of all symbol-minutes."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.aggregates import has_multiple_values
from depthline.functions.metrics import basis_points
from depthline.schemas import ROLLUP_KEY

FEATURES = ("volatility", "spread", "imbalance")
MAX_ITERATIONS = 100


def minute_features(rollups: DataFrame) -> DataFrame:
    """Return each rollup's imbalance and its log-scaled volatility and spread relative to price.

    Volatility and spread are 0 when the raw value or the price is not positive.
    """

    def to_log_bps(column: str) -> Column:
        return F.log1p(F.greatest(basis_points(column, "avg_micro_price"), F.lit(0.0)))

    return rollups.select(
        *ROLLUP_KEY,
        to_log_bps("price_volatility").alias("volatility"),
        to_log_bps("max_spread").alias("spread"),
        F.col("avg_imbalance").cast("double").alias("imbalance"),
    )


def liquidity_regimes(
    rollups: DataFrame,
    num_regimes: int = 4,
    seed: int = 7,
    max_rounds: int = MAX_ITERATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Return each symbol-minute's ``regime``, numbered by ascending volatility, and the centroids.

    The centroids include a flag for whether the fit ``converged`` before reaching ``max_rounds``.
    """
    points = _standardize_features(
        minute_features(rollups.filter(F.col("avg_micro_price") > 0))
    )
    fitted_centroids, converged = _fit_centres(points, num_regimes, seed, max_rounds)
    clustered_df = points.withColumn("cluster", _nearest(fitted_centroids))
    centroids = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("minute_count"),
        *(F.avg(name).alias(name) for name in FEATURES),
    )
    # Safe to collect: there is only one row per regime.
    sorted_centroids = sorted(centroids.collect(), key=lambda row: row["volatility"])
    cluster_order = F.lit([row["cluster"] for row in sorted_centroids]).cast(
        "array<int>"
    )
    regime = (
        (F.array_position(cluster_order, F.col("cluster")) - 1)
        .cast("int")
        .alias("regime")
    )
    converged_col = F.lit(converged).alias("converged")
    collected_centroids = rollups.sparkSession.createDataFrame(
        sorted_centroids, centroids.schema
    )
    return (
        clustered_df.select(*ROLLUP_KEY, regime),
        collected_centroids.select(regime, "minute_count", *FEATURES, converged_col),
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Scale features to zero mean and unit variance; a constant feature becomes 0."""
    moments = features.agg(
        *(
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )


def _fit_centres(
    points: DataFrame, num_clusters: int, seed: int, max_rounds: int
) -> tuple[Sequence[Sequence[float]], bool]:
    if points.isEmpty():
        return [[0.0] * len(FEATURES)], True
    vectors = points.select(array_to_vector(F.array(*FEATURES)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=max_rounds, tol=0.01).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return centroids, model.summary.numIter < max_rounds


def _nearest(centroids: Sequence[Sequence[float]]) -> Column:
    def build_distance_struct(cluster_id: int, centroid: Sequence[float]) -> Column:
        distance = sum(
            (F.col(name) - value) ** 2 for name, value in zip(FEATURES, centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(cluster_id).alias("number"))

    return F.array_min(
        F.array(*(build_distance_struct(*entry) for entry in enumerate(centroids)))
    )["number"]
