"""Principal component analysis of the size distribution across order book levels."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.levels import MAX_STORED_LEVELS, level_count
from depthline.operators.depth import parse_depth

_SHAPE_DIMENSIONS = 2 * MAX_STORED_LEVELS
_COMPONENTS_SCHEMA = (
    "component int, side string, level int, loading double, variance_share double"
)


def shape_moments(ticks: DataFrame) -> DataFrame:
    """Aggregate the count, sums and cross-products of full-depth book shapes in a single pass.

    A shape is a book's 20 level sizes as fractions of their total. The result is the flattened
    moment matrix, with one row for each of its 441 cells.
    """
    sizes = F.col("sizes")
    return (
        parse_depth(ticks)
        .where(
            (level_count("bids") == MAX_STORED_LEVELS)
            & (level_count("asks") == MAX_STORED_LEVELS)
        )
        .select(F.concat("bids.size", "asks.size").alias("sizes"))
        .where((F.array_min(sizes) >= 0) & (F.array_max(sizes) > 0))
        .where(F.array_max(sizes) < float("inf"))
        .mapInArrow(_partial_moments, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )


def depth_shape_components(ticks: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the top principal components of the shapes, one row per component, side and level."""
    # Only the 441 matrix cells are collected to the driver, regardless of input size.
    moments = shape_moments(ticks).toPandas().sort_values("cell")["value"].to_numpy()
    components = _principal_components(
        moments.reshape(_SHAPE_DIMENSIONS + 1, -1), num_components
    )
    return ticks.sparkSession.createDataFrame(components, _COMPONENTS_SCHEMA)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["sizes"].flatten().to_numpy().reshape(-1, _SHAPE_DIMENSIONS)
        # Subtract the uniform share to keep values near 0 and avoid precision loss when centring.
        shapes = sizes / sizes.sum(axis=1, keepdims=True) - 1 / _SHAPE_DIMENSIONS
        augmented = np.column_stack([np.ones(len(shapes)), shapes])
        moments = (augmented.T @ augmented).ravel()
        yield pa.record_batch({"cell": np.arange(moments.size), "value": moments})


def _principal_components(
    moments: np.ndarray, num_components: int
) -> pd.DataFrame | list:
    if not moments.any():
        return []
    mean = moments[0, 1:] / moments[0, 0]
    variances, eigenvectors = np.linalg.eigh(
        moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    )
    variances = variances[::-1].clip(min=0)
    loadings = eigenvectors.T[::-1][:num_components]
    dominant_loadings = loadings[
        np.arange(num_components), np.abs(loadings).argmax(axis=1)
    ]
    index = pd.MultiIndex.from_product(
        [range(1, num_components + 1), ["bid", "ask"], range(1, MAX_STORED_LEVELS + 1)],
        names=["component", "side", "level"],
    )
    return index.to_frame(index=False).assign(
        loading=(loadings * np.sign(dominant_loadings)[:, None]).ravel(),
        variance_share=np.repeat(
            variances[:num_components] / (variances.sum() or 1.0), _SHAPE_DIMENSIONS
        ),
    )
