"""Expected next mid-price move per imbalance band.

Based on Stoikov, "The Micro-Price: A High-Frequency Estimator of Future Prices" (2018). While the
mid-price is unchanged, the band follows a Markov chain, with the next move as the absorbing state.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.metrics import imbalance_band
from depthline.operators.filters import filter_uncrossed_ticks
from depthline.plans.shaping import get_shuffle_partitions
from depthline.plans.timeline import TICK_ORDER, with_previous

_EPSILON = 1e-13


def band_transitions(ticks: DataFrame) -> DataFrame:
    """Aggregate the transitions from each band into at most 110 rows per symbol.

    ``rests_in`` is the next band if the mid-price was unchanged, and null if it moved.
    """
    banded_df = filter_uncrossed_ticks(ticks).select(
        "symbol", *TICK_ORDER.order, "mid_price", imbalance_band().alias("band")
    )
    mid_change = F.col("mid_price") - F.col("previous.mid_price")
    return (
        with_previous(banded_df, TICK_ORDER, "mid_price", "band")
        .where(F.col("previous").isNotNull())
        .groupBy(
            "symbol",
            F.col("previous.band").alias("from_band"),
            F.when(mid_change == 0, F.col("band")).alias("rests_in"),
        )
        .agg(F.count("*").alias("steps"), F.sum(mid_change).alias("moved"))
    )


def fair_price_adjustment(ticks: DataFrame) -> DataFrame:
    """Return the transition count and expected next mid-price move per symbol and band."""
    cleaned_adjustment = F.when(F.abs("adjustment") < _EPSILON, 0.0).otherwise(
        F.col("adjustment")
    )
    return (
        band_transitions(ticks)
        .repartition(get_shuffle_partitions(ticks.sparkSession), "symbol")
        .groupBy("symbol")
        .applyInPandas(
            _solve_symbol, "symbol string, band int, step_count long, adjustment double"
        )
        .withColumn("adjustment", cleaned_adjustment)
    )


def _solve_symbol(transitions: pd.DataFrame) -> pd.DataFrame:
    """Solve ``steps * x[band] = moved + sum(count * x[next band])`` in exact rational arithmetic.

    ``count`` is the number of transitions to the next band with no mid-price change.
    """
    step_counts = transitions.groupby("from_band")["steps"].sum()
    band_to_index = {band: index for index, band in enumerate(step_counts.index)}
    system = np.full((len(band_to_index), len(band_to_index) + 1), Fraction(0))
    for row in transitions.itertuples():
        equation = system[band_to_index[row.from_band]]
        equation[band_to_index[row.from_band]] += row.steps
        equation[-1] += Fraction(row.moved)
        if row.rests_in in band_to_index:
            equation[band_to_index[row.rests_in]] -= row.steps

    # Gauss-Jordan elimination. Bands that only transition to each other leave an all-zero row and
    # resolve to 0.
    for index in range(len(band_to_index)):
        if pivot := system[index, index]:
            pivot_row = system[index] / pivot
            system -= np.outer(system[:, index], pivot_row)
            system[index] = pivot_row

    return pd.DataFrame(
        {
            "symbol": transitions["symbol"].iloc[0],
            "band": step_counts.index,
            "step_count": step_counts.to_numpy(),
            "adjustment": system[:, -1].astype(float),
        }
    )
