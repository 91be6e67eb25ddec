"""Per-symbol two-state (calm/stressed) hidden Markov models, fitted with Baum-Welch.

Each symbol's history is split into time chunks. In each EM iteration, a chunk is reduced to a 2x2
transfer matrix and sufficient statistics for each pair of entry and exit states. Combining these
is equivalent to one iteration over the full history, so chunking does not affect the result. A
symbol with a single chunk runs all its iterations in one task.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.times import DAY, to_micros, micros_between
from depthline.models.regimes import minute_features
from depthline.plans.lookups import join_lookup
from depthline.plans.shaping import get_shuffle_partitions
from depthline.schemas import ROLLUP_KEY
from depthline.session import checkpoint_to_shared_storage

CHUNK_SPAN = 60 * DAY
MAX_ITERATIONS = 100

_OBSERVED_FEATURES = ("volatility", "spread")
_FIT_SCHEMA = "chunk long, model array<double>, ends array<double>, done boolean"
_LABEL_SCHEMA = (
    "stress_probability array<double>, calm_to_stressed double, stressed_to_calm double,"
    " converged boolean"
)

# Transition pseudocounts, which keep states persistent when the history is short.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [1.0, 19.0]])
_MIN_VARIANCE = 1e-3
_MIN_LOG_LIKELIHOOD = -200.0
_FLAT_VARIANCE = 1e-10
_TOLERANCE = 2e-4


class _Model(NamedTuple):
    """Parameters and training progress of a two-state Gaussian HMM with tied variance."""

    means: np.ndarray = np.zeros((2, len(_OBSERVED_FEATURES)))
    variance: np.ndarray = np.ones(len(_OBSERVED_FEATURES))
    transitions: np.ndarray = _PRIOR_TRANSITIONS / _PRIOR_TRANSITIONS.sum(axis=1)
    rounds: int = 0
    converged: bool = False

    def packed(self) -> list[float]:
        return np.concatenate([np.ravel(field) for field in self]).tolist()

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "_Model":
        means, variance, transitions, (rounds, converged) = np.split(packed, [4, 6, 10])
        return cls(
            means.reshape(2, 2),
            variance,
            transitions.reshape(2, 2),
            int(rounds),
            bool(converged),
        )


def hidden_market_states(
    rollups: DataFrame,
    chunk_span: timedelta = CHUNK_SPAN,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Label each rollup ``calm`` or ``stressed`` using an HMM fitted to its symbol's full history.

    Each row includes the stress probability given both earlier and later minutes, the transition
    probabilities between consecutive active minutes, and whether the fit ``converged`` within
    ``max_rounds``.
    """

    @F.pandas_udf(_LABEL_SCHEMA)
    def label_chunks(
        values: pd.Series, models: pd.Series, ends: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(map(_label_chunk, values, map(_Model.unpack, models), ends))

    chunks = checkpoint_to_shared_storage(_build_chunks(rollups, chunk_span))
    single_chunks = chunks.where("alone").select("chunk", "values")
    fits = single_chunks.mapInPandas(
        partial(_fit_single_chunks, max_rounds), _FIT_SCHEMA
    ).union(_fit_distributed(chunks.where(~F.col("alone")), max_rounds))
    state = F.when(F.col("stress_probability") > 0.5, "stressed").otherwise("calm")
    fit_cols = ("calm_to_stressed", "stressed_to_calm", "converged")
    return (
        join_lookup(chunks, fits, "chunk", "place")
        .select(
            "symbol",
            "minute_bucket",
            label_chunks("values", "model", "ends").alias("labels"),
        )
        .select("symbol", "minute_bucket", "labels.*")
        .select(
            "symbol",
            F.inline(F.arrays_zip("minute_bucket", "stress_probability")),
            *fit_cols,
        )
        .select(*ROLLUP_KEY, state.alias("state"), "stress_probability", *fit_cols)
    )


def _build_chunks(rollups: DataFrame, span: timedelta) -> DataFrame:
    """Build one row per chunk, with its index (``place``) and time-ordered minutes and values."""
    features = minute_features(rollups)
    time_ranges = features.groupBy("symbol").agg(
        F.min("minute_bucket").alias("first"), F.max("minute_bucket").alias("last")
    )
    observation = F.struct(
        "minute_bucket", F.array(*_OBSERVED_FEATURES).alias("values")
    )
    return (
        join_lookup(features, time_ranges, "symbol", "minute_bucket")
        .withColumn(
            "place", F.floor(micros_between("first", "minute_bucket") / to_micros(span))
        )
        .withColumn("alone", micros_between("first", "last") < to_micros(span))
        .repartition(get_shuffle_partitions(rollups.sparkSession), "symbol", "place")
        .groupBy("symbol", "place", "alone")
        .agg(F.sort_array(F.collect_list(observation)).alias("minutes"))
        .withColumn("chunk", F.monotonically_increasing_id())
        .select(
            "*", "minutes.minute_bucket", F.flatten("minutes.values").alias("values")
        )
        .drop("minutes")
    )


def _fit_single_chunks(
    max_rounds: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk_id, values in batch.itertuples(index=False):
            model, done = _Model(), False
            while not done:
                model, (ends,), done = _run_em_step(
                    model, _compute_sufficient_stats(values, model)[None], max_rounds
                )
            yield pd.DataFrame([(chunk_id, model.packed(), ends, done)])


def _fit_distributed(chunks: DataFrame, max_rounds: int) -> DataFrame:
    """Run EM over chunks in parallel, grouping only their sufficient statistics by symbol."""

    @F.pandas_udf("array<double>")
    def compute_chunk_stats(values: pd.Series, models: pd.Series) -> pd.Series:
        return pd.Series(
            map(_compute_sufficient_stats, values, map(_Model.unpack, models))
        )

    def update_symbol_model(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        model, chunk_stats = _Model.unpack(pdf["model"].iloc[0]), np.stack(
            pdf["summary"]
        )
        model, ends, done = _run_em_step(model, chunk_stats, max_rounds)
        return pd.DataFrame(
            (chunk_id, model.packed(), probs, done)
            for chunk_id, probs in zip(pdf["chunk"], ends)
        )

    initial_cols = (
        F.lit(_Model().packed()),
        F.lit(None).cast("array<double>"),
        F.lit(False),
    )
    fits = chunks.select("chunk", *initial_cols).toDF("chunk", "model", "ends", "done")
    while not (pending_fits := fits.where(~F.col("done"))).isEmpty():
        updated_fits = (
            join_lookup(chunks, pending_fits, "chunk", "place")
            .where(F.col("model").isNotNull())
            .withColumn("summary", compute_chunk_stats("values", "model"))
            .select("symbol", "place", "chunk", "model", "summary")
            .groupBy("symbol")
            .applyInPandas(update_symbol_model, _FIT_SCHEMA)
        )
        num_partitions = get_shuffle_partitions(chunks.sparkSession)
        fits = checkpoint_to_shared_storage(
            fits.where("done").union(updated_fits).coalesce(num_partitions)
        )
    return fits


def _compute_sufficient_stats(values: np.ndarray, model: _Model) -> np.ndarray:
    """Compute a chunk's weight, expected transitions and moments per entry/exit state pair."""
    transfer, pair_probs = _forward_backward(_step_likelihoods(values, model))
    values = values.reshape(-1, len(_OBSERVED_FEATURES))
    powers = np.hstack([values != 0, values, values**2])
    moments = pair_probs.sum(axis=2).reshape(len(values), -1).T @ powers
    stats = transfer, pair_probs.sum(axis=0), moments
    return np.hstack([stat.reshape(4, -1) for stat in stats]).ravel()


def _run_em_step(
    model: _Model, chunk_stats: np.ndarray, max_rounds: int
) -> tuple[_Model, np.ndarray, bool]:
    """Return the updated model, each chunk's entry/exit state probabilities, and a stop flag.

    The final iteration keeps the input parameters so that they match the returned probabilities.
    """
    chunk_stats = chunk_stats.reshape(len(chunk_stats), 4, -1)
    transfer, pair_probs = _forward_backward(chunk_stats[:, :, 0].reshape(-1, 2, 2))
    ends = np.einsum("w,cwij->cij", transfer, pair_probs).reshape(-1, 4)
    updated = _update_parameters(
        model, np.einsum("cw,cwk->k", ends, chunk_stats[:, :, 1:])
    )
    done = updated.converged or updated.rounds >= max_rounds
    return model._replace(converged=updated.converged) if done else updated, ends, done


def _update_parameters(model: _Model, stats: np.ndarray) -> _Model:
    transition_counts = stats[:4].reshape(2, 2) + _PRIOR_TRANSITIONS
    count, sums, sum_squares = stats[4:].reshape(2, 3, -1).transpose(1, 0, 2)
    means = sums / np.maximum(count, 1e-9)
    variance = (sum_squares - sums * means).sum(axis=0).clip(0) / np.maximum(
        count.sum(axis=0), 1
    )
    if not model.rounds:
        # The states start identical. Break the symmetry, unless all features are constant.
        offsets = np.outer([-0.7, 0.7], np.sqrt(variance) * (variance > _FLAT_VARIANCE))
        return _Model(
            means[0] + offsets, variance / 2, rounds=1, converged=not offsets.any()
        )
    transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    change = max(
        np.abs(new - old).max()
        for new, old in zip((means, variance, transitions), model)
    )
    return _Model(
        means, variance, transitions, model.rounds + 1, bool(change < _TOLERANCE)
    )


def _label_chunk(values: np.ndarray, model: _Model, ends: np.ndarray) -> tuple:
    _, pair_probs = _forward_backward(_step_likelihoods(values, model))
    calm, stressed = np.argsort(model.means.sum(axis=1), kind="stable")
    stress_probs = (pair_probs.sum(axis=2)[:, :, stressed] @ ends).clip(0, 1)
    stress_probs *= (model.means[calm] != model.means[stressed]).any()
    return (
        stress_probs,
        *model.transitions[[calm, stressed], [stressed, calm]],
        model.converged,
    )


def _step_likelihoods(values: np.ndarray, model: _Model) -> np.ndarray:
    """Return the transition matrix weighted by each minute's relative emission likelihoods."""
    values = values.reshape(-1, 1, len(_OBSERVED_FEATURES))
    # Zero volatility means a single-tick minute, and zero spread means a locked or crossed book.
    # Neither is informative about stress, so both are treated as missing.
    errors = (
        (values != 0) * (values - model.means) ** 2 / (model.variance + _MIN_VARIANCE)
    )
    log_density = -0.5 * errors.sum(axis=2)
    log_ratio = np.maximum(
        log_density - log_density.max(axis=1, keepdims=True), _MIN_LOG_LIKELIHOOD
    )
    return model.transitions * np.exp(log_ratio)[:, None, :]


def _forward_backward(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over a sequence of step matrices.

    Returns the weights of the four entry/exit state pairs and, conditional on each pair, the joint
    probabilities of the states before and after each step.
    """
    prefix_products = _running_products(steps)
    suffix_products = _running_products(steps[::-1].transpose(0, 2, 1))[::-1]
    forward = np.concatenate([[np.eye(2)], prefix_products[:-1]])
    backward = np.concatenate([suffix_products[1:], [np.eye(2)]])
    joint = (
        forward[:, :, None, :, None]
        * steps[:, None, None]
        * backward[:, None, :, None, :]
    )
    joint = joint.reshape(-1, 4, 2, 2)
    return prefix_products[-1].ravel() / prefix_products[-1].sum(), joint / joint.sum(
        axis=(2, 3), keepdims=True
    )


def _running_products(matrices: np.ndarray) -> np.ndarray:
    """Compute matrix prefix products, each up to a scale factor, by recursive doubling."""
    products, stride = matrices.copy(), 1
    while stride < len(products):
        combined = products[:-stride] @ products[stride:]
        products[stride:] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products
