"""Tests for fitted models, using holdout data, synthetic ground truth or NumPy references."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from depthline.models import families
from depthline.models.anomalies import book_anomaly_scores
from depthline.models.hidden_states import hidden_market_states
from depthline.models.linear import LinearModel
from depthline.models.next_move import fit_next_move, score_next_move
from depthline.models.regimes import liquidity_regimes
from depthline.models.volatility import (
    fit_volatility,
    forecast_volatility,
    volatility_features,
)
from depthline.queries import estimates, market, sql_parts
from depthline.queries.defaults import MIDNIGHT, ROLLUP_TRAINING_END
from depthline.sources.landed import DataDirectory
from tests.building import at, make_input_df, rollup, tick, write_tables
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)
from tests.modelling import get_tick_histories


def to_pandas(result) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(result))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(probability, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def build_labelled_ticks(data_dir: str) -> pd.DataFrame:
    ticks = collect_rows(run_sql(f"FROM {sql_parts.UNCROSSED_TICKS}", data_dir))
    rows = []
    for history in get_tick_histories(ticks).values():
        for i, row in enumerate(history):
            mid = row["mid_price"]
            if next_change := next(
                (x for x in history[i:] if x["mid_price"] != mid), None
            ):
                rows.append(
                    row
                    | {
                        "up": next_change["mid_price"] > mid,
                        "known_at": next_change["ts"],
                    }
                )
    return pd.DataFrame(rows)


def test_classifier_beats_base_rate_on_holdout_ticks(spark, recorded_dir, tmp_path):
    scored = estimates.next_move_classifier(spark, recorded_dir, folder=str(tmp_path))
    labelled = build_labelled_ticks(recorded_dir)
    holdout = labelled[labelled["ts"] >= MIDNIGHT].merge(
        to_pandas(scored), on="tick_id", how="outer"
    )
    labels = holdout["up"]
    probability = holdout["up_probability"]

    assert (labels == holdout["went_up"]).all()
    assert probability.between(0, 1, inclusive="neither").all()
    assert roc_auc(probability, labels) > roc_auc(holdout["imbalance"], labels) - 0.02
    base_rate = labelled[labelled["known_at"] < MIDNIGHT]["up"].mean()
    assert log_loss(probability, labels) < log_loss(base_rate, labels)

    saved_model = LinearModel.load(spark, str(tmp_path))
    ticks = DataDirectory(spark, recorded_dir).ticks
    assert_same_rows(score_next_move(ticks, saved_model, MIDNIGHT), scored)


def test_labels_after_cutoff_do_not_leak_into_training(spark):
    rows = [
        tick(1, -2, mid=100),
        tick(2, -1, mid=100),
        tick(3, 0, mid=101),
        tick(4, 1, mid=99),
    ]
    ticks = make_input_df(spark, "stored_ticks", rows)
    scored = score_next_move(ticks, fit_next_move(ticks, MIDNIGHT), MIDNIGHT)
    assert collect_sorted_values(scored, "tick_id", "went_up", "up_probability") == [
        (3, False, 0.5)
    ]


def test_classifier_trained_only_on_up_moves_predicts_probability_below_one(
    spark, tmp_path
):
    rising_ticks = [tick(i, i - 5, mid=100 + i) for i in range(8)]
    scored = estimates.next_move_classifier(
        spark, write_tables(tmp_path, stored_ticks=rising_ticks)
    )
    assert [
        0.5 < probability < 1
        for probability in collect_sorted_values(scored, "up_probability")
    ] == [True, True]


def test_volatility_forecast_beats_naive_baseline(spark, recorded_dir):
    forecasts = estimates.volatility_forecast(spark, recorded_dir)
    sql = f"""
        SELECT symbol, minute_bucket,
            10000 * price_volatility::DOUBLE / avg_micro_price AS actual_bps,
            lag(actual_bps) OVER {sql_parts.MINUTE_ORDER_WINDOW} AS previous_bps
        FROM stored_rollups WHERE avg_micro_price > 0
        QUALIFY previous_bps IS NOT NULL AND minute_bucket >= '{ROLLUP_TRAINING_END}'"""
    assert_same_rows(forecasts.drop("forecast_bps"), run_sql(sql, recorded_dir))
    forecasts_pdf = to_pandas(forecasts)
    errors = forecasts_pdf[["forecast_bps", "previous_bps"]].sub(
        forecasts_pdf["actual_bps"], axis=0
    )
    rmse = np.sqrt((errors**2).mean())
    assert (forecasts_pdf["forecast_bps"] >= 0).all()
    assert rmse["forecast_bps"] <= 0.9 * rmse["previous_bps"]


def test_volatility_model_fits_small_training_set_and_falls_back_when_empty(spark):
    alternating_rollups = [
        rollup(minute - 40, volatility=1 + 4 * (minute % 2)) for minute in range(40)
    ]
    features = volatility_features(
        make_input_df(spark, "stored_rollups", alternating_rollups)
    )
    assert fit_volatility(features, MIDNIGHT).weights["previous_bps"] < -0.5
    assert fit_volatility(features, at(-9000)).weights == {"medium_mean_bps": 1.0}


def test_volatility_forecast_has_no_lookahead_bias(spark, odd_dir):
    def fit_and_forecast(rollups):
        features = volatility_features(rollups)
        model = fit_volatility(features, ROLLUP_TRAINING_END)
        forecasts = forecast_volatility(features, model, ROLLUP_TRAINING_END)
        return forecasts.where(F.col("minute_bucket") <= F.lit(MIDNIGHT)).drop(
            "actual_bps"
        )

    rollups = DataDirectory(spark, odd_dir).rollups
    at_or_after_cutoff = F.col("minute_bucket") >= F.lit(MIDNIGHT)
    perturbed = F.when(at_or_after_cutoff, 50).otherwise(F.col("price_volatility"))
    assert_same_rows(
        fit_and_forecast(rollups.withColumn("price_volatility", perturbed)),
        fit_and_forecast(rollups),
    )


def test_regime_clusters_are_compact_and_ordered_by_volatility(
    spark, data_dir, tmp_path
):
    sql = """
        SELECT symbol, minute_bucket,
            ln(1 + 10000 * greatest(price_volatility, 0)::DOUBLE / avg_micro_price) AS volatility,
            ln(1 + 10000 * greatest(max_spread, 0)::DOUBLE / avg_micro_price) AS spread,
            avg_imbalance::DOUBLE AS imbalance
        FROM stored_rollups WHERE avg_micro_price > 0"""
    assignments = to_pandas(
        estimates.liquidity_regimes(spark, data_dir, str(tmp_path / "centres"))
    )
    labelled = to_pandas(run_sql(sql, data_dir)).merge(assignments, how="outer")
    features = labelled[["volatility", "spread", "imbalance"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(labelled["regime"], dropna=False).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids["volatility"].is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == labelled["regime"]).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labelled["regime"]].sum()
        <= 0.6 * features.size
    )
    saved_centroids = to_pandas(
        spark.read.parquet(str(tmp_path / "centres"))
    ).sort_values("regime")
    np.testing.assert_allclose(saved_centroids[centroids.columns], centroids, atol=1e-9)


def test_depth_components_match_numpy_svd(spark, data_dir):
    sql = f"""
        SELECT [l.size FOR l IN (bids || asks)] AS sizes FROM {sql_parts.DEPTH_TICKS}
        WHERE len(bids) = 10 AND len(asks) = 10 AND list_min(sizes) >= 0 AND list_sum(sizes) > 0"""
    sizes = np.array(run_sql(sql, data_dir)["sizes"].to_pylist())
    normalized_sizes = sizes / sizes.sum(axis=1, keepdims=True)
    _, singular_values, vectors = np.linalg.svd(
        normalized_sizes - normalized_sizes.mean(axis=0), full_matrices=False
    )
    expected = [
        {
            "component": component_index + 1,
            "side": "bid" if feature_index < 10 else "ask",
            "level": feature_index % 10 + 1,
            "loading": vector[feature_index] * np.sign(max(vector, key=abs)),
            "variance_share": singular_values[component_index] ** 2
            / (singular_values**2).sum(),
        }
        for component_index, vector in enumerate(vectors[:3])
        for feature_index in range(20)
    ]
    assert_same_rows(estimates.depth_shape_components(spark, data_dir), expected)


def test_correlation_clusters_are_transitive_across_tiles_and_days(
    spark, tmp_path, monkeypatch
):
    # Each symbol shares four of five factors with the next, so only adjacent symbols are linked.
    factors = np.random.default_rng(8).normal(0, 1e-3, (30, 400))
    rollups = [
        rollup(minute - 200, f"S{i * 7 % 25:02}", round(price, 8))
        for i in range(25)
        if i not in (10, 11, 12)
        for minute, price in enumerate(100 * np.exp(factors[i : i + 5].sum(0).cumsum()))
    ]
    data_dir = write_tables(tmp_path, stored_rollups=rollups)
    monkeypatch.setattr(families, "BLOCK_SYMBOLS", 4)
    actual = collect_rows(market.correlation_clusters(spark, data_dir))
    assert_same_rows(actual, run_sql(market.CORRELATION_CLUSTERS_SQL, data_dir))
    assert set(collect_sorted_values(actual, "cluster_size")) == {10, 12}


def test_tile_replication_is_independent_of_history_length(spark):
    def get_replication_factors(days: int) -> set[int]:
        minutes = [1440 * day + minute for day in range(days) for minute in range(12)]
        rollups = [rollup(minute, symbol) for minute in minutes for symbol in "ABC"]
        rollups += [rollup(minute, "BRIEF") for minute in range(10)]
        tiled, _ = families.tiled_returns(
            make_input_df(spark, "stored_rollups", rollups)
        )
        assert tiled.where("symbol = 'BRIEF'").isEmpty()
        return set(
            collect_sorted_values(tiled.groupBy("symbol", "day").count(), "count")
        )

    assert get_replication_factors(2) == get_replication_factors(20)


def test_injected_anomalies_are_detected_against_per_symbol_baselines(spark):
    rng = random.Random(9)

    def make_book(
        tick_id: int, symbol: str, scale: float, spread=None, wall_size=0.0, **overrides
    ) -> dict:
        row = tick(tick_id, tick_id, symbol, spread=spread or rng.choice([0.02, 0.04]))
        for side in ("bid", "ask"):
            sizes = [scale * rng.uniform(1, 3) for _ in range(9)] + [wall_size]
            row[f"{side}s"] = str(
                [[float(row[f"best_{side}"]), size] for size in sizes]
            )
        return row | overrides

    normal_ticks = [
        make_book(i, *(("SMALL", 1), ("LARGE", 5000))[i % 2]) for i in range(600)
    ]
    anomalous_ticks = [
        make_book(1001, "SMALL", 1, wall_size=5000),
        make_book(1002, "LARGE", 1),
        make_book(1003, "SMALL", 1, spread=3),
        make_book(1004, "LARGE", 5000, spread=-0.02),
        make_book(1005, "SMALL", 1, bids=None),
        make_book(1006, "SMALL", 1, best_ask=101),
    ]
    scores = book_anomaly_scores(
        make_input_df(spark, "stored_ticks", normal_ticks + anomalous_ticks)
    )
    assert scores.count() == 606
    assert collect_sorted_values(
        scores.dropna(subset="anomaly"), "tick_id", "anomaly"
    ) == [
        (1001, "wall"),
        (1002, "drain"),
        (1003, "quote"),
        (1004, "quote"),
        (1005, "drain"),
        (1006, "quote"),
    ]


def generate_regime_switching_market(
    minutes: int, noise: float
) -> tuple[list[dict], dict]:
    rng, is_stressed, true_states, rollups = random.Random(10), False, {}, []
    for minute in range(minutes):
        is_stressed ^= rng.random() < (0.08 if is_stressed else 0.02)
        true_states[at(60 * minute)] = "stressed" if is_stressed else "calm"
        volatility, spread = (
            round(rng.lognormvariate(is_stressed - 2, noise), 6) for _ in range(2)
        )
        rollups.append(
            rollup(minute, volatility=volatility * (minute % 9 > 0), spread=spread)
        )
    return rollups, true_states


def test_hidden_states_and_transition_probabilities_are_recovered(spark):
    rollups, true_states = generate_regime_switching_market(3000, noise=0.6)
    labels = to_pandas(
        hidden_market_states(make_input_df(spark, "stored_rollups", rollups))
    )

    assert labels["converged"].all()
    assert (labels["state"] == labels["minute_bucket"].map(true_states)).mean() > 0.95
    assert list(labels["calm_to_stressed"].unique()) == [pytest.approx(0.02, abs=0.008)]
    assert list(labels["stressed_to_calm"].unique()) == [pytest.approx(0.08, abs=0.03)]


def test_hidden_states_are_independent_of_chunk_span(spark):
    rollups, _ = generate_regime_switching_market(400, noise=0.3)
    rollups_df = make_input_df(
        spark, "stored_rollups", rollups + [rollup(0, "B"), rollup(500, "B")]
    )
    chunked = hidden_market_states(rollups_df, chunk_span=timedelta(minutes=37))
    assert_same_rows(chunked, hidden_market_states(rollups_df))


def test_models_report_non_convergence_at_iteration_limit(spark):
    rollups_df = make_input_df(
        spark, "stored_rollups", generate_regime_switching_market(400, noise=0.6)[0]
    )
    assert set(
        collect_sorted_values(
            hidden_market_states(rollups_df, max_rounds=2), "converged"
        )
    ) == {False}
    assert set(
        collect_sorted_values(
            liquidity_regimes(rollups_df, max_rounds=1)[1], "converged"
        )
    ) == {False}


def test_flat_and_single_minute_symbols_are_labelled_calm(spark, odd_dir, odd_tables):
    labels = to_pandas(estimates.hidden_market_states(spark, odd_dir))
    assert len(labels) == len(odd_tables["stored_rollups"])
    assert labels["stress_probability"].between(0, 1).all()
    assert set(labels[labels["symbol"].isin(["FLAT", "ONCE"])]["state"]) == {"calm"}
