"""Tests that tick-level recurrences match sequential Python reference implementations."""

import math
import random
from collections import defaultdict
from functools import reduce

import numpy as np
import pytest

from depthline.models.fair_price import fair_price_adjustment
from depthline.operators.price_events import Routes, price_move_events
from depthline.operators.signals import smoothed_tick_signals
from depthline.sources.landed import DataDirectory
from tests.building import make_input_df, tick
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.modelling import get_tick_histories


def looped_smoothing(ticks: list[dict], weight: float = 0.1) -> list[dict]:
    rows = []
    for history in get_tick_histories(ticks).values():
        price = bid_share = 0.0
        for i, row in enumerate(history):
            alpha = weight if i else 1.0
            price = (1 - alpha) * price + alpha * float(row["micro_price"])
            bid_share = (1 - alpha) * bid_share + alpha * float(
                (1 + row["imbalance"]) / 2
            )
            key_fields = {name: row[name] for name in ("tick_id", "symbol", "ts")}
            rows.append(
                key_fields | {"smooth_price": price, "smooth_bid_share": bid_share}
            )
    return rows


def looped_events(ticks: list[dict]) -> list[dict]:
    rows = []
    for symbol, history in get_tick_histories(
        [row for row in ticks if row["mid_price"] > 0]
    ).items():
        anchor_price, event_number = None, 0
        for row in history:
            mid = row["mid_price"]
            if anchor_price is None or abs(mid - anchor_price) * 1000 >= anchor_price:
                rows.append(
                    {"symbol": symbol, "event_number": event_number}
                    | {name: row[name] for name in ("tick_id", "ts", "mid_price")}
                    | {
                        "direction": anchor_price
                        and ("up" if mid > anchor_price else "down")
                    }
                )
                anchor_price, event_number = mid, event_number + 1
    return rows


def iterated_adjustments(ticks: list[dict]) -> list[dict]:
    rows = []
    for symbol, history in get_tick_histories(
        [row for row in ticks if row["spread"] > 0]
    ).items():
        bands = [max(-5, min(4, math.floor(5 * row["imbalance"]))) for row in history]
        transitions = defaultdict(list)
        for band, next_band, row, next_row in zip(
            bands, bands[1:], history, history[1:]
        ):
            transitions[band].append(
                (float(next_row["mid_price"] - row["mid_price"]), next_band)
            )
        adjustments, converged = dict.fromkeys(transitions, 0.0), False
        while not converged:
            previous = adjustments
            adjustments = {
                band: math.fsum(
                    move or previous.get(to_band, 0.0) for move, to_band in outgoing
                )
                / len(outgoing)
                for band, outgoing in transitions.items()
            }
            converged = all(
                abs(adjustments[band] - previous[band]) < 1e-14 for band in transitions
            )
        rows += [
            {
                "symbol": symbol,
                "band": band,
                "step_count": len(transitions[band]),
                "adjustment": value,
            }
            for band, value in adjustments.items()
        ]
    return rows


@pytest.mark.parametrize(
    "operator, loop",
    [
        (smoothed_tick_signals, looped_smoothing),
        (price_move_events, looped_events),
        (fair_price_adjustment, iterated_adjustments),
    ],
    ids=["smoothing", "events", "adjustments"],
)
def test_operator_matches_reference_implementation(spark, data_dir, operator, loop):
    ticks = DataDirectory(spark, data_dir).ticks
    assert_same_rows(operator(ticks), loop(collect_rows(ticks)))


def test_smoothing_preserves_double_precision_across_blocks(spark):
    # With this weight, a block has 100 ticks and the spike decays by 300 orders of magnitude.
    prices = [1.0] * 95 + [9e9] + [0.0] * 150 + [5.0] * 200
    ticks = [tick(i, i * 3.0, micro=price) for i, price in enumerate(prices)]
    actual = smoothed_tick_signals(
        make_input_df(spark, "stored_ticks", ticks), weight=0.99
    )
    expected = [row["smooth_price"] for row in looped_smoothing(ticks, weight=0.99)]
    smoothed = [
        price for _, price in collect_sorted_values(actual, "tick_id", "smooth_price")
    ]
    assert smoothed == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize(("chunk_ticks", "pace"), [(1, 1), (17, 2000), (5000, 1)])
def test_price_events_are_independent_of_chunk_size(spark, chunk_ticks, pace):
    rng, cents, ticks = random.Random(4), 10_000, []
    for i in range(3000):
        cents += rng.choice([-2, -1, 0, 0, 1, 2]) if i < 2500 else 1
        ticks.append(tick(i, i // 30 * pace, mid=cents / 100))
    ticks += [
        tick(-n, n, "B", mid)
        for n, mid in enumerate([100, 100.09999999, 99.9], start=1)
    ]
    actual = price_move_events(
        make_input_df(spark, "stored_ticks", ticks), chunk_ticks=chunk_ticks
    )
    assert_same_rows(actual, looped_events(ticks))


def test_merged_routes_stay_bounded_for_monotonic_prices():
    chunks = [
        Routes.of(prices, 10) for prices in np.arange(10_000, 60_000).reshape(-1, 500)
    ]
    merged = reduce(lambda acc, chunk: acc.then(chunk, 10), chunks)
    assert len(merged.price) <= 22
    assert merged.follow(0, 10) == Routes.of(np.arange(10_000, 60_000), 10).follow(
        0, 10
    )


def test_bands_without_price_moves_have_zero_adjustment(spark):
    quotes = [(100, -1), (100, -1), (103, 0.1), (103, 0.3), (103, 0.1), (103, 0.3)]
    ticks = [
        tick(n, n, mid=mid, imbalance=imbalance)
        for n, (mid, imbalance) in enumerate(quotes)
    ]
    actual = fair_price_adjustment(make_input_df(spark, "stored_ticks", ticks))
    assert collect_sorted_values(actual, "band", "step_count", "adjustment") == [
        (-5, 2, 3),
        (0, 2, 0),
        (1, 1, 0),
    ]
