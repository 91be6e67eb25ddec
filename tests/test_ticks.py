"""Check tick metrics and minute rollups against hand-computed values and a Python reference."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.operators.books import sort_sides
from depthline.operators.rollups import minute_rollups, compute_multi_width_rollups
from depthline.operators.ticks import (
    conform_ticks,
    fill_missing_timestamps,
    tick_metrics,
)
from depthline.schemas import MEASURES, METRICS
from tests.building import INFINITY, NAN, at, exact, make_input_df, make_snapshot, tick
from tests.comparing import collect_rows, collect_sorted_values

BOOKS = [
    make_snapshot(1, 5, "A", [(100, 3), (99, 2)], [(101, 1), (102, 4)]),
    make_snapshot(2, 30, "A", [(100, 1), (99, 5)], [(102, 1), (103, 1)]),
    make_snapshot(3, 59.999999, "A", [(100, 0), (99, 1)], [(101, 0), (102, 3)]),
    make_snapshot(4, 60, "A", [(100, 0)], [(101, 0)]),
    make_snapshot(5, 70, "A", [], [(101, 1)]),
    make_snapshot(6, 80, "A", [(100, 1)], None),
    make_snapshot(7, 180, "A", [(102, 1)], [(101, 3)]),
    make_snapshot(8, 180, "A", [(101, 1)], [(101, 2)]),
    make_snapshot(
        9, 10, "B", [(50 - level, 1) for level in range(10)] + [(40, 1000)], [(51, 10)]
    ),
    make_snapshot(10, 70, "B", [(50, 163)], [(51, 157)]),
    make_snapshot(11, None, "B", [(49, 1), (50, 2)], [(51, 1)], received=130),
]


def to_decimal_rows(*rows) -> list[tuple]:
    return [tuple(map(exact, row)) for row in rows]


def test_metrics_match_hand_computed_values(spark):
    ticks = tick_metrics(make_input_df(spark, "book_snapshots", BOOKS))
    assert collect_sorted_values(
        ticks, "seq", "spread", "mid_price", "micro_price", "imbalance"
    ) == to_decimal_rows(
        (1, 1, 100.5, 100.75, 0),
        (2, 2, 101, 101, 0.5),
        (3, 1, 100.5, 100.5, -0.5),
        (4, 1, 100.5, 100.5, 0),
        (7, -1, 101.5, 101.75, -0.5),
        (8, 0, 101, 101, -0.3333),
        (9, 1, 50.5, 50.09090909, 0),
        (10, 1, 50.5, 50.509375, 0.0188),
        (11, 2, 50, 50, 0.5),
    )


def test_rollups_match_hand_computed_values(spark):
    rollups = minute_rollups(
        tick_metrics(make_input_df(spark, "book_snapshots", BOOKS))
    )
    actual = collect_sorted_values(rollups, "symbol", "minute_bucket", *MEASURES)
    expected = [
        ("A", at(0), 100.75, 0.25, 2, 0.5, -0.5, 0),
        ("A", at(60), 100.5, 0, 1, 0, 0, 0),
        ("A", at(180), 101.375, 0.75 / math.sqrt(2), 0, -0.3333, -0.5, -0.4167),
        ("B", at(0), 50.09090909, 0, 1, 0, 0, 0),
        ("B", at(60), 50.509375, 0, 1, 0.0188, 0.0188, 0.0188),
        ("B", at(120), 50, 0, 2, 0.5, 0.5, 0.5),
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert tuple(map(float, actual_row[2:])) == pytest.approx(
            expected_row[2:], abs=1e-12
        )


def test_missing_timestamp_defaults_to_ingest_time_without_received_at(spark):
    books = make_input_df(spark, "book_snapshots", BOOKS[-2:]).drop("received_at")
    assert collect_sorted_values(
        fill_missing_timestamps(books, ingest_time=at(500)), "ts"
    ) == [at(70), at(500)]
    assert None not in collect_sorted_values(tick_metrics(books), "ts")


def test_sorting_sides_yields_correct_best_prices(spark):
    ticks = tick_metrics(sort_sides(make_input_df(spark, "book_snapshots", BOOKS[-1:])))
    assert collect_sorted_values(ticks, "best_bid", "spread") == [(50, 1)]


def test_rejection_reason_is_first_failed_validation_rule(spark):
    cases = [
        ("one_sided", {"symbol": None, "bids": [], "asks": [(NAN, 1)]}),
        ("bad_symbol", {"symbol": None, "asks": [(NAN, 1)]}),
        ("bad_symbol", {"symbol": "A" * 20 + " "}),
        (None, {"symbol": "𝔹" * 20}),
        ("bad_level", {"bids": [(1e12, 1), (99, INFINITY)]}),
        (None, {"bids": [(100, 1)] * 10 + [None]}),
        ("out_of_range", {"asks": [(1e10, 1)]}),
        (None, {"asks": [(math.nextafter(1e10, 0), 1)]}),
        ("out_of_range", {"bids": [(-6e9, 1)], "asks": [(6e9, 1)]}),
        ("out_of_range", {"bids": [(0, 100009999.5)], "asks": [(0, -99989999.5)]}),
        (None, {"bids": [(0, 100009999)], "asks": [(0, -99989999)]}),
    ]
    books = [
        make_snapshot(seq, **overrides) for seq, (_, overrides) in enumerate(cases)
    ]
    ticks, rejected_df = conform_ticks(make_input_df(spark, "book_snapshots", books))
    reasons_by_seq = dict(
        collect_sorted_values(rejected_df, "seq", "reason")
    ) | dict.fromkeys(collect_sorted_values(ticks, "seq"))
    assert reasons_by_seq == {seq: reason for seq, (reason, _) in enumerate(cases)}
    assert all(row[name] is not None for row in collect_rows(ticks) for name in METRICS)


def test_mean_avoids_double_rounding(spark):
    # The mean is 0.0000499975; rounding to eight decimal places first would create a tie.
    ticks = [tick(0, imbalance=1)] + [tick(tick_id) for tick_id in range(1, 20_001)]
    assert collect_sorted_values(
        minute_rollups(make_input_df(spark, "stored_ticks", ticks)), "avg_imbalance"
    ) == [0]


def test_constant_price_has_zero_volatility_at_every_bucket_width(spark):
    ticks = [
        tick(tick_id, tick_id * 0.7, micro="47481.12345678") for tick_id in range(300)
    ]
    rollups = compute_multi_width_rollups(
        make_input_df(spark, "stored_ticks", ticks).repartition(7)
    )
    assert set(collect_sorted_values(rollups, "price_volatility")) == {0.0}


def test_rejects_bucket_widths_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiple"):
        compute_multi_width_rollups(
            make_input_df(spark, "stored_ticks", []), widths=(10, 15)
        )


def compute_expected_metrics(bids: list, asks: list) -> tuple[Decimal, ...]:
    (bid, bid_size), (ask, ask_size) = bids[0], asks[0]
    volumes = [0.0, 0.0]
    for side_index, levels in enumerate((bids, asks)):
        for _, size in levels[:10]:
            volumes[side_index] += size
    mid = (ask + bid) / 2
    top_volume = bid_size + ask_size
    total_volume = volumes[0] + volumes[1]
    prices = [
        bid,
        ask,
        ask - bid,
        mid,
        (bid_size * ask + ask_size * bid) / top_volume if top_volume else mid,
    ]
    imbalance = (volumes[0] - volumes[1]) / total_volume if total_volume else 0.0
    rounding_steps = [Decimal("1e-8")] * 5 + [Decimal("1e-4")]
    return tuple(
        exact(x).quantize(step, ROUND_HALF_UP)
        for x, step in zip([*prices, imbalance], rounding_steps)
    )


SIDES = st.lists(
    st.tuples(st.floats(1e-6, 1e6), st.just(0.0) | st.floats(1e-6, 1e6)),
    min_size=1,
    max_size=13,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(books=st.lists(st.tuples(SIDES, SIDES), min_size=10, max_size=25))
def test_metrics_match_reference_implementation(spark, books):
    rows = [
        make_snapshot(seq, bids=bids, asks=asks)
        for seq, (bids, asks) in enumerate(books)
    ]
    ticks = collect_sorted_values(
        tick_metrics(make_input_df(spark, "book_snapshots", rows)), "seq", *METRICS
    )
    assert ticks == [
        (seq, *compute_expected_metrics(*book)) for seq, book in enumerate(books)
    ]
