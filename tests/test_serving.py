"""Tests for serving query parameters and JSON serialization."""

import json

import pytest

from depthline.operators.filters import MAX_LISTED_SYMBOLS, filter_symbols
from depthline.operators.history import recent_rollups, compute_rollup_extremes
from depthline.operators.latest import get_latest_tick_per_symbol, latest_ticks
from depthline.operators.presentation import format_report
from depthline.queries.depth import encode_levels
from depthline.queries.serving import tick_payloads
from depthline.queries.streams import broadcast_ticks
from tests.building import at, exact, make_input_df, rollup, tick
from tests.comparing import collect_rows, run_sql, collect_sorted_values
from tests.modelling import (
    is_finite_side,
    get_expected_last_messages,
    build_expected_message,
)


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [tick(9, 1, "BTC/USD"), tick(3, 2, "BTC/USD"), tick(4, 2, "BTC/USD")]
    return make_input_df(
        spark, "stored_ticks", [*rows, tick(5, None, "BTC/USD"), tick(6, 9, "btc/usd")]
    )


def test_latest_ticks_default_to_one_symbol_and_break_ties_by_id(ticks):
    assert collect_sorted_values(latest_ticks(ticks), "position", "tick_id") == [
        (1, 4),
        (2, 3),
        (3, 9),
    ]
    assert collect_sorted_values(latest_ticks(ticks, limit=1), "tick_id") == [4]
    assert collect_sorted_values(
        get_latest_tick_per_symbol(ticks, ["btc/usd", "ETH/USD"]), "tick_id"
    ) == [6]


@pytest.mark.parametrize("limit", [0, 101, -1, 2.5, "5"])
def test_latest_ticks_rejects_invalid_limit(ticks, limit):
    with pytest.raises(ValueError, match="1 to 100"):
        latest_ticks(ticks, limit=limit)


def test_unknown_symbols_return_no_rows(spark, ticks):
    assert latest_ticks(ticks, "BTC/USD ").isEmpty()
    assert filter_symbols(ticks, []).isEmpty()
    assert recent_rollups(
        make_input_df(spark, "stored_rollups", [rollup(0, "A")]), "a"
    ).isEmpty()


@pytest.mark.parametrize("strangers", [0, MAX_LISTED_SYMBOLS])
def test_symbol_filter_returns_same_rows_for_small_and_large_watchlists(
    spark, ticks, strangers
):
    symbols = ["BTC/USD", "BTC/USD", *map(str, range(strangers))]
    watchlist = make_input_df(
        spark, "watchlist", [{"symbol": symbol} for symbol in symbols]
    )
    assert collect_sorted_values(filter_symbols(ticks, watchlist), "tick_id") == [
        3,
        4,
        5,
        9,
    ]
    assert collect_sorted_values(
        get_latest_tick_per_symbol(ticks, watchlist), "tick_id"
    ) == [4]


def test_recent_rollups_count_rows_not_minutes(spark):
    rows = [
        rollup(-900, imbalance=-0.5),
        rollup(-500, imbalance=0.5),
        rollup(3, imbalance=0.7),
    ]
    rollups = make_input_df(spark, "stored_rollups", [*rows, rollup(9, "B")])
    recent = recent_rollups(rollups, "A", count=2)
    assert collect_sorted_values(recent, "position", "minute_bucket") == [
        (1, at(-30_000)),
        (2, at(180)),
    ]
    extremes = collect_sorted_values(
        compute_rollup_extremes(rollups, count=2), "symbol", "max_sell_pressure"
    )
    assert extremes == [("A", exact(0.4)), ("B", exact(-0.1))]


def test_format_report_rejects_unknown_kind(ticks):
    with pytest.raises(ValueError, match="unknown kind"):
        format_report(ticks, "books")


def test_tick_payloads_round_trip_through_json(spark, data_dir):
    stored_ticks = collect_rows(
        run_sql("FROM stored_ticks WHERE ts IS NOT NULL ORDER BY tick_id", data_dir)
    )
    payload_rows = collect_sorted_values(
        tick_payloads(spark, data_dir), "tick_id", "symbol", "ts_text", "payload"
    )
    assert [(*row[:3], json.loads(row[3])) for row in payload_rows] == [
        (
            row["tick_id"],
            row["symbol"],
            row["ts"].isoformat(),
            build_expected_message(row),
        )
        for row in stored_ticks
    ]


def test_subscribers_receive_latest_tick_for_their_symbol(spark, data_dir):
    messages = collect_sorted_values(
        broadcast_ticks(spark, data_dir), "subscriber_id", "tick_id", "payload"
    )
    assert [
        (*row[:2], json.loads(row[2])) for row in messages
    ] == get_expected_last_messages(data_dir)


def test_encoded_top_levels_round_trip_through_json(spark, data_dir):
    def get_expected_levels(levels):
        if levels is None or not is_finite_side(levels[:10]):
            return None, None
        return [[level["price"], level["size"]] for level in levels[:10]], len(
            levels[:10]
        )

    books_by_seq = {
        row["seq"]: row
        for row in collect_rows(run_sql("FROM book_snapshots", data_dir))
    }
    encoded_rows = collect_rows(encode_levels(spark, data_dir))
    assert collect_sorted_values(encoded_rows, "seq") == sorted(books_by_seq)
    for row in encoded_rows:
        for side in ("bid", "ask"):
            parsed = json.loads(row[f"{side}s_json"] or "null")
            assert (parsed, row[f"{side}_levels"]) == get_expected_levels(
                books_by_seq[row["seq"]][f"{side}s"]
            )
