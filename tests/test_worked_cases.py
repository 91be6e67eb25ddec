"""Small test cases with manually calculated expected results."""

import pytest
from pyspark.sql import functions as F

from depthline.functions.json_text import encode_side
from depthline.functions.levels import SIDES
from depthline.functions.times import MINUTE
from depthline.operators import (
    books,
    delivery,
    depth,
    episodes,
    feed_checks,
    latest,
    sockets,
)
from depthline.operators.ticks import tick_metrics
from depthline.plans.intervals import replicate_to_slices
from depthline.plans.timeline import TICK_ORDER
from depthline.sources.feeds import parse_message_books, merge_feeds
from tests.building import INFINITY, at, exact, make_input_df, side, make_snapshot, tick
from tests.comparing import collect_rows, collect_sorted_values
from tests.test_ticks import BOOKS


@pytest.fixture
def ticks(spark):
    snapshots_df = make_input_df(spark, "book_snapshots", BOOKS).withColumnRenamed(
        "seq", "tick_id"
    )
    return tick_metrics(snapshots_df).withColumns(
        {name: encode_side(name) for name in SIDES}
    )


def make_subscription(
    subscriber_id: int, symbol: str, opened: float, closed: float | None = None
) -> dict:
    timestamps = {"opened_at": at(opened), "closed_at": at(closed)}
    return {"subscriber_id": subscriber_id, "symbol": symbol} | timestamps


def test_depth_profile_orders_points_by_price(ticks):
    profile_df = depth.depth_profile(ticks.filter("tick_id in (1, 11)"))
    assert collect_sorted_values(
        profile_df, "tick_id", "side", "point", "level", "price", "cum_size"
    ) == [
        (1, "ask", 1, 1, 101, 1),
        (1, "ask", 2, 2, 102, 5),
        (1, "bid", 1, 2, 99, 5),
        (1, "bid", 2, 1, 100, 3),
        (11, "ask", 1, 1, 51, 1),
        (11, "bid", 1, 2, 49, 3),
        (11, "bid", 2, 1, 50, 2),
    ]


def test_depth_profile_keeps_prices_that_overflow_double(spark):
    ticks_df = make_input_df(
        spark, "stored_ticks", [tick(1, bids="[[5,1],[1e400,2],[1e500,4]]")]
    )
    bids_df = depth.depth_profile(ticks_df).filter("side = 'bid'")
    assert collect_sorted_values(bids_df, "level", "price", "cum_size") == [
        (1, INFINITY, 2),
        (2, INFINITY, 6),
        (3, 5, 7),
    ]


def test_conflation_keeps_the_last_tick_of_each_interval(ticks):
    conflated_rows = collect_sorted_values(
        latest.conflate_ticks(ticks, MINUTE), "tick_id", "skipped"
    )
    assert conflated_rows == [(3, 2), (4, 0), (8, 1), (9, 0), (10, 0), (11, 0)]


def test_envelope_lists_latest_ticks_first(ticks):
    (envelope,) = collect_rows(latest.build_tick_envelope(ticks, "A", 3))
    assert [entry["spread"] for entry in envelope["data"]] == [0, -1, 1]


def test_routes_ticks_to_active_subscriptions_by_symbol(spark, ticks):
    subscriptions = [
        make_subscription(1, "A", 180),
        make_subscription(1, "A", 180),
        make_subscription(2, "A", 30, 60),
        make_subscription(3, "A", 60, 60),
        make_subscription(4, "C", 0),
        make_subscription(5, "b", 0),
    ]
    routed_df = delivery.route_ticks(
        ticks, make_input_df(spark, "subscriptions", subscriptions)
    )
    assert collect_sorted_values(routed_df, "subscriber_id", "tick_id") == [
        (1, 8),
        (2, 2),
        (2, 3),
    ]


def test_subscription_replication_avoids_partition_skew_for_single_symbol(spark):
    ticks_df = make_input_df(
        spark, "stored_ticks", [tick(n, 60 * n) for n in range(50)]
    )
    subscriptions_df = make_input_df(
        spark, "subscriptions", [make_subscription(n, "A", 0) for n in range(800)]
    )
    sliced_ticks = TICK_ORDER.sliced_by_minute(ticks_df)
    replicated_df = replicate_to_slices(
        subscriptions_df.coalesce(1), sliced_ticks, TICK_ORDER, "opened_at", "closed_at"
    )
    rows_per_partition = collect_sorted_values(
        replicated_df.select(F.spark_partition_id()).groupBy(1).count(), "count"
    )
    assert sum(rows_per_partition) == 800 * 50 > 4 * max(rows_per_partition)


def test_level_changes_detects_added_removed_and_resized_levels(spark):
    bid_payloads = [
        "[[5,1],[4,1]]",
        "[[5,1],[5,1],[1e25,1],[3,0]]",
        "not depth",
        "[[5.000000001, 3], [3, 0]]",
    ]
    rows = [tick(n, 50 * n, bids=bids) for n, bids in enumerate(bid_payloads)]
    changes_df = depth.level_changes(make_input_df(spark, "stored_ticks", rows))
    assert collect_sorted_values(changes_df, *changes_df.drop("symbol").columns) == [
        (1, "bid", 3, None, 0, "added"),
        (1, "bid", 4, 1, None, "removed"),
        (1, "bid", 5, 1, 2, "resized"),
        (3, "bid", 5, 2, 3, "resized"),
    ]


def test_level_changes_ignores_invalid_ticks_duplicates_and_number_formatting(spark):
    # Synthetic data: missing, truncated and out-of-range depth mixed with valid ticks.
    rows = [
        tick(1, 0, bids="[[5, 1], [4, 2]]"),
        *(
            tick(2 + n, 10, bids=bids)
            for n, bids in enumerate([None, "", "[]", "[[5, 9"])
        ),
        tick(6, None, bids="[[9, 9]]"),
        tick(7, 20, symbol=None, bids="[[9, 9]]"),
        tick(8, 30, bids="[[4.0,1],[5e0,1.00],[4,1]]"),
        *[tick(9, 70, bids="[[5, 1e30], [4, 2], [1e30, 1]]")] * 2,
        tick(10, 80, bids="[[5, 2e30]]"),
    ]
    changes_df = depth.level_changes(make_input_df(spark, "stored_ticks", rows))
    assert collect_sorted_values(changes_df, *changes_df.drop("symbol").columns) == [
        (9, "bid", 5, 1, None, "resized"),
        (10, "bid", 4, 2, None, "removed"),
    ]
    assert depth.level_changes(make_input_df(spark, "stored_ticks", [])).isEmpty()


def test_level_changes_distinguishes_prices_beyond_double_precision(spark):
    low_price = "1000000000000.00000001"
    high_price = "1000000000000.00000002"
    bid_payloads = [
        f"[[{low_price}, 1], [{high_price}, 2], [0, 1], [-0.0, 1]]",
        f"[[{low_price}, 1], [{high_price}, 3], [0, 2]]",
    ]
    rows = [tick(n, n, bids=bids) for n, bids in enumerate(bid_payloads)]
    changes_df = depth.level_changes(make_input_df(spark, "stored_ticks", rows))
    assert collect_sorted_values(changes_df, "price", "old_size", "new_size") == [
        (exact(high_price), 2, 3)
    ]


def test_message_parsing_accepts_extra_level_numbers_of_any_magnitude(spark):
    # Synthetic data: the last three payloads are invalid.
    levels = [
        "[1,2,1e400]",
        f"[0.1,2e0,{10**20}]",
        '[1,2,"3"]',
        "[1,2,null]",
        "[1,2],[]",
    ]
    messages = [
        {"message_id": n, "payload": f'{{"bids":[{level_json}],"asks":[[3,4]]}}'}
        for n, level_json in enumerate(levels)
    ]
    merged_df = merge_feeds(
        parse_message_books(make_input_df(spark, "feed_messages", messages))
    )
    assert collect_sorted_values(merged_df, "source_id", "bids") == [
        (0, side([(1, 2)])),
        (1, side([(0.1, 2)])),
    ]


def test_sweep_fills_best_levels_first_and_partially_fills_last_level(spark):
    snapshot = make_snapshot(1, bids=[(50, 2), (100, 1)], asks=[(200, 10), (100, 4)])
    sweep_df = books.sweep_cost(
        make_input_df(spark, "book_snapshots", [snapshot, snapshot]), budgets=[1000]
    )
    assert collect_sorted_values(
        sweep_df, "direction", "filled_value", "quantity", "avg_price"
    ) == [
        ("buy", 1000, 7, 1000 / 7),
        ("sell", 200, 3, 200 / 3),
    ]


def test_detects_stale_book_from_consecutive_ticks_with_identical_depth(spark):
    rows = [tick(n, 40 * n, mid=mid) for n, mid in enumerate([1, 2, 2, 2, 1, 2])]
    stale_df = episodes.find_stale_books(make_input_df(spark, "stored_ticks", rows))
    assert collect_sorted_values(
        stale_df, "first_tick_id", "started_at", "ended_at", "tick_count"
    ) == [(1, at(40), at(120), 3)]


def test_lateness_counts_minute_boundaries_crossed(spark):
    arrivals = [(1, 0, 59), (2, 59, 60), (2, 59, 60), (3, 59, 120)]
    rows = [
        make_snapshot(seq, sent, received=received) for seq, sent, received in arrivals
    ]
    profile_df = feed_checks.lateness_profile(
        make_input_df(spark, "book_snapshots", rows), [0, 1, 2]
    )
    assert collect_sorted_values(
        profile_df, "lookback_minutes", "snapshot_count", "missed_count"
    ) == [
        (0, 3, 2),
        (1, 3, 1),
        (2, 3, 0),
    ]


def test_feeds_are_compared_only_where_both_are_fresh(spark):
    def make_feed_df(*quotes: tuple):
        rows = [tick(n, seconds, mid=mid) for n, (seconds, mid) in enumerate(quotes)]
        return make_input_df(spark, "stored_ticks", rows).withColumnRenamed(
            "tick_id", "source_id"
        )

    candidate_df = make_feed_df((9, 7), (10, 101), (15, 97), (16, 7))
    reference_df = make_feed_df((10, 100))
    agreement_df = feed_checks.feed_agreement(candidate_df, reference_df)
    metric_columns = (
        "tick_count",
        "compared_count",
        "bias_bps",
        "mean_gap_bps",
        "max_gap_bps",
    )
    assert collect_sorted_values(agreement_df, *metric_columns) == [
        (4, 2, -100, 200, 300)
    ]


def test_most_frequent_symbol_spelling_is_canonical(spark):
    rows = [
        tick(n, symbol=symbol) for n, symbol in enumerate(["A/B", "A/B", "a-b", "A/C"])
    ]
    subscriptions_df = make_input_df(
        spark,
        "subscriptions",
        [make_subscription(1, " AB", 0), make_subscription(2, "X", 0)],
    )
    misspelt_df = feed_checks.find_misspelt_symbols(
        make_input_df(spark, "stored_ticks", rows), {"sockets": subscriptions_df}
    )
    assert collect_sorted_values(
        misspelt_df, "symbol", "usual_symbol", "found_in", "row_count"
    ) == [
        (" AB", "A/B", "sockets", 1),
        ("a-b", "A/B", "ticks", 1),
    ]


def test_subscriber_clock_skew_accounts_for_some_errors(spark):
    message = {
        "subscriber_id": 1,
        "symbol": "A",
        "kind": "message",
        "tick_time": at(0).isoformat(),
    }
    reports = [
        message | {"report_id": delay, "observed_at": at(delay)} for delay in (4, 9, 10)
    ]
    offsets_df = sockets.estimate_subscriber_clock_offsets(
        make_input_df(spark, "socket_events", reports)
    )
    metric_columns = "offset_ms", "message_count", "shown_errors", "clock_errors"
    assert collect_sorted_values(offsets_df, *metric_columns) == [(4000, 3, 2, 1)]
