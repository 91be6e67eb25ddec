"""Tests for physical plans, covering scans, shuffles and key skew."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from depthline.plans.timeline import ROWS_PER_SLICE_KEY
from depthline.queries import get_query_catalog

QUERIES = get_query_catalog()

TICK_SEQUENCE_QUERIES = [
    "answer_latest_requests",
    "crossed_book_episodes",
    "imbalance_forward_moves",
    "level_changes",
    "micro_price_accuracy",
    "order_flow_imbalance",
    "pressure_runs",
    "quote_history",
    "realized_volatility",
    "smoothed_tick_signals",
    "subscriber_delivery_totals",
    "time_weighted_rollups",
    "trailing_tick_stats",
]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def large_plan(spark, recorded_dir, configure):
    """Return a function that explains a query with many input splits and no auto-broadcast."""
    configure("spark.sql.files.maxPartitionBytes", 1024)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name, **options: get_query_plan(
        QUERIES[name](spark, recorded_dir, **options)
    )


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (.*)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "tick_metrics",
        "top_of_book",
        "merge_feeds",
        "depth_profile",
        "tick_metric_audit",
    ],
)
def test_per_book_queries_do_not_shuffle(large_plan, name):
    assert not find_shuffles(large_plan(name))


def test_single_small_file_is_parsed_on_all_cores(spark, recorded_dir):
    num_partitions = QUERIES["depth_profile"](
        spark, recorded_dir
    ).rdd.getNumPartitions()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_tick_metrics_use_single_codegen_stage(large_plan):
    operators = large_plan("tick_metrics").strip().splitlines()[1:]
    assert all("*(1)" in line or "FileScan" in line for line in operators)


@pytest.mark.parametrize("name", ["minute_rollups", "price_candles", "conflate_ticks"])
def test_rollups_partially_aggregate_before_single_shuffle_and_prune_depth_columns(
    large_plan, name
):
    plan = large_plan(name)
    assert len(find_shuffles(plan)) == 1
    assert "partial_" in plan
    assert "bids" not in plan


@pytest.mark.parametrize(
    "name", ["latest_ticks", "recent_rollups", "live_dashboard", "top_movers"]
)
def test_top_n_limit_is_applied_before_shuffle(large_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", large_plan(name))


def test_symbol_and_time_filters_are_pushed_down(large_plan):
    assert "EqualTo(symbol,ETH/USD)" in large_plan("latest_ticks", symbol="ETH/USD")
    watchlist_plan = large_plan("watchlist_recent_ticks")
    assert "GreaterThanOrEqual(ts," in watchlist_plan
    assert "In(symbol," in watchlist_plan


@pytest.mark.parametrize("name", [*TICK_SEQUENCE_QUERIES, "route_ticks"])
def test_sequence_queries_partition_by_slice_and_run_in_jvm(large_plan, name):
    plan = large_plan(name)
    assert any(
        partitioning.startswith("hashpartitioning(_slice")
        for partitioning in find_shuffles(plan)
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize("name", TICK_SEQUENCE_QUERIES)
def test_ticks_are_never_shuffled_by_symbol_alone(large_plan, name):
    # A shuffle on symbol alone must have an aggregate or sliced window between it and the scan.
    symbol_shuffle_pattern = r"- Exchange hashpartitioning\(symbol#\d+, \d+\)"
    for subplan in re.split(symbol_shuffle_pattern, large_plan(name))[1:]:
        assert re.search("Aggregate|Window|FileScan", subplan)[0] != "FileScan"


@pytest.mark.parametrize(
    "name",
    [
        "level_changes",
        "order_flow_imbalance",
        "realized_volatility",
        "time_weighted_rollups",
    ],
)
def test_adjacent_tick_queries_scan_once(large_plan, name):
    assert large_plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "inputs"),
    [
        ("answer_latest_requests", 3),
        ("imbalance_forward_moves", 2),
        ("subscriber_delivery_totals", 3),
    ],
)
def test_lookups_scan_each_input_once_plus_once_for_skew_detection(
    large_plan, configure, name, inputs
):
    assert large_plan(name).count("FileScan") == inputs
    configure(ROWS_PER_SLICE_KEY, 10)
    assert large_plan(name).count("FileScan") <= 2 * inputs


@pytest.mark.parametrize("name", ["level_changes", "order_flow_imbalance"])
def test_skew_detection_scan_prunes_depth_columns(large_plan, configure, name):
    configure(ROWS_PER_SLICE_KEY, 10)
    scans = re.findall(r"FileScan .*", large_plan(name))
    assert sorted("bids" in scan for scan in scans) == [False, True]


def test_level_changes_parse_levels_after_shuffles_sorts_and_windows(large_plan):
    downstream_plan, _ = large_plan("level_changes").rsplit("regexp_extract_all", 1)
    assert not re.search("Exchange|Sort|Window", downstream_plan)


def test_level_changes_detect_duplicate_prices_without_hashing_decimals(large_plan):
    assert "array_distinct(array_remove(cast(" in large_plan("level_changes")


def test_json_is_parsed_once_per_row(large_plan):
    assert large_plan("merge_feeds").count("from_json") == 1
    assert large_plan("level_changes").count("regexp_extract_all") == 2
    assert large_plan("depth_profile").count("from_json") == 2
    assert large_plan("depth_heatmap").count("from_json") == 2
