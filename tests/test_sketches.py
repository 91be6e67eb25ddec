"""Sketch estimates stay within their error bounds of the exact results."""

import math
import random
from collections import Counter

import pytest

from depthline.queries import estimates, sql_parts
from tests.building import tick, write_tables
from tests.comparing import collect_rows, run_sql
from tests.modelling import group_rows

HOURLY_TICKS_SQL = (
    f"SELECT *, date_trunc('hour', ts) AS hour_start FROM {sql_parts.TIMESTAMPED_TICKS}"
)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write one symbol's ticks, far beyond sketch capacity and heavily skewed across hours."""
    rng = random.Random(6)
    ticks = []
    for tick_id in range(30_000):
        hour = rng.choices(range(4), [1, 30, 5, 200])[0]
        ticks.append(
            tick(
                tick_id,
                3600 * hour + rng.random() * 3599,
                mid=round(rng.uniform(100, 900), 2),
                spread=round(rng.expovariate(1), 4),
                imbalance=round(math.tanh(rng.gauss(hour - 2, 0.5)), 4),
            )
        )
    return write_tables(tmp_path_factory.mktemp("busy"), stored_ticks=ticks)


@pytest.fixture(params=["odd_dir", "busy_dir"])
def tick_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    row: dict, values: list, ranks: dict[str, float], rank_error: float
) -> None:
    values, count = sorted(values), len(values)
    for name, rank in ranks.items():
        min_rank = max(math.floor((rank - rank_error) * count), 1)
        max_rank = min(math.ceil((rank + rank_error) * count), count)
        assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_spread_quantiles(spark, tick_dir):
    hourly_ticks = group_rows(
        collect_rows(run_sql(HOURLY_TICKS_SQL, tick_dir)), "symbol", "hour_start"
    )
    actual = collect_rows(estimates.approx_spread_quantiles(spark, tick_dir))
    assert len(actual) == len(hourly_ticks)
    for row in actual:
        spreads = [
            entry["spread"] for entry in hourly_ticks[row["symbol"], row["hour_start"]]
        ]
        assert row["tick_count"] == len(spreads)
        assert_quantiles(row, spreads, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005)


def test_latency_percentiles(spark, data_dir):
    latency_sql = f"FROM {sql_parts.REPORT_LATENCIES} WHERE latency_ms IS NOT NULL"
    reports = collect_rows(run_sql(latency_sql, data_dir))
    report_groups = {**group_rows(reports, "symbol"), None: reports}
    actual = collect_rows(estimates.approx_latency_percentiles(spark, data_dir))
    assert len(actual) == len(report_groups)
    for row in actual:
        latencies = [entry["latency_ms"] for entry in report_groups[row["symbol"]]]
        assert row["message_count"] == len(latencies)
        assert_quantiles(
            row, latencies, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, 0.005
        )


def test_merged_imbalance_summaries(spark, tick_dir):
    ticks_by_symbol = group_rows(
        collect_rows(run_sql(HOURLY_TICKS_SQL, tick_dir)), "symbol"
    )
    actual = collect_rows(estimates.imbalance_summary_archive(spark, tick_dir))
    assert len(actual) == len(ticks_by_symbol)
    for row in actual:
        ticks = ticks_by_symbol[row["symbol"]]
        assert row["tick_count"] == len(ticks)
        assert row["hour_count"] == len(group_rows(ticks, "hour_start"))
        imbalances = [entry["imbalance"] for entry in ticks]
        assert_quantiles(row, imbalances, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.005)


def test_distinct_prices(spark, tick_dir):
    statement = f"""
        SELECT symbol, hour_start, count(*) AS level_count, count(DISTINCT price) AS prices
        FROM (SELECT symbol, date_trunc('hour', ts) AS hour_start,
                  unnest(bids || asks).price AS price
              FROM {sql_parts.DEPTH_TICKS} WHERE ts IS NOT NULL)
        GROUP BY symbol, ROLLUP (hour_start)"""
    exact_counts = group_rows(
        collect_rows(run_sql(statement, tick_dir)), "symbol", "hour_start"
    )
    actual = collect_rows(estimates.approx_distinct_prices(spark, tick_dir))
    assert len(actual) == len(exact_counts)
    for row in actual:
        (expected,) = exact_counts[row["symbol"], row["hour_start"]]
        assert row["level_count"] == expected["level_count"]
        assert row["distinct_prices"] == pytest.approx(
            expected["prices"], rel=0.05, abs=2
        )


def test_frequent_quotes(spark, data_dir):
    ticks = collect_rows(run_sql("FROM stored_ticks", data_dir))
    tick_counts = Counter(row["symbol"] for row in ticks)
    quote_counts = Counter(
        (row["symbol"], side, row[f"best_{side}"])
        for row in ticks
        for side in ("bid", "ask")
    )
    expected = {
        (*quote, tick_counts[quote[0]], count)
        for quote, count in quote_counts.items()
        if 100 * count >= tick_counts[quote[0]]
    }
    actual = collect_rows(estimates.approx_frequent_quotes(spark, data_dir))
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
