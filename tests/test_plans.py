"""Tests that sliced plans match an equivalent unsliced window or join over each key."""

import random
import statistics
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from depthline.plans.graph import connected_components
from depthline.plans.intervals import interval_join
from depthline.plans.lookups import join_lookup
from depthline.plans.ranking import exact_median
from depthline.plans.running import (
    as_of,
    max_fold,
    min_fold,
    total,
    with_running_aggregates,
)
from depthline.plans.runs import collapse_runs
from depthline.plans.timeline import (
    ROWS_PER_SLICE_KEY,
    SLICE_COLUMN,
    Timeline,
    cumulative_window,
    with_next_change,
    with_previous,
)
from tests.building import at
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.modelling import group_rows

ORDER = Timeline("key", "ts", ("id",))


def make_reference_window():
    return Window.partitionBy("key").orderBy("ts", "id")


@pytest.fixture(params=[1, 20, 1000], ids=lambda rows: f"{rows} rows per slice")
def events(request, spark, configure):
    """Return events with timestamp ties, long gaps and long constant runs, for each slice size."""
    configure(ROWS_PER_SLICE_KEY, request.param)
    rng = random.Random(3)
    rows = []
    for event_id in rng.sample(range(1000), 400):
        second = rng.choice([-20, 0, 4000]) + rng.randint(0, 80) / 4
        value = rng.randint(0, 2) if second % 20 < 9 else 1
        rows.append((rng.choice("aaaab"), at(second), event_id, value))
    rows += [("once", at(0), 1000, 5), ("a", None, 1001, 9)]
    return spark.createDataFrame(rows, "key string, ts timestamp, id long, value long")


def collect_ordered_events(events) -> dict[str, list[dict]]:
    return group_rows(collect_rows(ORDER.timed(events).orderBy("ts", "id")), "key")


def test_with_previous_matches_lag(events):
    expected = ORDER.timed(events).withColumn(
        "previous", F.lag(F.struct("id")).over(make_reference_window())
    )
    assert_same_rows(with_previous(events, ORDER, "id"), expected)


def test_with_next_change_returns_next_different_value(events):
    expected = [
        row
        | {
            "next": next(
                (x["value"] for x in rows[i:] if x["value"] != row["value"]), None
            )
        }
        for rows in collect_ordered_events(events).values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(with_next_change(events, ORDER, "value", "next"), expected)


def test_running_aggregates_match_window_functions(events):
    actual = with_running_aggregates(
        events,
        ORDER,
        sum=total("value"),
        low=min_fold("id").ahead(),
        top=max_fold("id").overall(),
    )
    expected = ORDER.timed(events).select(
        "*",
        F.sum("value").over(cumulative_window(make_reference_window())).alias("sum"),
        F.min("id")
        .over(make_reference_window().rowsBetween(0, Window.unboundedFollowing))
        .alias("low"),
        F.max("id").over(Window.partitionBy("key")).alias("top"),
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_aggregates_events_up_to_probe_time(spark, events, inclusive):
    probe_rows = list(product(["a", "none", "once"], map(at, [-99, 0, 5, 900, 9999])))
    probes = spark.createDataFrame(probe_rows, "key string, ts timestamp")
    events_by_key = collect_ordered_events(events)

    def count_as_of(key, ts) -> int:
        return sum(
            row["ts"] <= ts if inclusive else row["ts"] < ts
            for row in events_by_key[key]
        )

    actual = as_of(probes, events, ORDER, inclusive, seen=total(F.lit(1)))
    assert collect_sorted_values(actual, "key", "ts", "seen") == [
        (*probe, count_as_of(*probe)) for probe in probe_rows
    ]


def test_collapse_runs_groups_consecutive_equal_values(events):
    expected = []
    for rows in collect_ordered_events(events).values():
        starts = [
            i
            for i, row in enumerate(rows)
            if i == 0 or row["value"] != rows[i - 1]["value"]
        ]
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            ids = [row["id"] for row in rows[start:end]]
            next_time = rows[end]["ts"] if end < len(rows) else None
            expected.append((ids[0], ids[-1], len(ids), sum(ids), next_time))
    runs = collapse_runs(events, ORDER, "value", ids=total("id")).withColumns(
        {"first": F.col("first.id"), "last": F.col("last.id")}
    )
    assert collect_sorted_values(
        runs, "first", "last", "row_count", "ids", "next_time"
    ) == sorted(expected)


def test_interval_join_matches_filtered_join(spark, events):
    bounds = [
        (-9e8, None),
        (0, 5),
        (5, 5),
        (9, 2),
        (-10.25, 4010),
        (50, 60),
        (4019, None),
    ]
    intervals = spark.createDataFrame(
        [
            (key, at(start), at(end))
            for key in ("a", "once", "none")
            for start, end in bounds
        ],
        "key string, opened timestamp, closed timestamp",
    )
    expected = intervals.join(events, "key").filter(
        "opened <= ts AND (closed IS NULL OR ts < closed)"
    )
    assert_same_rows(
        interval_join(events, intervals, ORDER, "opened", "closed"), expected
    )


def test_hot_key_is_split_into_sub_minute_slices(spark, configure):
    configure(ROWS_PER_SLICE_KEY, 100)
    key = F.when(F.col("id") % 100 == 0, "quiet").otherwise("busy")
    skewed_df = spark.range(3000).withColumns(
        {"key": key, "ts": F.timestamp_millis("id")}
    )
    slice_sizes = group_rows(
        collect_rows(ORDER.sliced(skewed_df).groupBy("key", SLICE_COLUMN).count()),
        "key",
    )
    assert collect_sorted_values(slice_sizes["quiet"], "count") == [30]
    assert max(collect_sorted_values(slice_sizes["busy"], "count")) <= 101


def test_exact_median(spark):
    rng = random.Random(5)
    groups = {
        "one": [3.0],
        "apart": [-1e9, 1e-9],
        "zeros": [0.0, -0.0, 0.0, 2.0],
        "ties": [1.0] * 50 + [1.0000001] * 50,
        "odd": [rng.gauss(0, 5) for _ in range(301)],
        "even": [rng.lognormvariate(0, 0.01) for _ in range(400)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        spark.createDataFrame(rows, "key string, x double"), "key", "x"
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(collect_sorted_values(medians, "key", "x")) == expected


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *product([50], range(20, 40)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    assert dict(collect_sorted_values(roots, "node", "root")) == {
        **dict.fromkeys(range(101, 160), 100),
        **dict.fromkeys([*range(21, 40), 50], 20),
        2: 1,
    }


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_broadcast_and_salted_lookups_match_left_join(spark, max_broadcast_rows):
    skewed_df = spark.range(300).withColumn("key", F.least("id", F.lit(3)))
    lookup_df = spark.createDataFrame(
        [(0, "rare"), (3, "busy")], "key long, label string"
    )
    joined_df = join_lookup(skewed_df, lookup_df, "key", "id", max_broadcast_rows)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
