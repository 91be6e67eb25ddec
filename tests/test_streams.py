"""Arrival order, batch boundaries, crashes and restarts do not change what a stream stores."""

import json
import random
from collections import Counter

import pytest

from depthline.functions.times import MINUTE
from depthline.queries import get_reference_sql, streams
from depthline.sources.landed import FILES_PER_BATCH_KEY, DataDirectory
from depthline.sources.store import Store
from depthline.sources.table import Table
from depthline.streaming import latest, rollups
from depthline.streaming.tracker import run_tracker
from tests.building import at, make_snapshot, tick, write_tables
from tests.comparing import assert_same_rows, run_sql, collect_sorted_values
from tests.crashing import crash_after_write
from tests.modelling import get_expected_last_messages

STREAMED_TABLES = ("stored_ticks", "book_snapshots", "socket_events")


def deliveries(
    tables: dict[str, list[dict]], count: int
) -> list[dict[str, list[dict]]]:
    """The streamed tables dealt out at random, so that most rows come late."""
    dice = random.Random(11)
    shuffled = {
        name: dice.sample(tables[name], len(tables[name])) for name in STREAMED_TABLES
    }
    return [
        {name: rows[part::count] for name, rows in shuffled.items()}
        for part in range(count)
    ]


def run_with_crash_recovery(spark, query, parts, tmp_path):
    """Run on the first delivery, crash inside the second, and resume with the rest landed."""
    data = tmp_path / "data"
    folder = str(tmp_path / "job")
    query(spark, write_tables(data, **parts[0]), folder=folder)
    with crash_after_write():
        query(spark, write_tables(data, **parts[1]), folder=folder)
    for part in parts[2:]:
        write_tables(data, **part)
    return query(spark, str(data), folder=folder)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ticks,
        streams.stream_unique_snapshots,
        streams.stream_rollups,
        streams.stream_on_time_rollups,
        streams.stream_sliding_extremes,
        streams.stream_latest,
        streams.stream_tape,
        streams.stream_feed_sessions,
        streams.stream_pressure_flips,
        streams.stream_latency_monitor,
        streams.stream_receipt_matches,
    ],
    ids=lambda query: query.__name__,
)
def test_stream_ends_up_like_the_batch(spark, odd_dir, odd_tables, tmp_path, query):
    result = run_with_crash_recovery(spark, query, deliveries(odd_tables, 3), tmp_path)
    assert_same_rows(result, run_sql(get_reference_sql(query), odd_dir))


def test_no_listener_is_sent_a_tick_twice(spark, odd_dir, odd_tables, tmp_path):
    write_tables(tmp_path / "data", subscriptions=odd_tables["subscriptions"])
    last = run_with_crash_recovery(
        spark, streams.broadcast_ticks, deliveries(odd_tables, 3), tmp_path
    )
    sent = collect_sorted_values(last, "subscriber_id", "tick_id", "payload")
    assert [
        (*row[:2], json.loads(row[2])) for row in sent
    ] == get_expected_last_messages(odd_dir)
    log = Table(spark, str(tmp_path / "job" / "deliveries"), latest.DELIVERIES).read()
    assert set(
        Counter(collect_sorted_values(log, "subscriber_id", "tick_id")).values()
    ) == {1}


def test_snapshots_reach_early_and_late_listeners_through_the_tracker(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    folder = str(tmp_path / "job")

    def track(*books: dict) -> None:
        source = f"{write_tables(tmp_path, book_snapshots=list(books))}/book_snapshots.parquet"
        run_tracker(source, store, lambda: at(60))

    def delivered(*listeners: int) -> list[tuple]:
        joined = [
            {"subscriber_id": n, "symbol": "A", "opened_at": at(0)} for n in listeners
        ]
        write_tables(tmp_path / "store", subscriptions=joined)
        streams.broadcast_ticks(spark, store.root, folder)
        log = Table(spark, f"{folder}/deliveries", latest.DELIVERIES).read()
        return collect_sorted_values(log, "subscriber_id", "ts")

    track(make_snapshot(1, 5), make_snapshot(2, 6))
    assert delivered(1) == [(1, at(6))]
    assert delivered(2) == delivered() == [(1, at(6)), (2, at(6))]
    track(make_snapshot(3, 7))
    assert delivered(3) == [
        (1, at(6)),
        (1, at(7)),
        (2, at(6)),
        (2, at(7)),
        (3, at(6)),
        (3, at(7)),
    ]
    assert collect_sorted_values(streams.stream_latest(spark, store.root), "ts") == [
        at(7)
    ]
    assert collect_sorted_values(streams.stream_tape(spark, store.root), "ts") == [
        at(5),
        at(6),
        at(7),
    ]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_unique_snapshots,
        streams.stream_latency_monitor,
        streams.stream_receipt_matches,
        streams.stream_pressure_flips,
    ],
    ids=lambda query: query.__name__,
)
def test_a_punctual_batch_rereads_no_earlier_minute_in_full(
    spark, tmp_path, monkeypatch, query
):
    def run(numbers: range) -> None:
        message = {"subscriber_id": 1, "symbol": "A", "kind": "message"}
        data_dir = write_tables(
            tmp_path / "data",
            stored_ticks=[tick(n, n, imbalance=(-1) ** n) for n in numbers],
            book_snapshots=[make_snapshot(n, n) for n in numbers],
            socket_events=[
                message
                | {"report_id": n, "observed_at": at(n), "tick_time": at(n).isoformat()}
                for n in numbers
            ],
        )
        query(spark, data_dir, folder=str(tmp_path / "job"))

    run(range(120))
    scans, scan = [], Table._scan

    def recorded_scan(*arguments):
        scans.append(rows := scan(*arguments))
        return rows

    monkeypatch.setattr(Table, "_scan", recorded_scan)
    run(range(120, 123))
    *by_the_batch, _ = scans
    assert 0 < max(rows.count() for rows in by_the_batch) <= 4


def test_older_and_repeated_ticks_publish_nothing(spark, tmp_path):
    for batch in (
        [tick(1, 10), tick(2, 20)],
        [tick(3, 15), tick(2, 20)],
        [tick(4, 20)],
    ):
        data_dir = write_tables(tmp_path / "data", stored_ticks=batch)
        streams.stream_latest(spark, data_dir, str(tmp_path / "job"))
    log = Table(spark, str(tmp_path / "job" / "changes"), latest.CHANGE_LOG).read()
    assert collect_sorted_values(log, "tick_id") == [2, 4]


def test_a_late_tick_joins_two_sessions_across_an_hour(spark, tmp_path):
    def sessions(*seconds: float) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "data", stored_ticks=[tick(0, s) for s in seconds]
        )
        found = streams.stream_feed_sessions(spark, data_dir, str(tmp_path / "job"))
        return collect_sorted_values(found, "started_at", "ended_at")

    assert sessions(-4, 6, 9000) == [
        (at(-4), at(-4)),
        (at(6), at(6)),
        (at(9000), at(9000)),
    ]
    assert sessions(1) == [(at(-4), at(6)), (at(9000), at(9000))]


def test_a_late_tick_withdraws_an_alert_hours_later(spark, tmp_path):
    def alerts(*ticks: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path / "data", stored_ticks=list(ticks))
        found = streams.stream_pressure_flips(spark, data_dir, str(tmp_path / "job"))
        return collect_sorted_values(found, "tick_id", "previous_ts")

    assert alerts(tick(1, 0, imbalance=0.5)) == []
    assert alerts(tick(2, 20_000, imbalance=-0.5)) == [(2, at(0))]
    assert alerts(tick(3, 8000, imbalance=-0.9), tick(4, 9000, imbalance=0.4)) == [
        (3, at(0))
    ]


def test_with_a_lateness_closed_minutes_are_left_to_a_backfill(
    spark, tmp_path, configure
):
    configure(FILES_PER_BATCH_KEY, 1)
    minutes = Table(spark, str(tmp_path / "rollups"), rollups.LIVE_ROLLUPS)
    for seconds in ([10, 70], [20, 200], [30, 130]):
        data_dir = write_tables(
            tmp_path / "data", stored_ticks=[tick(0, s) for s in seconds]
        )
        ticks = DataDirectory(spark, data_dir).stream("stored_ticks")
        checkpoint = str(tmp_path / "checkpoint")
        rollups.stream_rollups(
            ticks, minutes, checkpoint, lateness=MINUTE
        ).awaitTermination()
    assert collect_sorted_values(minutes.read(), "minute_bucket", "tick_count") == [
        (at(0), 2),
        (at(60), 1),
        (at(120), 1),
        (at(180), 1),
    ]
