"""Jobs on a store: running them twice, and stopping them halfway."""

import json
import os
import time
from datetime import timedelta

import pytest

from depthline.jobs import ingest, upkeep
from depthline.jobs.archive import archive_hourly_rollups
from depthline.operators.depth import decode_levels
from depthline.plans import shaping
from depthline.queries import ingestion, get_reference_sql, storage
from depthline.queries.defaults import LAST_MAINTENANCE, RECORDING_END, TRACKER_RESTART
from depthline.queries.sql_parts import SNAPSHOT_TICKS
from depthline.queries.storage import (
    BACKFILL_AFTER_PURGE_SQL,
    PURGE_TICKS_SQL,
    TRACKER_RUN_SQL,
)
from depthline.schemas import MEASURES, ROLLUP_KEY
from depthline.sources.landed import FILES_PER_BATCH_KEY, DataDirectory
from depthline.sources.store import Store
from depthline.streaming.tracker import run_tracker, start_tracker
from tests.building import (
    NAN,
    at,
    make_input_df,
    rollup,
    side,
    make_snapshot,
    tick,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)
from tests.crashing import crash_after_write


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store")).create()


@pytest.fixture
def loaded_store(spark, store, odd_dir) -> Store:
    data = DataDirectory(spark, odd_dir)
    return store.import_history(data.ticks, data.rollups)


def read_rollup_measures(store: Store):
    return store.rollups.read().select(*ROLLUP_KEY, *MEASURES)


def test_a_load_keeps_levels_quarantines_whole_books_and_happens_once(store, tmp_path):
    deep = [(100.0 - level, 1.0) for level in range(12)]
    books = [make_snapshot(1, bids=deep)] * 2 + [
        make_snapshot(2, bids=deep, asks=[(NAN, 1)])
    ]
    source = f"{write_tables(tmp_path, book_snapshots=books)}/book_snapshots.parquet"
    with crash_after_write():
        ingest.ingest_snapshots(store, source)
    ingest.ingest_snapshots(store, source)
    ingest.ingest_snapshots(store, f"file://{source}/")
    ticks = decode_levels(store.ticks.read())
    assert collect_sorted_values(ticks, "tick_id", "source_id", "bids") == [
        (tick_id, 1, side(deep[:10])) for tick_id in (1, 2)
    ]
    assert collect_sorted_values(
        store.quarantine.read(), "source_id", "bids", "reason"
    ) == [(2, side(deep), "bad_level")]


def test_a_lone_file_is_loaded_by_several_tasks_and_ties_keep_their_order(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(shaping, "SMALLEST_SHARE_BYTES", 1)
    books = [make_snapshot(seq, seq % 20) for seq in reversed(range(100))]
    source = f"{write_tables(tmp_path, book_snapshots=books)}/book_snapshots.parquet"
    ingest.ingest_snapshots(store, source)
    assert len(store.ticks.read().inputFiles()) > 1
    assert collect_sorted_values(store.ticks.read(), "tick_id") == list(range(1, 101))
    in_order = [
        seq
        for _, _, seq in collect_sorted_values(
            store.ticks.read(), "ts", "tick_id", "source_id"
        )
    ]
    assert in_order == sorted(range(100), key=lambda seq: seq % 20)


def test_a_small_batch_makes_one_file(store, tmp_path):
    books = [make_snapshot(seq, seq) for seq in range(100)]
    source = f"{write_tables(tmp_path, book_snapshots=books)}/book_snapshots.parquet"
    ingest.ingest_snapshots(store, source)
    assert len(store.ticks.read().inputFiles()) == 1


def test_every_message_ends_up_as_a_tick_or_in_quarantine(store, odd_dir, odd_tables):
    for _ in range(2):
        ingest.ingest_feed_messages(store, f"{odd_dir}/feed_messages.parquet")
    messages = odd_tables["feed_messages"]
    refused = collect_rows(store.quarantine.read())
    accounted = collect_sorted_values(
        store.ticks.read(), "source_id"
    ) + collect_sorted_values(refused, "source_id")
    assert sorted(accounted) == collect_sorted_values(messages, "message_id")
    reasons = {row["payload"]: row["reason"] for row in refused}
    assert reasons["connection lost"] == reasons[None] == "malformed"
    assert reasons['{"type": "heartbeat"}'] == "one_sided"


def test_a_refresh_replaces_measures_but_keeps_the_rollups_id(spark, store):
    ticks = [tick(1, 59, mid=1), tick(2, 60, mid=2), tick(3, 500, mid=3)]
    rollups = [rollup(minute, rollup_id=10 + minute) for minute in range(3)]
    store.import_history(
        make_input_df(spark, "stored_ticks", ticks),
        make_input_df(spark, "stored_rollups", rollups),
    )
    for _ in range(2):
        upkeep.refresh_rollups(store, as_of=at(150))
        *old, new = collect_sorted_values(
            store.rollups.read(), "minute_bucket", "avg_micro_price", "rollup_id"
        )
        assert old == [(at(0), 100, 10), (at(60), 2, 11), (at(120), 100, 12)]
        assert new[:2] == (at(480), 3) and new[2] < 0


def test_ids_stay_unique_through_loads_and_backfills(loaded_store, odd_dir):
    ingest.ingest_snapshots(loaded_store, f"{odd_dir}/book_snapshots.parquet")
    ingest.ingest_feed_messages(loaded_store, f"{odd_dir}/feed_messages.parquet")
    upkeep.backfill_rollups(loaded_store, LAST_MAINTENANCE)
    for table, name in (
        (loaded_store.ticks, "tick_id"),
        (loaded_store.rollups, "rollup_id"),
    ):
        ids = collect_sorted_values(table.read(), name)
        assert len(set(ids) - {None}) == len(ids)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.ingest_snapshots,
        ingestion.ingest_feed_messages,
        ingestion.rejected_snapshots,
        storage.append_ticks,
    ],
    ids=lambda query: query.__name__,
)
def test_a_second_load_takes_the_new_files_once_despite_a_crash(
    spark, odd_tables, tmp_path, query
):
    data = tmp_path / "data"
    folder = str(tmp_path / "store")

    def land(part: int) -> str:
        feeds = {
            name: odd_tables[name][part::2]
            for name in ("book_snapshots", "feed_messages")
        }
        return write_tables(data, **feeds)

    write_tables(data, stored_ticks=[tick(1)], stored_rollups=[rollup(0)])
    query(spark, land(0), folder)
    earlier = set(data.rglob("*.parquet"))
    land(1)
    for file in set(data.rglob("*.parquet")) - earlier:
        os.utime(file, (at(0).timestamp(),) * 2)
    with crash_after_write():
        query(spark, str(data), folder)
    assert_same_rows(
        query(spark, str(data), folder), run_sql(get_reference_sql(query), str(data))
    )


def test_a_restart_after_a_purge_spares_the_half_purged_minute(
    spark, loaded_store, odd_dir
):
    for _ in range(2):
        upkeep.purge_store(loaded_store, LAST_MAINTENANCE)
        restarted = Store(spark, loaded_store.root).create()
        upkeep.backfill_rollups(restarted, LAST_MAINTENANCE)
        assert_same_rows(
            read_rollup_measures(restarted), run_sql(BACKFILL_AFTER_PURGE_SQL, odd_dir)
        )
        ticks = restarted.ticks.read().drop("source", "source_id")
        assert_same_rows(ticks, run_sql(PURGE_TICKS_SQL, odd_dir))


def test_the_archive_outlives_purges_and_follows_the_open_hour(spark, tmp_path):
    def archived(minutes: range) -> list[tuple]:
        rollups = make_input_df(
            spark, "stored_rollups", [rollup(minute) for minute in minutes]
        )
        hours = archive_hourly_rollups(rollups, str(tmp_path)).read()
        return collect_sorted_values(hours, "hour_start", "minute_count")

    for _ in range(2):
        assert archived(range(130)) == [(at(0), 60), (at(3600), 60), (at(7200), 10)]
    assert archived(range(90, 140)) == [(at(0), 60), (at(3600), 60), (at(7200), 20)]


@pytest.mark.parametrize(
    "write", [4, 5, 6], ids=["mid-load", "before rollups", "after rollups"]
)
def test_the_tracker_survives_a_crash(
    spark, loaded_store, odd_dir, odd_tables, tmp_path, configure, write
):
    configure(FILES_PER_BATCH_KEY, 1)
    for part in range(2):
        write_tables(tmp_path, book_snapshots=odd_tables["book_snapshots"][part::2])
    source = str(tmp_path / "book_snapshots.parquet")
    with crash_after_write(write):
        run_tracker(source, loaded_store, lambda: TRACKER_RESTART)
    restarted = Store(spark, loaded_store.root)
    later = TRACKER_RESTART + timedelta(minutes=50)
    run_tracker(source, restarted, lambda: later, stopped_at=RECORDING_END)
    assert_same_rows(read_rollup_measures(restarted), run_sql(TRACKER_RUN_SQL, odd_dir))
    survivors = f"""
        SELECT NULL AS source_id, ts FROM stored_ticks WHERE ts IS NULL
        UNION ALL SELECT seq, ts FROM {SNAPSHOT_TICKS} WHERE ts >= '2024-03-05 01:10:30+00'"""
    assert_same_rows(
        restarted.ticks.read().select("source_id", "ts"), run_sql(survivors, odd_dir)
    )


def test_the_tracker_follows_json_lines_and_stamps_books_without_a_time(
    store, tmp_path
):
    book = {"symbol": "A", "bids": [[100, 3]], "asks": [[101, 1]]}
    lines = [json.dumps(book | {"seq": 1, "timestamp": "2024-03-05T00:00:05Z"})]
    # Made up for the test: the last line is cut off.
    lines += [json.dumps(book | {"seq": 2}), '{"seq": 3, "bids": [[1']
    landed = tmp_path / "books.json"
    landed.write_text("\n".join(lines))
    os.utime(landed, (at(70).timestamp(),) * 2)
    run_tracker(str(landed), store, lambda: at(80), fmt="json")
    assert collect_sorted_values(store.ticks.read(), "source_id", "ts") == [
        (1, at(5)),
        (2, at(70)),
    ]
    assert collect_sorted_values(store.rollups.read(), "avg_micro_price") == [
        100.75,
        100.75,
    ]
    assert collect_sorted_values(store.quarantine.read(), "payload", "reason") == [
        (lines[2], "malformed")
    ]


def test_absurd_times_do_not_stop_the_tracker(store, tmp_path):
    # Made up for the test: valid times just outside the years that Python can hold.
    times = ["0000-01-01T00:00:00Z", "9999-12-31T23:00:00-05:00"]
    books = [
        {"symbol": "A", "timestamp": ts, "bids": [[1, 1]], "asks": [[2, 1]]}
        for ts in times
    ]
    (tmp_path / "books.json").write_text("\n".join(map(json.dumps, books)))
    run_tracker(str(tmp_path / "books.json"), store, lambda: at(0), fmt="json")
    assert (store.ticks.read().count(), store.rollups.read().count()) == (1, 1)


def test_a_late_tick_is_merged_into_its_minute_without_the_earlier_ticks(
    store, tmp_path
):
    source = str(tmp_path / "book_snapshots.parquet")
    write_tables(
        tmp_path,
        book_snapshots=[
            make_snapshot(1, 5),
            make_snapshot(2, 6),
            make_snapshot(3, 7, "B"),
        ],
    )
    run_tracker(source, store, lambda: at(10), stopped_at=at(7200))
    assert store.ticks.read().isEmpty()
    late = [make_snapshot(4, 8, bids=[(103, 1)], asks=[(104, 1)]), make_snapshot(5, 70)]
    write_tables(tmp_path, book_snapshots=late)
    run_tracker(source, store, lambda: at(7200))
    assert collect_sorted_values(
        read_rollup_measures(store), *ROLLUP_KEY, "avg_micro_price", "price_volatility"
    ) == [
        ("A", at(0), 101.5, pytest.approx(3**0.5)),
        ("A", at(60), 100.5, 0),
        ("B", at(0), 100.5, 0),
    ]


def test_an_idle_tracker_purges(store, tmp_path):
    now = [at(10)]
    source = f"{write_tables(tmp_path, book_snapshots=[make_snapshot(1, 5)])}/book_snapshots.parquet"
    query = start_tracker(
        source, store, lambda: now[0], every=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        assert store.ticks.periods()
        now[0], deadline = at(5 * 3600), time.monotonic() + 60
        while store.ticks.periods() and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    with store.writing:
        assert store.ticks.read().isEmpty()


def test_a_running_tracker_shows_the_open_minute_and_purges_on_time(store, tmp_path):
    now = [at(10)]
    write_tables(tmp_path, book_snapshots=[make_snapshot(1, 5)])
    source = str(tmp_path / "book_snapshots.parquet")
    query = start_tracker(
        source, store, lambda: now[0], every=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_values(store.rollups.read(), "minute_bucket") == [at(0)]
        now[0] = at(4000)
        write_tables(tmp_path, book_snapshots=[make_snapshot(2, 3999)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(store.ticks.read(), "tick_id") == [2]
    assert collect_sorted_values(store.rollups.read(), "minute_bucket") == [
        at(0),
        at(3960),
    ]
