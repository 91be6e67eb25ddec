"""Store jobs avoid redundant scans and recomputation."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from depthline.jobs import ingest
from depthline.operators.ticks import tick_metrics
from depthline.queries import storage, streams
from depthline.session import concurrently
from depthline.sources.feeds import parse_snapshot_books
from depthline.sources.store import TICK_TABLE, Store
from depthline.sources.table import LoadId, Table
from depthline.streaming.tracker import run_tracker
from tests.building import at, make_input_df, rollup, make_snapshot, tick, write_tables
from tests.comparing import collect_sorted_values


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store")).create()


@pytest.fixture
def files_consulted(spark, monkeypatch) -> list[str]:
    """Record the input files of every DataFrame collected during the test."""
    files, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def record_and_collect(df):
        files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_and_collect)
    return files


def test_books_are_validated_once_before_concurrent_writes(spark, store, monkeypatch):
    books_read = spark.sparkContext.accumulator(0)
    counts_before_write = []

    def count_read(symbol):
        books_read.add(1)
        return symbol

    def record_and_write(*args):
        counts_before_write.append(books_read.value)
        return concurrently(*args)

    monkeypatch.setattr(ingest, "concurrently", record_and_write)
    snapshots = make_input_df(
        spark,
        "book_snapshots",
        [make_snapshot(1), make_snapshot(2), make_snapshot(3, asks=[])],
    )
    books = parse_snapshot_books(
        snapshots.withColumn("symbol", F.udf(count_read)("symbol"))
    )
    ingest.ingest_books(store, books, LoadId("feed"))
    assert counts_before_write == [books_read.value] == [3]


def test_streamed_ticks_get_consecutive_ids_without_being_read_back(
    spark, store, tmp_path, files_consulted
):
    batches = [
        [
            make_snapshot(1),
            make_snapshot(1),
            make_snapshot(None, None, received=5),
            make_snapshot(2, symbol=None),
        ],
        [make_snapshot(3, bids=None)],
        [],
        [make_snapshot(4, None)],
    ]
    for books in batches:
        streams.stream_ticks(
            spark, write_tables(tmp_path, book_snapshots=books), store.root
        )
    id_pairs = collect_sorted_values(store.ticks.read(), "tick_id", "source_id")
    assert id_pairs == [(1, None), (2, 1), (3, 1), (4, 4)]
    assert collect_sorted_values(store.quarantine.read(), "source_id") == [2, 3]
    assert store.ticks.next_serial == 5
    assert not [file for file in files_consulted if store.root in file]


def test_appended_tick_ids_start_after_max_external_id(spark, store):
    for tick_id in (None, 41, 7):
        store.ticks.append(make_input_df(spark, "stored_ticks", [tick(tick_id)]))
    books = parse_snapshot_books(
        make_input_df(spark, "book_snapshots", [make_snapshot(1), make_snapshot(2)])
    )
    for _ in range(2):
        appended = ingest.append_ticks(store, tick_metrics(books), LoadId("feed"))
        assert collect_sorted_values(appended.rows, "tick_id") == [42, 43]
        assert store.ticks.next_serial == 44


def test_compaction_and_expiry_preserve_next_id_without_rereading_ticks(
    spark, tmp_path, files_consulted
):
    table = Table(spark, str(tmp_path), replace(TICK_TABLE, max_writes=1))
    for tick_id, second in enumerate([40, 50, 4000, None, 10], start=1):
        table.append(
            make_input_df(spark, "stored_ticks", [tick(tick_id, second)]),
            next_serial=tick_id + 1,
        )
    assert len(table.read().inputFiles()) == 4
    table.expire(at(30))
    assert collect_sorted_values(table.read(), "tick_id") == [1, 2, 3, 4]
    assert table.next_serial == 6
    assert not files_consulted


def test_tracker_merge_scans_ticks_and_rollups_once_each(
    store, tmp_path, configure, monkeypatch, capsys, files_consulted
):
    source = f"{write_tables(tmp_path, book_snapshots=[make_snapshot(1, 5)])}/book_snapshots.parquet"
    run_tracker(source, store, lambda: at(10), stopped_at=at(7200))
    write_tables(tmp_path, book_snapshots=[make_snapshot(2, 6)])
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    configure("spark.sql.adaptive.enabled", False)
    run_tracker(source, store, lambda: at(7200))
    assert collect_sorted_values(
        store.rollups.read(), "tick_count", "last_tick_id"
    ) == [(2, 2)]
    assert plans[-1].count("FileScan") == 2
    assert "InMemoryTableScan" not in plans[-1]
    assert not [file for file in files_consulted if store.root in file]


def test_tracker_counts_duplicates_and_preserves_irregular_and_older_rollups(
    spark, store, tmp_path
):
    rollups = [
        rollup(100, price=1),
        rollup(100, price=2),
        rollup(100, symbol=None, price=3),
        *[rollup(101, price=4)] * 2,
        rollup(-45, price=5),
        rollup(-90, price=6),
    ]
    books = [
        *[make_snapshot(1, 6060)] * 2,
        make_snapshot(2, None, bids=[(103, 1)], asks=[(104, 1)], received=6061),
        make_snapshot(3, None),
        make_snapshot(4, 6000, symbol=None),
        make_snapshot(5, -45 * 60),
        make_snapshot(6, -90 * 60),
    ]
    data_dir = write_tables(
        tmp_path, book_snapshots=books, stored_ticks=[], stored_rollups=rollups
    )
    storage.tracker_run(spark, data_dir, folder=store.root)
    write_tables(tmp_path, book_snapshots=[make_snapshot(7, 6000, asks=[])])
    result_df = storage.tracker_run(spark, data_dir, folder=store.root)
    assert collect_sorted_values(
        result_df, "minute_bucket", "symbol", "avg_micro_price"
    ) == [
        (at(-90 * 60), "A", 6),
        (at(-45 * 60), "A", 5),
        (at(6000), None, 3),
        (at(6000), "A", 1),
        (at(6000), "A", 2),
        (at(6060), "A", 101.5),
    ]
