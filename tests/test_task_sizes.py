"""Larger inputs increase task count rather than task size, without affecting results."""

import re
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.jobs.ingest import ingest_snapshots
from depthline.plans.shaping import BYTES_PER_TASK, estimate_task_count
from depthline.queries import (
    depth,
    ingestion,
    signals,
    get_reference_sql,
    storage,
    streams,
)
from depthline.sources.landed import DataDirectory
from depthline.sources.store import Store
from tests.building import rollup, make_snapshot, tick, write_tables
from tests.comparing import assert_same_rows, run_sql, collect_sorted_values
from tests.crashing import crash_after_write

NUM_ROWS = 1200
NUM_SPLITS = 40


def get_table_size_bytes(data_dir: Path, table: str) -> int:
    return sum(
        file.stat().st_size for file in (data_dir / f"{table}.parquet").iterdir()
    )


def get_max_group_size(df: DataFrame, group_key: Column) -> int:
    return max(
        collect_sorted_values(
            df.select(group_key.alias("group")).groupBy("group").count(), "count"
        )
    )


@pytest.fixture
def many_ticks(tmp_path, configure) -> str:
    """Return a data directory whose tick table far exceeds the per-task size limit."""
    ticks = [
        tick(
            n,
            7 * (n // 2),
            "AAB"[n % 3],
            mid=100 + n % 7,
            spread=n % 5,
            imbalance=n % 9 / 10,
        )
        for n in range(NUM_ROWS)
    ]
    data_dir = write_tables(tmp_path, stored_ticks=ticks)
    configure(
        BYTES_PER_TASK, get_table_size_bytes(tmp_path, "stored_ticks") // NUM_SPLITS
    )
    return data_dir


@pytest.fixture
def load_many_books(spark, tmp_path, configure) -> Callable[[Callable], Store]:
    """Return a function that runs a query on a snapshot file far above the per-task size limit."""
    books = [
        make_snapshot(
            seq, 7200 + seq % 400, asks=[(101 + seq % 7, 1)] if seq % 3 else []
        )
        for seq in reversed(range(NUM_ROWS))
    ]
    data_dir = write_tables(
        tmp_path,
        book_snapshots=books,
        stored_ticks=[tick(1)],
        stored_rollups=[rollup(0)],
    )
    configure(
        BYTES_PER_TASK,
        get_table_size_bytes(tmp_path, "book_snapshots") // (NUM_SPLITS // 2),
    )

    def run_and_verify(query: Callable) -> Store:
        store_dir = str(tmp_path / "store")
        assert_same_rows(
            query(spark, data_dir, folder=store_dir),
            run_sql(get_reference_sql(query), data_dir),
        )
        return Store(spark, store_dir)

    return run_and_verify


def test_trailing_statistics_are_sorted_in_small_partitions(spark, many_ticks):
    query = signals.trailing_tick_stats
    stats = query(spark, many_ticks)
    assert get_max_group_size(stats, F.spark_partition_id()) < NUM_ROWS / 10
    assert_same_rows(stats, run_sql(get_reference_sql(query), many_ticks))


def test_level_changes_are_computed_in_small_partitions(spark, many_ticks):
    query = depth.level_changes
    changes = query(spark, many_ticks)
    # The first tick of each minute is compared with its predecessor in a per-symbol partition.
    assert get_max_group_size(changes, F.spark_partition_id()) < changes.count() / 5
    assert_same_rows(changes, run_sql(get_reference_sql(query), many_ticks))


def test_forward_moves_are_looked_up_in_small_partitions(spark, many_ticks, capsys):
    query = signals.imbalance_forward_moves
    moves = query(spark, many_ticks)
    moves.explain()
    # AQE would coalesce the partitions unless the partition count is set explicitly.
    repartition_pattern = r"hashpartitioning\(_slice.*, (\d+)\), REPARTITION_BY_NUM"
    assert (
        min(
            map(int, re.findall(repartition_pattern, capsys.readouterr().out)),
            default=0,
        )
        >= NUM_SPLITS
    )
    assert_same_rows(moves, run_sql(get_reference_sql(query), many_ticks))


def test_joins_and_sources_of_unknown_size_do_not_inflate_task_count(spark, many_ticks):
    ticks = DataDirectory(spark, many_ticks).ticks
    assert NUM_SPLITS <= estimate_task_count(ticks) <= NUM_SPLITS + 1
    assert estimate_task_count(ticks.join(ticks, "tick_id")) <= 2 * estimate_task_count(
        ticks
    )
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    assert estimate_task_count(unknown_size_df) == 1


def test_large_append_uses_small_partitions_and_preserves_id_order(load_many_books):
    ticks = (
        load_many_books(storage.append_ticks).ticks.read().filter("source IS NOT NULL")
    )
    assert get_max_group_size(ticks, F.input_file_name()) < NUM_ROWS / 10
    valid_seqs = [seq for seq in range(NUM_ROWS) if seq % 3]
    assert collect_sorted_values(ticks, "tick_id") == list(
        range(2, 2 + len(valid_seqs))
    )
    ordered_seqs = [
        seq for _, _, seq in collect_sorted_values(ticks, "ts", "tick_id", "source_id")
    ]
    assert ordered_seqs == sorted(valid_seqs, key=lambda seq: seq % 400)


def test_large_batch_is_ingested_idempotently_in_small_partitions(load_many_books):
    for _ in range(2):
        store = load_many_books(ingestion.ingest_snapshots)
    assert get_max_group_size(store.ticks.read(), F.input_file_name()) < NUM_ROWS / 10


def test_large_batch_is_quarantined_in_small_partitions(load_many_books):
    store = load_many_books(ingestion.rejected_snapshots)
    assert (
        get_max_group_size(store.quarantine.read(), F.input_file_name()) < NUM_ROWS / 20
    )


def test_large_micro_batch_is_written_in_small_partitions(load_many_books):
    store = load_many_books(streams.stream_ticks)
    assert get_max_group_size(store.ticks.read(), F.input_file_name()) < NUM_ROWS / 10


def test_tracker_processes_backlog_in_small_partitions(load_many_books):
    store = load_many_books(storage.tracker_run)
    assert get_max_group_size(store.ticks.read(), F.input_file_name()) < NUM_ROWS / 10


def test_row_group_spanning_many_splits_is_ingested_in_small_partitions(
    load_many_books, configure
):
    configure("spark.sql.files.maxPartitionBytes", 512)
    store = load_many_books(ingestion.ingest_snapshots)
    assert get_max_group_size(store.ticks.read(), F.input_file_name()) < NUM_ROWS / 10


def test_row_group_spanning_many_splits_is_quarantined_in_small_partitions(
    load_many_books, configure
):
    configure("spark.sql.files.maxPartitionBytes", 512)
    store = load_many_books(ingestion.rejected_snapshots)
    assert (
        get_max_group_size(store.quarantine.read(), F.input_file_name()) < NUM_ROWS / 20
    )


def test_lines_without_seq_symbol_or_timestamp_are_quarantined_in_small_partitions(
    spark, tmp_path, configure
):
    # Synthetic corrupt feed lines.
    lines = sorted(f"connection lost, attempt {n}" for n in range(NUM_ROWS))
    source = tmp_path / "snapshots.jsonl"
    source.write_text("\n".join(lines))
    configure(BYTES_PER_TASK, source.stat().st_size // (NUM_SPLITS // 4))
    store = Store(spark, str(tmp_path / "store"))
    ingest_snapshots(store, str(source), "json")
    rejected_df = store.quarantine.read()
    assert get_max_group_size(rejected_df, F.input_file_name()) < NUM_ROWS / 10
    assert collect_sorted_values(rejected_df, "payload", "reason") == [
        (line, "malformed") for line in lines
    ]


def test_skewed_files_are_streamed_in_small_partitions_despite_crash(
    spark, tmp_path, configure
):
    books = [
        make_snapshot(seq, seq, asks=[(101, 1)] if seq % 3 else [])
        for seq in range(NUM_ROWS)
    ]
    data_dir = write_tables(tmp_path, book_snapshots=books)
    for duplicate in books[:NUM_SPLITS]:
        write_tables(tmp_path, book_snapshots=[duplicate])
    configure("spark.sql.files.maxPartitionBytes", 1 << 20)
    configure(
        BYTES_PER_TASK,
        get_table_size_bytes(tmp_path, "book_snapshots") // (NUM_SPLITS // 2),
    )
    store = Store(spark, str(tmp_path / "store")).create()
    query = streams.stream_ticks
    with crash_after_write():
        query(spark, data_dir, folder=store.root)
    assert_same_rows(
        query(spark, data_dir, folder=store.root),
        run_sql(get_reference_sql(query), data_dir),
    )
    assert get_max_group_size(store.ticks.read(), F.input_file_name()) < NUM_ROWS / 10


def test_tracker_processes_identical_timestamps_in_order_and_in_small_partitions(
    spark, tmp_path, configure
):
    books = [
        make_snapshot(seq, 7200, asks=[(101 + seq % 7, 1)], received=7200 + seq / 10)
        for seq in reversed(range(NUM_ROWS))
    ]
    data_dir = write_tables(
        tmp_path,
        book_snapshots=books,
        stored_ticks=[tick(1)],
        stored_rollups=[rollup(0)],
    )
    configure(
        BYTES_PER_TASK,
        get_table_size_bytes(tmp_path, "book_snapshots") // (NUM_SPLITS // 2),
    )
    store = Store(spark, str(tmp_path / "store"))
    query = storage.tracker_run
    assert_same_rows(
        query(spark, data_dir, folder=store.root),
        run_sql(get_reference_sql(query), data_dir),
    )
    ticks = store.ticks.read()
    assert get_max_group_size(ticks, F.input_file_name()) < NUM_ROWS / 10
    assert collect_sorted_values(ticks, "tick_id", "source_id") == list(
        enumerate(range(NUM_ROWS), start=2)
    )
