"""Tests for reading landed feeds and writing exports."""

import json

import pytest
from pyspark.errors import AnalysisException

from depthline.jobs.exports import export
from depthline.operators.depth import decode_levels
from depthline.session import (
    CHECKPOINT_DIR_KEY,
    make_scratch_path,
    get_shared_scratch_dir,
)
from depthline.sources.feeds import merge_feeds, read_books, read_message_books
from tests.building import at, make_input_df, side, make_snapshot, tick, write_tables
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values


def test_messages_are_read_from_json_lines(spark, tmp_path):
    book = {
        "timestamp": "2024-03-05T02:00:01+02:00",
        "bids": [[1, 2, 9]],
        "asks": [[3.5, 4]],
    }
    # Synthetic test data: the second payload and the last line are truncated.
    lines = [
        {
            "message_id": message_id,
            "symbol": "A",
            "received_at": at(9).isoformat(),
            "payload": payload,
        }
        for message_id, payload in enumerate(
            [json.dumps(book), json.dumps(book)[:-9], "{}"]
        )
    ]
    (tmp_path / "feed.json").write_text(
        "\n".join([*map(json.dumps, lines), '{"message_'])
    )
    books = read_message_books(spark, str(tmp_path), "json")
    assert collect_sorted_values(
        books, "source_id", "ts", "bids", "asks", "malformed"
    ) == [
        (None, None, None, None, True),
        (0, at(1), side([(1, 2)]), side([(3.5, 4)]), False),
        (1, None, None, None, True),
        (2, None, None, None, False),
    ]
    assert '{"message_' in collect_sorted_values(books, "payload")


def test_single_symbol_feeds_are_tagged_when_merged(spark, tmp_path):
    write_tables(tmp_path, book_snapshots=[make_snapshot(1, symbol=None)] * 2)
    feed = read_books(spark, str(tmp_path / "book_snapshots.parquet"))
    merged_df = merge_feeds(feed, by_symbol={"A": feed, "B": feed})
    assert collect_sorted_values(merged_df, "symbol") == [
        None,
        None,
        "A",
        "A",
        "B",
        "B",
    ]


def test_decode_levels_accepts_array_columns(spark):
    mixed_types_df = spark.createDataFrame(
        [([[1, 2]], side([(3.0, 4.0)]))],
        "bids array<array<int>>, asks array<struct<price:double,size:double>>",
    )
    assert collect_rows(decode_levels(mixed_types_df)) == [
        {"bids": side([(1, 2)]), "asks": side([(3, 4)])}
    ]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_export_round_trips_and_does_not_overwrite(spark, tmp_path, fmt):
    rows = [tick(1, 0.000001, " A "), tick(2, None, "", bids=None, asks='[\n"x"]')]
    ticks = make_input_df(spark, "stored_ticks", rows)
    assert_same_rows(export(ticks, str(tmp_path / "out"), fmt), ticks)
    with pytest.raises(AnalysisException, match="already exists"):
        export(ticks, str(tmp_path / "out"), fmt)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = make_scratch_path(spark, "job")
    second = make_scratch_path(spark, "job")
    assert first != second
    assert first.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_shared_scratch_dir(spark)
    )


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_scratch_dir(spark)
