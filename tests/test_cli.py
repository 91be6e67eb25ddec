"""End-to-end CLI tests, from snapshot ingestion to printed query results."""

import json

import pytest

from depthline import cli
from tests.building import make_snapshot, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> list[str]:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_ingest_backfill_serve_and_purge(run, tmp_path):
    snapshots = [
        make_snapshot(seq, 50 * seq, "BTC/USD", bids=[(100 - seq, 1)])
        for seq in range(3)
    ]
    write_tables(tmp_path, book_snapshots=snapshots)
    store = tmp_path / "store"
    run("ingest", tmp_path / "book_snapshots.parquet", store)
    run("backfill", store, "--as-of", "2024-03-05T00:02:00")

    latest_messages = map(json.loads, run("latest", store, "--limit", 2))
    assert [message["best_bid"] for message in latest_messages] == [98, 99]
    rollups = map(json.loads, run("rollups", store, "--symbol", "BTC/USD"))
    assert [rollup["max_spread"] for rollup in rollups] == [2, 3]

    dashboard_lines = run(
        "query", "live_dashboard", store, "--as-of", "2024-03-05T00:01:41"
    )
    assert any("$99.50" in line and "OK" in line for line in dashboard_lines)
    assert any("3.0000" in line for line in run("query", "history_dashboard", store))

    write_tables(tmp_path, subscriptions=[{"subscriber_id": 1, "symbol": "BTC/USD"}])
    run("publish", store, tmp_path / "subscriptions.parquet")
    assert len(list((store / "deliveries").rglob("*.parquet"))) == 1

    unused_paths = run("purge", store, "--as-of", "2024-03-05T03:00:00+01:00")
    assert (
        sum(path.startswith(str(store / "ticks" / "data")) for path in unused_paths)
        == 1
    )
    with pytest.raises(SystemExit, match="no ticks"):
        run("latest", store)


def test_named_queries_are_listed_and_exported(spark, run, odd_dir, tmp_path):
    assert any(line.startswith("feed_health ") for line in run("list"))
    run(
        "query",
        "feed_health",
        odd_dir,
        "--out",
        tmp_path / "health",
        "--format",
        "json",
    )
    assert (
        spark.read.json(str(tmp_path / "health")).filter("symbol = 'NONE/USD'").count()
        == 1
    )
