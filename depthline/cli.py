"""The command line: ``python -m depthline <command> ...``."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from depthline import schemas
from depthline.jobs import ingest, upkeep
from depthline.jobs.exports import export
from depthline.operators.history import recent_rollups
from depthline.operators.latest import (
    DEFAULT_LIMIT,
    DEFAULT_SYMBOL,
    MAX_LIMIT,
    latest_ticks,
)
from depthline.operators.presentation import rollup_payload, tick_payload
from depthline.queries import get_query_catalog
from depthline.session import build_session
from depthline.sources.landed import DataDirectory, read_landed
from depthline.sources.store import Store
from depthline.sources.table import Table
from depthline.streaming.latest import DELIVERIES, broadcast_ticks
from depthline.streaming.tracker import run_tracker, utc_now


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("depthline").setLevel(logging.INFO)
    options.run(options)


def _track(options: argparse.Namespace) -> None:
    """Follow a folder of snapshots and keep a store's ticks and rollups current."""
    store = _open_store(options)
    if options.every:
        # The tracker may be stopped at any point, so Ctrl-C can simply end the process.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
    run_tracker(options.source, store, every=options.every, fmt=options.format)


def _publish(options: argparse.Namespace) -> None:
    """Follow a store's ticks and write each listener's messages to its delivery table."""
    store = _open_store(options)
    if options.every:
        signal.signal(signal.SIGINT, signal.SIG_DFL)
    broadcast_ticks(
        DataDirectory(store.spark, store.root).follow_ticks(),
        partial(
            read_landed,
            store.spark,
            options.subscriptions,
            schemas.SUBSCRIPTIONS_SCHEMA,
        ),
        Table(store.spark, f"{store.root}/deliveries", DELIVERIES),
        f"{store.root}/checkpoints/publisher",
        options.every,
    ).awaitTermination()


def _ingest(options: argparse.Namespace) -> None:
    """Load the new files of snapshots or raw messages at a path into a store."""
    load = ingest.ingest_feed_messages if options.messages else ingest.ingest_snapshots
    load(_open_store(options), options.source, options.format)


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild recent rollups from the stored ticks."""
    upkeep.backfill_rollups(_open_store(options), options.as_of, options.lookback)


def _purge(options: argparse.Namespace) -> None:
    """Remove expired rows, and print the paths that are no longer in use."""
    store = _open_store(options)
    upkeep.purge_store(store, options.as_of)
    for table in store.tables.values():
        for folder in table.leftovers():
            print(folder)


def _latest(options: argparse.Namespace) -> None:
    """Print a symbol's newest ticks as JSON lines, newest first."""
    ticks = latest_ticks(
        _open_store(options).ticks.read(), options.symbol, options.limit
    )
    if not _print_json_lines(ticks.withColumn("line", tick_payload())):
        sys.exit(f"no ticks for {options.symbol}")


def _rollups(options: argparse.Namespace) -> None:
    """Print a symbol's last sixty rollups as JSON lines, oldest first."""
    rollups = recent_rollups(_open_store(options).rollups.read(), options.symbol)
    _print_json_lines(rollups.withColumn("line", rollup_payload()))


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a data folder or store, and write its result or show some rows."""
    query = get_query_catalog()[options.name]
    clock = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(), options.data_dir, **clock)
    if options.out:
        export(result, options.out, options.format)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_query_catalog().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "depthline", description="Market-depth analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    track = command(_track, "source", "store")
    for running in (track, command(_publish, "store", "subscriptions")):
        running.add_argument(
            "--every", type=_seconds, metavar="SECONDS", help="keep on polling"
        )

    load = command(_ingest, "source", "store")
    load.add_argument(
        "--messages", action="store_true", help="the rows hold raw JSON payloads"
    )

    backfill = command(_backfill, "store")
    purge = command(_purge, "store")
    backfill.add_argument(
        "--lookback", type=_seconds, metavar="SECONDS", default="3600"
    )

    latest = command(_latest, "store")
    latest.add_argument("--symbol", default=DEFAULT_SYMBOL)
    latest.add_argument("--limit", type=_limit, default=DEFAULT_LIMIT)

    command(_rollups, "store").add_argument("--symbol", required=True)

    query = command(_query)
    query.add_argument("name", choices=get_query_catalog(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--out", help="a new folder for the result")
    query.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )

    command(_list)

    for reading in (track, load):
        reading.add_argument("--format", choices=["parquet", "json"], default="parquet")
    for timed in (backfill, purge, query):
        timed.add_argument(
            "--as-of", type=_instant, default=utc_now(), metavar="ISO_TIME"
        )
    return parser


def _open_store(options: argparse.Namespace) -> Store:
    return Store(build_session(), options.store).create()


def _print_json_lines(answer: DataFrame) -> int:
    """Print the lines of one symbol's answer, a hundred at most, and return their number."""
    lines = answer.orderBy("position").select("line").collect()
    for (line,) in lines:
        print(line)
    return len(lines)


def _limit(text: str) -> int:
    if not text.isdecimal() or not 1 <= int(text) <= MAX_LIMIT:
        raise argparse.ArgumentTypeError(
            f"must be a whole number from 1 to {MAX_LIMIT}"
        )
    return int(text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
