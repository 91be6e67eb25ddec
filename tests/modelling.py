"""Plain Python helpers for computing expected results that SQL cannot express."""

import json
import math
from collections import defaultdict

from depthline.queries.sql_parts import newest_ticks
from depthline.schemas import METRICS
from tests.comparing import collect_rows, run_sql


def group_rows(rows: list[dict], *key: str) -> dict:
    """Group rows by the key columns, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]
        ].append(row)
    return groups


def get_tick_histories(ticks: list[dict]) -> dict[str, list[dict]]:
    """Return each symbol's ticks in chronological order, excluding null timestamps."""
    timestamped_ticks = (row for row in ticks if row["ts"] is not None)
    return group_rows(
        sorted(timestamped_ticks, key=lambda row: (row["ts"], row["tick_id"])), "symbol"
    )


def is_finite_side(levels: list) -> bool:
    """Return whether every level has a finite price and size."""
    values = (
        value for level in levels for value in (level.values() if level else [None])
    )
    return all(value is not None and math.isfinite(value) for value in values)


def build_expected_message(tick: dict) -> dict:
    """Build the parsed message a subscriber should receive for a tick."""

    def try_parse_json(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return None

    return {
        "timestamp": tick["ts"].isoformat(),
        **{name: float(tick[name]) for name in METRICS},
        "bids": try_parse_json(tick["bids"]),
        "asks": try_parse_json(tick["asks"]),
    }


def get_expected_last_messages(data_dir: str) -> list[tuple]:
    """Return (subscriber_id, tick_id, message) for each open subscription's latest tick."""
    statement = f"""
        SELECT DISTINCT * FROM subscriptions JOIN {newest_ticks(1)} USING (symbol)
        WHERE closed_at IS NULL ORDER BY subscriber_id"""
    rows = collect_rows(run_sql(statement, data_dir))
    return [
        (row["subscriber_id"], row["tick_id"], build_expected_message(row))
        for row in rows
    ]
