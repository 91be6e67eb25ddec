"""A small market dataset covering every data quality issue the input tables may contain.

All data is synthetic, including the malformed JSON and timestamp strings. Rows are skewed towards
one symbol, and timestamps are coarse-grained so that ties and exact boundary values are common.
"""

import json
import random
from datetime import timedelta, timezone

from tests.building import INFINITY, NAN, at, exact, rollup, make_snapshot, tick

SYMBOLS = ["BTC/USD", "ETH/USD", "btc/usd", "BTC/USD ", "Ünï/€", "𝔹/USD"]
SYMBOL_WEIGHTS = [10, 4, 2, 1, 1, 1]

EDGE_CASE_SIDE_TEXTS = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    "{}",
    '"[[1, 2]]"',
    "[[1, 2]",
    "[[1, 2]] x",
    "[[1, 2]], [[3, 4]]",
    '[["1", "2"]]',
    "[[1, null]]",
    "[[1, 2], null]",
    "[[1]]",
    "[[1, 2, 3]]",
    "[1, 2]",
    "[[01, 2]]",
    "\n[ [1e2 ,\t2.50E-1 ] , [-1,0] ]\r\n",
    "[[100, 1], [100.0, 2], [99, 0], [100, 4]]",
    "[[0.0, 1], [-0.0, 2]]",
    "[[98, 1], [100, 2], [99, 3]]",
    "[[100.000000004, 1.000000005], [100.000000001, 1]]",
    json.dumps([[200 - level, 1] for level in range(40)]),
]

EDGE_CASE_SIDES = [
    None,
    [],
    [None],
    [(100, 1), None],
    [(None, 1)],
    [(100, None)],
    [(NAN, 1)],
    [(100, INFINITY)],
    [(-INFINITY, 1), (99, 1)],
    [(0, 0)],
    [(-5, -1)],
    [(1e10, 1)],
    [(100, 1e300)],
    [(98, 1), (100, 2), (98, 3), (99, 4)],
    [(100 - level, 1) for level in range(10)] + [(NAN, None)],
    [(100 + level / 1000, 0.5) for level in range(1200)],
]

EDGE_CASE_TIMESTAMP_TEXTS = [
    None,
    "",
    "pending",
    "2024-03-05",
    "2024-03-05 00:00:00Z",
    " 2024-03-05T00:00:00Z",
    "2024-03-05T00:00:00Z\n",
    "2024-02-30T00:00:00Z",
    "2024-03-05T24:00:00",
    "2024-03-05T00:00:00.1234567Z",
    "2024-03-05T00:00:00+01",
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "{}",
    "connection lost",
    '{"type": "heartbeat"}',
    '{"bids": null, "asks": [[1, 2]]}',
    '{"bids": [], "asks": []}',
    '{"bids": [[1, 2]], "asks": [[3, 4]]',
    '{"bids": [[1, 2]], "asks": [[3, 4]]} {}',
    '{"bids": [[1, 2]], "asks": [[3, 4]]}, 5]',
    '{"bids": "[[1, 2]]", "asks": [[3, 4]]}',
    '{"bids": [["1", 2]], "asks": [[3, 4]]}',
    '{"bids": [[1]], "asks": [[3, 4]]}',
    '{"bids": [[1, null]], "asks": [[3, 4]]}',
    "{'bids': [[1, 2]], 'asks': [[3, 4]]}",
    '[{"bids": [[1, 2]], "asks": [[3, 4]]}]',
    '{"bids": [[1, 2, 9]], "asks": [[3e0, 4, 9, 9]], "timestamp": 1709600000}',
    ' {"book": {"bids": 1}, "asks": [ [3, 4] ], "symbol": "X",\n"bids": [[1, 2]]} ',
    '{"bids": [[1, 2]], "asks": [[3, 4]], "nonce": NaN}',
    '{"bids": [[1, 2]], "asks": [[3, 4]], "nonce": 1, "nonce": 2, "_seal": "x"}',
    '{"bids": [[1, 2]], "asks": [[3, 4]], "Bids": 0, "timestamp": {"zone": "Z"}}',
    '{"bids": [[1e12, 2]], "asks": [[3, 4]]}',
]


def generate_edge_case_market(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    return {
        "stored_ticks": ticks,
        "stored_rollups": _generate_rollups(rng),
        "book_snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
        "feed_messages": _add_duplicates(rng, _generate_messages(rng)),
        "subscriptions": _add_duplicates(rng, _generate_subscriptions(rng)),
        "socket_events": _add_duplicates(rng, _generate_reports(rng, ticks)),
        "api_requests": _generate_requests(rng),
        "watchlist": [
            {"symbol": symbol, "menu_order": index}
            for index, symbol in enumerate(["BTC/USD", "ETH/USD", "NONE/USD"])
        ],
    }


def _random_symbol(rng: random.Random, *extra_symbols: str | None) -> str | None:
    return rng.choices(
        [*SYMBOLS, *extra_symbols], SYMBOL_WEIGHTS + [1] * len(extra_symbols)
    )[0]


def _random_offset_seconds(rng: random.Random) -> float:
    """Return a random offset from midnight, clustered around cutoffs and hour boundaries."""
    centre = rng.choice([-3600, -1800, -1770, 0, 0, 1740, 1830])
    return centre + rng.choice([0.05, 1, 5]) * rng.randint(-20, 20)


def _levels(
    rng: random.Random, best_price: float, step: float
) -> list[tuple[float, float]]:
    depth = rng.choice([1, 3, 10, 10, 10])
    return [
        (round(best_price + step * level, 4), rng.randint(0, 40) / 8)
        for level in range(depth)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 3)


def _format_random_iso(rng: random.Random, ts) -> str:
    if ts is None or rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TIMESTAMP_TEXTS)
    local_iso = ts.astimezone(
        timezone(timedelta(minutes=rng.choice([330, -480])))
    ).isoformat()
    naive_iso = ts.replace(tzinfo=None).isoformat()
    return rng.choice(
        [
            naive_iso,
            f"{naive_iso}Z",
            f"{naive_iso}z",
            local_iso,
            local_iso[:-3] + local_iso[-2:],
        ]
    )


def _generate_ticks(rng: random.Random) -> list[dict]:
    ticks = []
    for tick_id in rng.sample(range(-100, 5000), 900):
        mid = rng.choice([100, 100, 100, 100.05, 100.1, 99.9, 101.005, 0])
        spread = rng.choice([0.02, 0.02, 0.02, 0.02, 0.04, 0.1, 0, -0.00004, 0.9])
        sides = {
            name: (
                json.dumps(_levels(rng, mid + step, step))
                if rng.random() < 0.85
                else rng.choice(EDGE_CASE_SIDE_TEXTS)
            )
            for name, step in (("bids", -0.01), ("asks", 0.01))
        }
        ticks.append(
            tick(
                tick_id,
                _random_offset_seconds(rng) if rng.random() < 0.97 else None,
                _random_symbol(rng),
                mid,
                spread,
                rng.choice(
                    [-1, -0.5, -0.2, -0.0004, 0, 0.0005, 0.2, 0.4999, 0.5, 1, 1.5]
                ),
                micro=exact(mid) + exact(rng.choice([-0.005, 0, "0.00000001", 0.005])),
                **sides,
            )
        )
    unchanged_ticks = [tick(8000 + i, -9000 + 25 * i, "ETH/USD") for i in range(6)]
    return [
        *ticks,
        *unchanged_ticks,
        tick(9000, None, "UNTIMED"),
        tick(9001, 7, "ONCE"),
    ]


def _generate_rollups(rng: random.Random) -> list[dict]:
    minutes = [
        *range(-1412, -1407),
        *range(-1312, -1307),
        *range(-150, -60),
        *range(-35, 31),
    ]
    market_factor = {minute: rng.randint(-40, 40) for minute in minutes}
    rows = [rollup(minute, "FLAT") for minute in range(-140, -100)] + [
        rollup(3, "ONCE")
    ]
    for index, symbol in enumerate(SYMBOLS):
        for minute in rng.sample(minutes, len(minutes) - 15 * index):
            price = (
                100 + (market_factor[minute] * (index % 3 > 0) + rng.randint(-9, 9)) / 8
            )
            rows.append(
                rollup(
                    minute,
                    symbol,
                    price if rng.random() < 0.97 else 0,
                    volatility=rng.choice([0, 0.00005, 0.25, 0.5, 2]),
                    spread=rng.choice([-0.00004, 0, 0.02, 0.02, 0.5]),
                    imbalance=rng.choice([-0.3, -0.0001, 0, 0.25, 0.8]),
                )
            )
    return [row | {"rollup_id": rollup_id} for rollup_id, row in enumerate(rows)]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for seq in range(400):
        received_offset = rng.choice([1860, 3600, 4230, 7800]) + rng.randint(0, 30)
        delay = rng.choice([0, 0, 0, 0.5, -3, 60, 90, 3700, None])
        bids, asks = (
            (
                _levels(rng, best_price, step)
                if rng.random() < 0.8
                else rng.choice(EDGE_CASE_SIDES)
            )
            for best_price, step in (
                (100, -0.01),
                (rng.choice([99.99, 100, 100.01, 100.04]), 0.01),
            )
        )
        symbol = _random_symbol(rng, None, "", "𝔹" * 20, "X" * 21)
        sent_offset = None if delay is None else received_offset - delay
        rows.append(
            make_snapshot(seq, sent_offset, symbol, bids, asks, received_offset)
        )
    return [*rows, make_snapshot(400, 1900, "BTC/USD")]


def _generate_messages(rng: random.Random) -> list[dict]:
    books = [
        {
            "timestamp": _format_random_iso(rng, at(1850 + i / 7)),
            "bids": _levels(rng, 100, -0.01) * 2,
            "asks": _levels(rng, 100.02, 0.01),
        }
        for i in range(120)
    ]
    return [
        {
            "message_id": i,
            "symbol": (
                "ETH/USD"
                if payload in EDGE_CASE_PAYLOADS
                else _random_symbol(rng, None, "X" * 21)
            ),
            "received_at": at(1900 + i),
            "payload": payload,
        }
        for i, payload in enumerate([*EDGE_CASE_PAYLOADS, *map(json.dumps, books)])
    ]


def _generate_subscriptions(rng: random.Random) -> list[dict]:
    rows = []
    for subscriber_id in range(90):
        opened_offset = _random_offset_seconds(rng)
        duration = rng.choice([None, -1, 0, 0.05, 5, 60, 4000])
        rows.append(
            {
                "subscriber_id": subscriber_id,
                "symbol": _random_symbol(rng, "", "UNTIMED"),
                "opened_at": at(opened_offset),
                "closed_at": None if duration is None else at(opened_offset + duration),
            }
        )
    return rows


def _generate_reports(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = []
    for report_id, tick_row in enumerate(rng.choices(ticks[:900], k=300)):
        delay = timedelta(seconds=rng.choice([0.0009, 0.2, 5, 5.001, -5, -5.001, 70]))
        rows.append(
            {
                "report_id": report_id,
                "subscriber_id": SYMBOLS.index(tick_row["symbol"]),
                "symbol": tick_row["symbol"],
                "kind": rng.choices(
                    ["message", "error", "close", "Message"], [12, 1, 1, 1]
                )[0],
                "observed_at": (
                    tick_row["ts"] + delay
                    if tick_row["ts"] and rng.random() < 0.95
                    else None
                ),
                "tick_time": _format_random_iso(rng, tick_row["ts"]),
            }
        )
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    limits = [
        None,
        None,
        "1",
        "2",
        "100",
        "007",
        "0" * 30 + "5",
        "0",
        "101",
        "",
        " 5",
        "5\n",
        "+5",
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": at(_random_offset_seconds(rng)),
            "endpoint": rng.choice(["latest", "latest", "rollups", "Latest"]),
            "symbol": _random_symbol(rng, None, None, "", "ONCE", "UNTIMED"),
            "limit_text": rng.choice([*limits, "2.5", "٥", "9" * 30]),
        }
        for request_id in range(300)
    ]
