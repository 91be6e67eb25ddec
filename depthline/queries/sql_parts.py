"""DuckDB SQL fragments shared across queries. All fragments assume the UTC time zone."""

from depthline import schemas

METRICS = ", ".join(schemas.METRICS)
MEASURES = ", ".join(schemas.MEASURES)
EXTREMES = """
    max(price_volatility) AS max_volatility, max(max_spread) AS max_spread,
    max(max_imbalance) AS max_buy_pressure, min(min_imbalance) AS max_sell_pressure"""

TICK_ORDER_WINDOW = "(PARTITION BY symbol ORDER BY ts, tick_id)"
MINUTE_ORDER_WINDOW = "(PARTITION BY symbol ORDER BY minute_bucket)"
IS_LATE = "ts < date_trunc('minute', received_at) - INTERVAL 1 MINUTE"
IMBALANCE_BAND = "greatest(-5, least(4, floor(5 * imbalance)))::INT"


def pressure(value: str = "imbalance") -> str:
    """Classify an imbalance as buy or sell pressure."""
    return f"if({value} >= 0, 'buy', 'sell')"


def status(latency: str = "latency_ms") -> str:
    """Map a latency in milliseconds to an OK or ERR health status."""
    return f"if({latency} <= 5000, 'OK', 'ERR')"


def format_decimal(value: str, scale: int, plus: str = "") -> str:
    """Format a decimal as a string with ``scale`` decimal places."""
    return (
        f"if({value} < 0, '-', '{plus}') || abs({value})::DECIMAL(20, {scale})::VARCHAR"
    )


def exact_mean(value: str, precision: int, scale: int) -> str:
    """Compute a decimal mean, using integer division to round half away from zero."""
    unscaled_sum = f"(sum({value}) * {10**scale})::HUGEINT"
    unscaled_mean = f"(sign({unscaled_sum}) * ((2 * abs({unscaled_sum}) + count(*)) // (2 * count(*))))::DECIMAL(28, 0)"
    return f"({unscaled_mean} * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, yielding null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"([Zz]|[+-]\d\d:?[0-5]\d)?"
    is_iso_format = f"regexp_full_match({text}, '{datetime_pattern}{offset_pattern}')"
    return f"TRY_CAST(if({is_iso_format}, upper({text}), NULL) AS TIMESTAMPTZ)"


def has_finite_levels(side: str) -> str:
    """Check that a book side is non-null and every level has a finite price and size."""
    finite_levels = f"[l FOR l IN {side} IF isfinite(l.price) AND isfinite(l.size)]"
    return f"coalesce(len({finite_levels}) = len({side}), false)"


def parse_strict_json(text: str) -> str:
    """Parse a string as strict JSON, yielding null if it is invalid.

    DuckDB's cast alone would also accept NaN, Infinity and trailing commas.
    """
    without_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"TRY_CAST(if({is_nonstandard}, NULL, {text}) AS JSON)"


def parse_json_levels(text: str, length_condition: str = "= 2") -> str:
    """Parse a JSON string into a list of price levels.

    Yields null unless every level is a numeric array that satisfies ``length_condition``.
    """
    value = f"TRY_CAST({text} AS JSON)"
    items = f"json_extract({value}, '$[*]')"
    is_malformed = f"""json_type(item) <> 'ARRAY' OR NOT json_array_length(item) {length_condition}
        OR NOT list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE'], json_type(item, '$[*]'))"""
    return f"""CASE
        WHEN json_type({value}) = 'ARRAY' AND len([1 FOR item IN {items} IF {is_malformed}]) = 0
        THEN [{{'price': (item ->> 0)::DOUBLE, 'size': (item ->> 1)::DOUBLE}} FOR item IN {items}]
        END"""


def volume(side: str) -> str:
    """Sum the level sizes on one side of the book."""
    return f"coalesce(list_sum([l.size FOR l IN {side}]), 0)"


def imbalance(bids: str, asks: str) -> str:
    """Compute the volume imbalance between bids and asks."""
    bid_volume = volume(bids)
    ask_volume = volume(asks)
    return f"if({bid_volume} + {ask_volume} > 0, ({bid_volume} - {ask_volume}) / ({bid_volume} + {ask_volume}), 0)"


def with_metrics(books: str) -> str:
    """Add the six metric columns to ``books`` as doubles."""
    return f"""(
    SELECT *, bids[1].price AS best_bid, asks[1].price AS best_ask,
        best_ask - best_bid AS spread, (best_ask + best_bid) / 2 AS mid_price,
        if(bids[1].size + asks[1].size > 0,
           (bids[1].size * best_ask + asks[1].size * best_bid) / (bids[1].size + asks[1].size),
           mid_price) AS micro_price,
        {imbalance("bids[:10]", "asks[:10]")} AS imbalance
    FROM {books})"""


def screened(books: str) -> str:
    """Fill missing timestamps and add rounded metrics, level counts and any rejection reason."""
    rounded_metrics = ", ".join(
        f"TRY_CAST({name}::VARCHAR AS {schemas.TICKS_SCHEMA[name].dataType.simpleString()}) AS {name}"
        for name in schemas.METRICS
    )
    return f"""(
    SELECT *, len(bids[:10])::INT AS bid_levels, len(asks[:10])::INT AS ask_levels, CASE
        WHEN coalesce(len(bids), 0) = 0 OR coalesce(len(asks), 0) = 0 THEN 'one_sided'
        WHEN symbol IS NULL OR length(symbol) > 20 THEN 'bad_symbol'
        WHEN NOT ({has_finite_levels("bids[:10]")} AND {has_finite_levels("asks[:10]")}) THEN 'bad_level'
        WHEN list_count([{METRICS}]) < 6 THEN 'out_of_range' END AS reason
    FROM (SELECT * REPLACE (coalesce(ts, received_at) AS ts, {rounded_metrics})
          FROM {with_metrics(books)}))"""


ROLLUP_AGGREGATES = f"""
    {exact_mean("micro_price", 18, 8)} AS avg_micro_price,
    coalesce(stddev_samp(micro_price), 0) AS price_volatility, max(spread) AS max_spread,
    max(imbalance) AS max_imbalance, min(imbalance) AS min_imbalance,
    {exact_mean("imbalance", 8, 4)} AS avg_imbalance"""


def compute_minute_rollups(ticks: str, condition: str = "ts IS NOT NULL") -> str:
    """Aggregate ticks matching ``condition`` by symbol and minute."""
    return f"""(
    SELECT symbol, date_trunc('minute', ts) AS minute_bucket, {ROLLUP_AGGREGATES},
        count(*) AS tick_count
    FROM {ticks} WHERE {condition} GROUP BY 1, 2)"""


def with_run_ids(state: str, condition: str = "true") -> str:
    """Filter stored ticks and add a per-symbol ``run`` ID that increments when ``state`` changes."""
    return f"""(
    SELECT *, sum(starts::INT) OVER {TICK_ORDER_WINDOW} AS run
    FROM (SELECT *, {state} IS DISTINCT FROM lag({state}) OVER {TICK_ORDER_WINDOW} AS starts
          FROM stored_ticks WHERE ts IS NOT NULL AND {condition}))"""


def last_sixty(rollups: str = "stored_rollups") -> str:
    """Select the latest 60 rollups per symbol, ranked by ``recency`` (1 is the latest)."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_bucket DESC)::INT AS recency
    FROM {rollups} QUALIFY recency <= 60)"""


def newest_ticks(limit: int) -> str:
    """Select the latest ``limit`` stored ticks per symbol, with ``position`` 1 for the latest."""
    return f"""(
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC)::INT AS position
    FROM stored_ticks WHERE ts IS NOT NULL QUALIFY position <= {limit})"""


TIMESTAMPED_TICKS = "(FROM stored_ticks WHERE ts IS NOT NULL)"
PRICED_TICKS = "(FROM stored_ticks WHERE ts IS NOT NULL AND mid_price > 0)"
UNCROSSED_TICKS = "(FROM stored_ticks WHERE ts IS NOT NULL AND spread > 0)"
SNAPSHOT_TICKS = f"(FROM {screened('book_snapshots')} WHERE reason IS NULL)"
UNIQUE_SNAPSHOTS = "(SELECT DISTINCT ON (seq) * FROM book_snapshots)"

MESSAGE_BOOKS = f"""(
    SELECT message_id, symbol, received_at, {parse_timestamp("(document ->> 'timestamp')")} AS ts,
        {parse_json_levels("(document -> 'bids')", ">= 2")} AS bids,
        {parse_json_levels("(document -> 'asks')", ">= 2")} AS asks
    FROM (SELECT *, {parse_strict_json("payload")} AS document FROM feed_messages)
    WHERE json_type(document) = 'OBJECT'
        AND (bids IS NOT NULL OR coalesce(json_type(document, '$.bids'), 'NULL') = 'NULL')
        AND (asks IS NOT NULL OR coalesce(json_type(document, '$.asks'), 'NULL') = 'NULL'))"""

DECODED_TICKS = f"""(
    SELECT * REPLACE ({parse_json_levels("bids")} AS bids, {parse_json_levels("asks")} AS asks)
    FROM stored_ticks)"""
DEPTH_TICKS = f"(FROM {DECODED_TICKS} WHERE len(bids) > 0 AND len(asks) > 0)"

SLOTTED_TICKS = f"""(
    SELECT *, time_bucket(INTERVAL 100 MILLISECOND, ts) AS slot_start,
        row_number() OVER (PARTITION BY symbol, slot_start ORDER BY ts DESC, tick_id DESC) = 1
            AS published,
        count(*) OVER (PARTITION BY symbol, slot_start) - 1 AS skipped
    FROM {TIMESTAMPED_TICKS})"""

REPORT_LATENCIES = f"""(
    SELECT DISTINCT *, if(kind = 'message', {parse_timestamp("tick_time")}, NULL) AS tick_ts,
        abs(epoch_us(observed_at) // 1000 - epoch_us(tick_ts) // 1000) AS latency_ms,
        {status()} AS status
    FROM socket_events)"""
