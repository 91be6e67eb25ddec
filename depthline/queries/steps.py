"""Individual tracker pipeline steps, for tracing how an order book is transformed into a tick."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.functions import metrics, times
from depthline.functions.levels import SIDES, level_counts
from depthline.operators import filters, ticks
from depthline.queries import sql_parts as sql
from depthline.queries.defaults import LAST_MAINTENANCE
from depthline.schemas import METRICS
from depthline.sources import feeds
from depthline.sources.landed import DataDirectory

_LEVEL_COUNT_COLUMNS = "coalesce(len(bids), 0)::INT AS bid_levels, coalesce(len(asks), 0)::INT AS ask_levels"
_UNROUNDED_METRICS = f"""{sql.with_metrics("book_snapshots")}
WHERE len(bids) > 0 AND len(asks) > 0 AND {sql.has_finite_levels("bids[:10]")} AND {sql.has_finite_levels("asks[:10]")}"""


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw snapshots as order books, with the level count for each side."""
    books = feeds.read_books(
        spark, DataDirectory(spark, data_dir).path_of("book_snapshots")
    )
    return books.select(
        "source", "source_id", "symbol", "ts", "received_at", *level_counts()
    )


READ_BOOKS_SQL = f"""
SELECT 'parquet' AS source, seq AS source_id, symbol, ts, received_at, {_LEVEL_COUNT_COLUMNS} FROM book_snapshots
"""


def drop_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that have both a bid and an ask."""
    two_sided = ticks.drop_one_sided(DataDirectory(spark, data_dir).snapshots)
    return two_sided.select("seq", "symbol", *level_counts())


DROP_ONE_SIDED_SQL = f"""
SELECT seq, symbol, {_LEVEL_COUNT_COLUMNS} FROM book_snapshots WHERE len(bids) > 0 AND len(asks) > 0
"""


def truncate_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's level counts after depth truncation."""
    truncated = ticks.truncate_depth(DataDirectory(spark, data_dir).snapshots)
    return truncated.select("seq", "symbol", *level_counts())


TRUNCATE_DEPTH_SQL = f"""
SELECT seq, symbol, {_LEVEL_COUNT_COLUMNS}
FROM (SELECT * REPLACE (bids[:10] AS bids, asks[:10] AS asks) FROM book_snapshots)
"""


def stamp_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's exchange timestamp, falling back to its arrival time."""
    timestamped = ticks.fill_missing_timestamps(
        DataDirectory(spark, data_dir).snapshots
    )
    return timestamped.select("seq", "symbol", "ts", "received_at")


STAMP_TICKS_SQL = """
SELECT seq, symbol, coalesce(ts, received_at) AS ts, received_at FROM book_snapshots
"""


def spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded spread for each usable snapshot."""
    return _select_unrounded_metric(spark, data_dir, "spread")


SPREAD_SQL = f"SELECT seq, symbol, best_bid, best_ask, spread FROM {_UNROUNDED_METRICS}"


def mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mid-price for each usable snapshot."""
    return _select_unrounded_metric(spark, data_dir, "mid_price")


MID_PRICE_SQL = (
    f"SELECT seq, symbol, best_bid, best_ask, mid_price FROM {_UNROUNDED_METRICS}"
)


def micro_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded micro-price for each usable snapshot."""
    return _select_unrounded_metric(spark, data_dir, "micro_price")


MICRO_PRICE_SQL = (
    f"SELECT seq, symbol, best_bid, best_ask, micro_price FROM {_UNROUNDED_METRICS}"
)


def imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded imbalance for each usable snapshot."""
    return _select_unrounded_metric(spark, data_dir, "imbalance")


IMBALANCE_SQL = (
    f"SELECT seq, symbol, best_bid, best_ask, imbalance FROM {_UNROUNDED_METRICS}"
)


def depth_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid and ask volume of each usable snapshot after depth truncation."""
    top_of_book = ticks.top_of_book(DataDirectory(spark, data_dir).snapshots)
    return top_of_book.select("seq", "symbol", "bid_volume", "ask_volume")


DEPTH_VOLUME_SQL = f"""
SELECT seq, symbol, {sql.volume("bids[:10]")} AS bid_volume, {sql.volume("asks[:10]")} AS ask_volume
FROM {_UNROUNDED_METRICS}
"""


def conform_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots by symbol and validation outcome (accepted, or the rejection reason)."""
    validated = ticks.validate_books(DataDirectory(spark, data_dir).snapshots)
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return validated.groupBy("symbol", outcome).agg(F.count("*").alias("row_count"))


CONFORM_TICKS_SQL = f"""
SELECT symbol, coalesce(reason, 'accepted') AS outcome, count(*) AS row_count
FROM {sql.screened("book_snapshots")} GROUP BY ALL
"""


def tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid snapshots to ticks with their retained levels, without storing them."""
    accepted = ticks.tick_metrics(DataDirectory(spark, data_dir).snapshots)
    return accepted.select("seq", "ts", "symbol", *METRICS, *SIDES)


TICK_METRICS_SQL = f"""
SELECT seq, ts, symbol, {sql.METRICS}, bids[:10] AS bids, asks[:10] AS asks
FROM {sql.SNAPSHOT_TICKS}
"""


def pressure_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored tick as buy or sell pressure."""
    return DataDirectory(spark, data_dir).ticks.select(
        "tick_id", "symbol", "imbalance", metrics.pressure_side().alias("pressure")
    )


PRESSURE_SIDE_SQL = f"""
SELECT tick_id, symbol, imbalance, {sql.pressure()} AS pressure FROM stored_ticks
"""


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored tick to its one-minute rollup bucket."""
    stored_ticks = DataDirectory(spark, data_dir).ticks
    return stored_ticks.select("tick_id", "symbol", "ts", times.minute_bucket())


MINUTE_BUCKET_SQL = """
SELECT tick_id, symbol, ts, date_trunc('minute', ts) AS minute_bucket FROM stored_ticks
"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each browser report's ``tick_time`` string into a timestamp."""
    reports = feeds.normalize_timestamps(
        DataDirectory(spark, data_dir).reports, "tick_time"
    )
    return reports.select("report_id", "tick_time")


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT report_id, {sql.parse_timestamp("tick_time")} AS tick_time FROM socket_events
"""


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ticks for symbols on the watchlist."""
    data = DataDirectory(spark, data_dir)
    return filters.filter_symbols(data.ticks, data.watchlist)


FILTER_SYMBOLS_SQL = (
    "SELECT * FROM stored_ticks WHERE symbol IN (SELECT symbol FROM watchlist)"
)


def filter_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LAST_MAINTENANCE,
    lookback: timedelta = filters.TICK_RETENTION,
) -> DataFrame:
    """Return stored ticks in the lookback window of a backfill at ``as_of``."""
    return filters.filter_lookback(
        DataDirectory(spark, data_dir).ticks, as_of, lookback
    )


FILTER_LOOKBACK_SQL = "SELECT * FROM stored_ticks WHERE ts >= '2024-03-04 23:30:00+00'"


def _select_unrounded_metric(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    book_metrics = ticks.with_metrics(
        ticks.filter_usable_books(DataDirectory(spark, data_dir).snapshots)
    )
    return book_metrics.select("seq", "symbol", "best_bid", "best_ask", metric)
